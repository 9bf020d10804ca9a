"""Row numbering inside groups that may be very large.

A window partitioned by client sorts a whole client in one task. When one
client can hold a third of all rows that task becomes the job. Here rows are
range-partitioned on (group, order) columns instead, so a large group spreads
over many tasks; each task numbers its rows locally and a small table of
per-(partition, group) counts supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshline.operators.joins import bounded_broadcast
from freshline.sources.workspace import ensure_checkpoint_dir


def ranked_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `out` = 1, 2, ... within each group, following order_cols (a total order).

    Group columns must not be null.

    The sorted rows are checkpointed to the shared checkpoint folder so the
    per-partition positions stay fixed while the offsets are joined back. The
    offset table holds at most (partitions + groups) rows; it is checkpointed
    too, counted, and broadcast only under the broadcast bound.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + list(order_cols)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    segments = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid")
    segments = (
        segments.withColumn("_offset", F.sum("_n").over(before) - F.col("_n")).drop("_n").checkpoint(eager=True)
    )
    joined = tagged.join(bounded_broadcast(segments), ["_pid", *group_cols])
    return joined.withColumn(
        out, (F.col("_mid") - F.col("_first") + F.col("_offset") + F.lit(1)).cast("long")
    ).drop("_pid", "_mid", "_first", "_offset")
