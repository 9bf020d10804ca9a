"""Readers for the input tables and the bounded rule tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.tiers import TierRules
from freshline.sources.storage import file_system as storage_fs


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under base_dir."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Large inputs already split into many file splits and pass unchanged; a
    small file with one row group would otherwise run every later stage on a
    single core. With a unique `key` the rows are hash-partitioned on it,
    which places every row deterministically; without one they are dealt
    round-robin, which first sorts each input partition so that a retried
    task deals the same way. Counting partitions only plans the scan; it
    runs no job.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key) if key else df.repartition(target)
    return df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration table, refusing anything over max_rows rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a rule table")
    return rows


# Rule tables already read, by session, table files and size limit. A file that
# changes gets a new modification time and length, so it is read again.
_RULES_SEEN: dict[tuple, TierRules] = {}
_RULES_SEEN_MAX = 64


def _stamp(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time) of every file of a table path."""
    fs, p = storage_fs(spark, path)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)))


def load_tier_rules(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG
) -> TierRules:
    """Read source_aliases and tier_floors into a TierRules object.

    Queries of one session share the result while the table files stay
    unchanged, so each query does not re-run the two small collect jobs.
    """
    paths = (table_path(base_dir, "source_aliases"), table_path(base_dir, "tier_floors"))
    key = (spark.sparkContext.applicationId, config.max_rule_rows,
           *[(path, _stamp(spark, path)) for path in paths])
    if key not in _RULES_SEEN:
        if len(_RULES_SEEN) >= _RULES_SEEN_MAX:
            _RULES_SEEN.clear()
        _RULES_SEEN[key] = _read_tier_rules(spark, base_dir, config)
    return _RULES_SEEN[key]


def _read_tier_rules(spark: SparkSession, base_dir: str, config: FreshnessConfig) -> TierRules:
    table = read_table(spark, base_dir, "source_aliases").select("alias", "tier")
    aliases = table.limit(config.max_rule_rows + 1).collect()
    many = len(aliases) > config.max_rule_rows
    floors = collect_bounded(
        read_table(spark, base_dir, "tier_floors").select("tier", "floor_date"),
        config.max_rule_rows,
        "tier_floors",
    )
    return TierRules(
        aliases={} if many else {r["alias"]: r["tier"] for r in aliases},
        floors={r["tier"]: _as_date(r["floor_date"]) for r in floors},
        alias_table=table.groupBy("alias").agg(F.max("tier").alias("alias_tier")) if many else None,
    )


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    return value
