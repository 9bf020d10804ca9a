"""Restart-safe table folders on any Hadoop-compatible file system.

A job never overwrites or deletes a folder it did not create in the same run.
Each write goes to a fresh attempt folder; Spark's committer adds _SUCCESS only
when the whole job has committed, so a stopped attempt is simply ignored and
the next attempt writes beside it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from freshline.sources.workspace import new_run_dir

SUCCESS = "_SUCCESS"

# Bytes of compressed Parquet that one task sorts or joins at a time.
PART_BYTES = 16 * 1024 * 1024


def file_system(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) of a path, for listing and status calls."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under path."""
    fs, p = file_system(spark, path)
    return int(fs.getContentSummary(p).getLength())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path (empty if path does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table that is read several times, and read it back; it is computed once, also if executors are lost."""
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_for(written: DataFrame) -> int:
    """Into how many parts to deal a table that is read from files, so that a part stays small however large the table is."""
    spark = written.sparkSession
    folders = {file.rpartition("/")[0] for file in written.inputFiles()}
    size = sum(folder_bytes(spark, folder) for folder in folders)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def write_by_client(df: DataFrame, path: str) -> None:
    """Write df as Parquet partitioned by client, about one file per client.

    The rebalance hint shuffles rows on client; adaptive execution splits a
    client larger than the advisory partition size over several tasks and
    merges small clients, so no client lands whole in one task and small
    clients do not leave one file per task.
    """
    df.hint("rebalance", "client").write.mode("errorifexists").partitionBy("client").parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def new_attempt_name() -> str:
    """Time-ordered, unique folder name for one write attempt."""
    return f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
