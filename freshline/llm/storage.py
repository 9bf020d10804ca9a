"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freshline.sources.workspace import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once and read it back.

    Later steps then read the files instead of computing `df` again, also after
    an executor is lost. Keep long texts out of such tables.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
