"""Where jobs write their tables.

Jobs write under the folder named by the session setting `freshline.output.dir`,
or else under the cluster's shared checkpoint folder (`spark.checkpoint.dir`).
Each run gets a fresh sub-folder, so reruns never read their own half-written
output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "freshline.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names.

    A local-mode session without one (a laptop or a test run) gets a fresh
    temporary folder; a cluster session must name a shared folder itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="freshline-checkpoints-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    return None


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None) or checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder for job output"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{output_root(spark)}/freshline/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, registered with the SparkContext so checkpoint() works."""
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d
