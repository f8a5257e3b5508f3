"""Session-level helpers: where jobs may write, and checkpoints.

Outputs and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only when the
session names none and runs in local mode (a laptop or a test) is a fresh
folder made and registered; a cluster session without the setting is an
error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    made = tempfile.mkdtemp(prefix="jobwatch-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/jobwatch/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it, and pins one reading of a source that may change between scans.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
