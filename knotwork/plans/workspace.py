"""The shared directory for checkpoints and intermediate files."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder for the life of the process.
    A cluster has to name a folder that every executor can reach.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or _create_local_checkpoint_dir(sc.master)
        )
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="knotwork-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
