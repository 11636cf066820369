"""Shared directory for checkpoints and intermediate data, which must be accessible to every executor."""

import atexit
import shutil
import tempfile
import warnings
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Resolve the configured checkpoint directory, set it on the SparkContext and return it.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = _create_local_temp_dir()
    elif checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(
            f"{checkpoint_dir} is a local path; jobs fail unless every executor has it mounted",
            stacklevel=1,
        )
    if (
        current_dir is None
        or urlsplit(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="chargelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
