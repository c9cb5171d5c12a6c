"""Spark session setup and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# These settings do not affect results; they reduce clutter in long-running jobs and speed up query planning.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, extended or overridden by ``conf``."""
    options = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def active_session() -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    return SparkSession.getActiveSession() or build_session("tidemark")


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidemark-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
