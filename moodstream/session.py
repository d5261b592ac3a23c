"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that must cut lineage or persist intermediate tables (models, stream
state, quarantine tables) write under the folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a
test) is a private temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "moodstream", **conf: str) -> SparkSession:
    """Return a session with the settings the library expects.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join splitting covers the one hot account in the post
    stream. Times are handled in UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Bound each Arrow batch handed to Python by size as well as by rows:
        # sequence rows carry hundreds of vectors each.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
        "spark.ui.enabled": "false",
        # Spark already runs one task per core; a multi-threaded BLAS inside each
        # Python task would oversubscribe the cores during model scoring.
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir appends a per-application folder; keep its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    local = tempfile.mkdtemp(prefix="moodstream-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
