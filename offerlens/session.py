"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe arithmetic is written explicitly,
# times are wall-clock hours without zone, and AQE re-plans joins and
# partition counts from measured shuffle sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "offerlens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and saved tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context).  Only a local-mode session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a machine-local
    folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="offerlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


_SESSION_ROOTS: dict[str, str] = {}


def session_root(spark: SparkSession) -> str:
    """A folder under the shared folder that belongs to this application."""
    app = spark.sparkContext.applicationId
    if app not in _SESSION_ROOTS:
        _SESSION_ROOTS[app] = f"{shared_dir(spark)}/offerlens/{app}-{uuid.uuid4().hex[:8]}"
    return _SESSION_ROOTS[app]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under this application's root."""
    return f"{session_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
