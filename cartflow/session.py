"""Session settings and the shared work folder.

Jobs that must write (tables, checkpoints, models) write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors,
so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every cartflow job expects. Timestamps are UTC, adaptive execution
#: re-plans joins and partition counts from runtime sizes, and skewed join
#: partitions (the staple product, a heavy user) are split at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Folders taken for local sessions that had none configured, per SparkContext.
_LOCAL_FALLBACK: dict[int, str] = {}


def _configured_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or _LOCAL_FALLBACK.get(id(spark.sparkContext))
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a machine-local folder would lose data when an
    executor goes away, so this raises. A local-mode session runs every task on one
    machine; there, when nothing is set, a fresh temporary folder is taken and set.
    """
    root = _configured_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; cartflow needs a shared folder to write to")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="cartflow-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where none is set."""
    root = _configured_dir(spark)
    if not root:
        _LOCAL_FALLBACK[id(spark.sparkContext)] = fallback
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/cartflow/{job}-{uuid.uuid4().hex[:12]}"


def ensure_shared_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder; return that folder."""
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root
