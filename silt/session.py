"""Session settings and output locations.

Jobs that write (extracts, landed lake tables, streaming checkpoints) put their
output below the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be shared storage on a cluster.  Only a local-mode session without the setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime broadcast choice based on
#: measured sizes, skew-join splitting, partition coalescing) and UTC for any
#: session-zone-dependent function.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app: str = "silt", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Whether one process runs everything; ``local-cluster`` has executors of its own."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When neither
    is set, a local-mode session gets a new temporary folder; a cluster session fails,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running silt jobs")
        root = tempfile.mkdtemp(prefix="silt-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = getattr(spark, "sparkContext", None)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/silt/{job}/{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def case_sensitive_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Tell columns apart by case meanwhile, as for a folder level named like a column in other case."""
    return _setting(spark, "spark.sql.caseSensitive", "true")


def grouped_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List many folders in few tasks meanwhile; by default each folder gets a task, which takes far longer than its listing."""
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
