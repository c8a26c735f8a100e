"""Session settings the library relies on, and the shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time (all times are instants), adaptive
# execution (runtime coalescing and skew-join splitting), Arrow for pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_own_folders: set[str] = set()  # scratch folders named by this process


def build_session(master: str | None = None, app_name: str = "tidejoin",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and cut lineage go below it, so that they survive
    the loss of any executor. Only a session whose driver and executors are one process
    may leave it unset, and gets a folder of its own; a cluster must name one.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage")
        path = tempfile.mkdtemp(prefix="tidejoin-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the calling process has it.

    Executors on other machines need it installed, or sent with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    known = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        env["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint dir for one run of ``name``."""
    path = f"{checkpoint_dir(spark)}/tidejoin/{name}/{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_root` named in this process, once nothing reads it any more."""
    if path not in _own_folders:
        raise ValueError(f"{path} is not a scratch folder of this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _own_folders.remove(path)
