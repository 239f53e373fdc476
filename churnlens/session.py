"""Session helpers: a sensibly configured SparkSession and the shared work folder.

Jobs that store tables, models or streaming state put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that every
executor can read them back and lost executors can be replaced.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_APP_SUBDIR = "churnlens"


def build_session(app_name: str = "churnlens", master: str | None = None, **conf: str) -> SparkSession:
    """SparkSession with adaptive execution, UTC session time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When a local session names none (a laptop or a unit test), a fresh
    private folder is created and registered; on a cluster the setting is
    required, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master or "").startswith("local"):
        # Executors on other machines could not read a folder on this one.
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="churnlens-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder for this library's outputs."""
    return "/".join([checkpoint_root(spark), _APP_SUBDIR, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared work folder (nothing is created yet)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
