"""Where jobs keep checkpoints and outputs: the session's shared checkpoint folder.

On a cluster, `spark.checkpoint.dir` names a folder every executor can reach;
jobs read it from the session. Only when no checkpoint folder is configured
and the session is local (a test, a laptop) is a fresh local folder created and
set as the SparkContext's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a fresh local one for a local session without one."""
    context = spark.sparkContext
    root = spark.conf.get(_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="chartlytics-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/chartlytics/{name}-{uuid.uuid4().hex}"


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, when it lies in a file system that is mounted; else None."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    mounted = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    return hadoop.toUri().getPath() if mounted else None
