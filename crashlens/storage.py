"""Where jobs keep tables and checkpoints.

Intermediate and curated tables live in the shared folder that the cluster
names in ``spark.checkpoint.dir``, never on an executor's local disk, so a job
survives the loss of any executor.  The setting is read from the session.
Only a session running in local mode without the setting gets a fresh folder
of its own: there the one machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster without the setting this raises: reliable checkpoints and
    curated tables need a folder every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return configured.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_path(spark, 'tables', 'crashes')``."""
    return "/".join([shared_dir(spark), "crashlens", *parts])


def fresh_shared_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run's intermediate data."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
