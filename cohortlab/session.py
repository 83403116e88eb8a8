"""Where jobs keep the tables, models and stream checkpoints they write.

Jobs write below the folder named by ``spark.checkpoint.dir``: on a cluster this is a
shared, durable folder that every executor and a restarted driver can reach, so
written tables and checkpoints survive the loss of any single machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder configured for this session, as given in ``spark.checkpoint.dir``.

    Only a session with a local master and no such setting gets a new folder of its own
    (set on the session), since all its tasks run on this machine.
    """
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder that all "
            "executors can write, for example an object-store or HDFS path"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's shared folder, reserved for this package."""
    return "/".join([work_root(spark), "cohortlab", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_path(spark, "rdd-checkpoints"))
