"""Where jobs write: the cluster's shared checkpoint folder.

Jobs that write tables, and jobs that cut lineage, use the folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only a local session without the setting (tests, a laptop) gets a
fresh folder of its own; a cluster session without it is an error, because a
machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    root = tempfile.mkdtemp(prefix="brewlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared root for one job's output."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Lost executors then recompute from the checkpoint rather than from the
    start of the job, and later branches of a plan see the same rows.
    """
    shared_root(df.sparkSession)
    # Writing a reliable checkpoint runs the plan a second time unless the
    # rows are cached, so they are kept for the duration of the write.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
