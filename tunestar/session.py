"""Session-level helpers: where jobs may write intermediate and output data.

Jobs never use a machine-local temporary folder on a cluster.  Everything they write goes below the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local session (tests, a laptop)
with no such setting gets a fresh temporary folder assigned.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, assigning one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server owns the setting.
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        return root
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tunestar-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run's tables and files."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tunestar-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of one Parquet input table below a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
