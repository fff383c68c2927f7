"""Where jobs put intermediate and published output when the caller names no folder.

Jobs that must write (sinks, suites, round trips, checkpoints) use the folder the
cluster names in ``spark.checkpoint.dir``, which is shared by all executors. Only a
local-mode session with no such setting gets a fresh temporary folder, set as its
checkpoint folder so later jobs of the session find it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="chatlens-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared work root."""
    return f"{checkpoint_root(spark)}/chatlens/{purpose}-{uuid.uuid4().hex[:12]}"
