"""Where jobs keep what they write.

Jobs write their tables under the session's checkpoint folder, which on a
cluster is a shared location named by `spark.checkpoint.dir`. A local
session without one gets a fresh folder of its own for the run.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-"))
    return sc.getCheckpointDir()


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path for one job's output under the work root; reruns use the same path."""
    return os.path.join(work_root(spark), "panelspark", *parts)


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so state kept for one input never mixes with another's."""
    import hashlib

    return hashlib.sha1(os.path.abspath(path).encode("utf-8")).hexdigest()[:12]
