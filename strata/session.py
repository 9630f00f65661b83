"""Session helpers: building a session for local runs and finding shared storage."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strata") -> SparkSession:
    """A session tuned for the jobs in this package.

    Adaptive execution stays on so that joins against small dimensions become
    broadcasts only after their real size is known, skewed partitions are
    split, and shuffle partitions are coalesced.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only when the session names none (a local run or
    a test) is a fresh folder made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(local)
    return local


def join_path(root: str, *parts: str) -> str:
    """Join path parts under a root that may be a URI such as ``s3a://bucket/x``."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(root, *parts)
