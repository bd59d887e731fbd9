"""Session-level settings: where layers and checkpoints live.

The lake root and the checkpoint folder must be shared storage on a
cluster (HDFS, object store). Both are read from the session; nothing here
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "spark.tracklake.lakeDir"
BUCKETS_CONF = "spark.tracklake.buckets"
DEFAULT_BUCKETS = 16
CACHED_PARTITIONS_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, the warehouse folder's ``_checkpoints``
    child is registered, so that reliable ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the stored layers (bronze, silver, gold, control tables)."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "tracklake")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the lake root for one run of ``job``."""
    return _join(lake_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def bucket_count(spark: SparkSession) -> int:
    """Number of storage buckets of every layer, fixed for a table's life."""
    return int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def cut_lineage(df: DataFrame, merge: bool = True) -> DataFrame:
    """Reliable checkpoint of ``df`` into the checkpoint folder, computing it once.

    A checkpoint of an uncached DataFrame computes it twice (for the action
    and again for the write); caching it for the duration of the checkpoint
    avoids that. The result reads from the checkpoint files, so it survives
    lost executors and the cache is released afterwards. Small shuffle partitions
    are merged, unless ``merge`` is false.
    """
    checkpoint_dir(df.sparkSession)
    # Cached plans keep every shuffle partition, however small, unless told otherwise.
    conf = df.sparkSession.conf
    before = conf.get(CACHED_PARTITIONS_CONF)
    conf.set(CACHED_PARTITIONS_CONF, str(merge).lower())
    try:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(CACHED_PARTITIONS_CONF, before)
    out = cached.checkpoint()
    cached.unpersist()
    return out
