"""Session settings the jobs rely on, and where jobs keep their own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Jobs that write take a fresh folder below this one inside the shared
# checkpoint directory, so concurrent runs never touch each other's files.
RUNS_FOLDER = "huddle-runs"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the curation rules depend on.

    Timestamps without a zone are read as UTC and ``dt`` is the UTC day, so the
    session time zone is UTC. Adaptive execution re-plans joins and coalesces or
    splits shuffle partitions at runtime. Iterative jobs checkpoint into the
    shared folder, which is registered when the session has none. Datasets with
    a folder for each landing stamp or game are listed in a few tasks for each
    core, not in one task for each folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    listing_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing_tasks))
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local session uses a folder below the SQL warehouse
    directory and registers it as the checkpoint directory; a cluster, whose
    machines may not share that folder, is refused.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one job run's files."""
    return f"{shared_dir(spark)}/{RUNS_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"
