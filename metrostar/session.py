"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs at any scale. Adaptive execution
# coalesces small shuffle partitions, turns small join sides into broadcasts
# at run time and splits skewed join partitions (one country holds a large
# share of all places).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

#: Matrix rows for each task of a shuffle. A task's memory follows this number.
ROWS_PER_TASK = 250_000


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options of ``RECOMMENDED_CONF`` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def spread_shuffles(spark: SparkSession, rows: int) -> None:
    """Lets this and later queries of the session start their shuffles with a part
    for every ROWS_PER_TASK of ``rows``, if that is more than they have; adaptive
    execution merges the small ones. With a fixed number, parts grow with the input
    until they no longer fit a task's memory and spill."""
    name, parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", -(-rows // ROWS_PER_TASK)
    if parts > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, parts)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate tables or keep streaming progress
    write below this folder, which every executor can reach. Raises when the
    session does not name one; local tests set it themselves.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "materialised tables and streaming checkpoints"
        )
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of the stored warehouse below the shared folder. Every job
    that stores a table replaces it there."""
    return f"{shared_dir(spark)}/metrostar/warehouse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/metrostar/{job}/run-{uuid.uuid4().hex}"
