"""Intermediate results in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrostar.session import new_run_dir, shared_dir


#: Rows that Spark sends to Python at once: whole texts can be long.
TEXTS_PER_BATCH = 1000


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Lowers the session's limit of rows in an Arrow batch to TEXTS_PER_BATCH
    for this and later queries, so that a batch of long texts stays small."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, TEXTS_PER_BATCH)
    return spark


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, so a lost executor
    neither loses it nor causes its lineage to run again."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a Parquet table in a fresh shared folder and read from
    there, for readers that need only some of its columns or rows."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
