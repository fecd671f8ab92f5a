"""Idempotent micro-batch tables.

A micro-batch writes its rows to ``<table>/batch_id=<n>`` with a plain
overwrite of that folder, so a batch that is replayed after a failure
replaces its own earlier output instead of adding copies.  Append tables are
read as the union of all batch folders; changelog tables (running counts) keep
the row of the newest batch per key.

Snapshot tables hold the whole current state after a batch, such as the latest
events or the league tables.  They take turns in a few folders, so they stay
as small after any number of batches, and a reader always finds a complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
SLOTS = 4


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def ensure_table(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create the table as an empty creation batch when it does not exist yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_path(root, -1))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(_with_batch(schema)).parquet(root).drop(BATCH)


def read_changelog(spark: SparkSession, root: str, schema: T.StructType,
                   key: list[str]) -> DataFrame:
    """Current rows of a changelog table: per key, the row of the newest batch."""
    rows = spark.read.schema(_with_batch(schema)).parquet(root)
    values = [f.name for f in schema.fields if f.name not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return newest.select(*key, "_v.*")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/slot={batch_id % SLOTS}")


def snapshot(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The state that the given batch left; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_batch(schema)).parquet(f"{root.rstrip('/')}/slot={batch_id % SLOTS}")
    return rows.where(F.col(BATCH) == batch_id).drop(BATCH)


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest state; a stream may go on writing meanwhile."""
    rows = (spark.read.schema(_with_batch(schema)).option("ignoreMissingFiles", "true")
            .parquet(root).drop("slot"))
    return rows.where(F.col(BATCH) == rows.select(F.max(BATCH)).scalar()).drop(BATCH)
