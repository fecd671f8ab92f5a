"""Stored tables: Parquet folders (and JDBC) in, Parquet folders out.

A *tables folder* holds one Parquet file or folder per table, named
``<table>.parquet``.  Readers return DataFrames with the package schemas so
that plans are typed the same way whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas

STORED_SCHEMAS: dict[str, T.StructType] = {
    "competitions": schemas.COMPETITIONS,
    "teams": schemas.TEAMS,
    "matches": schemas.MATCHES,
    "standings": schemas.STANDINGS,
    "api_payloads": schemas.API_PAYLOADS,
    "event_messages": schemas.EVENT_MESSAGES,
    "live_events": schemas.LIVE_EVENTS,
    "event_rejects": schemas.EVENT_REJECTS,
    "team_stats_agg": schemas.TEAM_STATS,
    "team_form": schemas.TEAM_FORM,
    "payload_rejects": schemas.PAYLOAD_REJECTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table from a tables folder, typed with its schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = STORED_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def overwrite_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a derived table with a new full write."""
    df.write.mode("overwrite").parquet(table_path(root, name))


def ensure_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Create empty, typed tables that are absent; existing tables are left alone."""
    for name in names or ["competitions", "teams", "matches", "standings", "live_events"]:
        empty = spark.createDataFrame([], STORED_SCHEMAS[name])
        empty.write.mode("ignore").parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``.

    Without a partition column a JDBC read is a single task; with one, Spark
    issues ``num_partitions`` range queries.  Timestamps are read zoneless.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    if partition_column is None:
        return reader.jdbc(url, table, properties=properties)
    return reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                       upperBound=upper_bound, numPartitions=num_partitions,
                       properties=properties)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table's rows, one connection per partition; its definition stays."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)
