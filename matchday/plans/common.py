"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.plans.refresh import current_table, is_warehouse
from matchday.session import scratch_path
from matchday.sources.tables import overwrite_table, read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a plain tables folder, or its newest complete version in a refreshed warehouse."""
    read = current_table if is_warehouse(spark, tables_dir) else read_table
    return read(spark, tables_dir, name)


def overwritten(spark: SparkSession, target_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Replace tables of ``target_dir`` (default: a new folder below the checkpoint folder); return the first."""
    target_dir = target_dir or scratch_path(spark, "tables")
    for name, rows in tables.items():
        overwrite_table(rows, target_dir, name)
    return read_table(spark, target_dir, next(iter(tables)))


def default_as_of(spark: SparkSession, tables_dir: str):
    """The reference time of a folder of stored tables: its latest insert.

    Jobs never read the clock; when no ``as_of`` is passed they use the time
    the stored matches were last written, which is the state the tables
    describe.  Returned as a scalar-subquery column.
    """
    return table(spark, tables_dir, "matches").select(F.max("created_at")).scalar()
