"""Distributed row numbering for globally ordered reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_row_number(df: DataFrame, leading: str, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n in ``order`` without funnelling them through one task.

    ``row_number()`` over an unpartitioned window moves every row into a single
    partition.  Instead rows are numbered among those with the same value of
    ``leading``, the column ``order`` starts with, and the rows before that
    value are added.  Only one small row per distinct value is summed up in
    one place.  ``order`` must be a total order for the numbering to be
    reproducible.
    """
    before = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(leading).agg(F.count(F.lit(1)).alias("_rn_n")).select(
        F.col(leading).alias("_rn_value"), F.coalesce(F.sum("_rn_n").over(before), F.lit(0)).alias("_rn_before"))
    numbered = df.withColumn("_rn_local", F.row_number().over(Window.partitionBy(leading).orderBy(*order)))
    return (numbered.join(offsets, F.col(leading).eqNullSafe(F.col("_rn_value")))
            .withColumn(name, (F.col("_rn_before") + F.col("_rn_local")).cast("int"))
            .drop("_rn_value", "_rn_before", "_rn_local"))
