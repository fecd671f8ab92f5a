"""Distributed row numbering equals a global row_number() over the same order."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchday.functions.ordering import with_global_row_number


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_global_row_number_matches_window(spark, partitions):
    df = spark.range(0, 400_000, numPartitions=13).select(
        F.col("id"), (F.col("id") * 7919 % 1000).alias("score"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("group"),
        F.repeat(F.lit("x"), F.lit(50)).alias("outside_the_order"))
    order = [F.col("group").desc_nulls_first(), F.col("score").asc(), F.col("id").asc()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = with_global_row_number(df, "group", order, "rn").select("id", "rn")
        want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn"))
        assert got.count() == 400_000
        assert got.exceptAll(want).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_global_row_number_on_empty_input(spark):
    df = spark.range(0).select(F.col("id"))
    assert with_global_row_number(df, "id", [F.col("id")], "rn").count() == 0
