"""Bounded-lookback windows that stay balanced when one key is very large.

A window partitioned by team puts all of a team's rows in one task.  When a
computation only looks back a fixed number of rows (form over the last n
games, a five-game average, the previous game), each team's ordered rows can
be cut into time chunks and each chunk given a *halo*: the last ``lookback``
rows before it.  The halo of every chunk comes from a small table holding
the latest ``lookback`` rows of each (key, chunk), so its size is bounded by
the number of chunks, not by the rows.  Windows then partition by
(key, chunk) and see exactly the rows they would have seen over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


Order = list[tuple[Column, bool]]


def forward(order: Order) -> list[Column]:
    """Sort columns: ascending puts NULLs first, descending puts them last."""
    return [c.asc_nulls_first() if up else c.desc_nulls_last() for c, up in order]


def backward(order: Order) -> list[Column]:
    """The exact reverse of :func:`forward`."""
    return [c.desc_nulls_last() if up else c.asc_nulls_first() for c, up in order]


def chunked_lookback(df: DataFrame, key: str, order: Order, chunk: Column,
                     lookback: int, build: Callable[[WindowSpec], list[Column]],
                     keep: list[str]) -> DataFrame:
    """Evaluate window expressions that look back at most ``lookback`` rows.

    ``order`` gives the row order within a key, forward in time, as
    (expression, ascending) pairs; ``chunk`` must not decrease along it (a
    truncated timestamp; NULL sorts first).  ``build`` receives the window
    spec to use (partitioned by key and chunk, ordered by ``order``) and
    returns the output columns; ``keep`` lists input columns to carry through.
    """
    columns = list(dict.fromkeys([key, *keep]))
    rows = df.select(*columns).withColumn("_chunk", chunk)
    if lookback > 0:
        newest = Window.partitionBy(key, "_chunk").orderBy(*backward(order))
        tails = (rows.withColumn("_rn", F.row_number().over(newest))
                     .where(F.col("_rn") <= lookback).drop("_rn"))
        in_time = Window.partitionBy(key).orderBy(F.col("_chunk").asc_nulls_first(),
                                                  *forward(order))
        before = in_time.rowsBetween(-lookback, -1)
        first_in_chunk = Window.partitionBy(key, "_chunk").orderBy(*forward(order))
        payload = F.struct(*[F.col(c) for c in columns])
        halos = (tails.withColumn("_halo", F.collect_list(payload).over(before))
                      .withColumn("_first", F.row_number().over(first_in_chunk) == 1)
                      .where("_first")
                      .select(key, "_chunk", F.explode("_halo").alias("_row"))
                      .select(*[F.col("_row")[c].alias(c) for c in columns], "_chunk")
                      .withColumn("_is_halo", F.lit(True)))
        rows = rows.withColumn("_is_halo", F.lit(False)).unionByName(halos)
    else:
        rows = rows.withColumn("_is_halo", F.lit(False))
    spec = Window.partitionBy(key, "_chunk").orderBy(*forward(order))
    out = rows.select(*columns, "_is_halo", *build(spec))
    return out.where(~F.col("_is_halo")).drop("_is_halo")

