"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but no source is repeated
more than ``max_epochs`` times; what a full source cannot take is shared among
the others by weight until nobody is above its limit.  Whole repetitions apply
to all documents of a source; the remaining fraction is taken from the front
of a seeded shuffle, so the words taken come within about one document of the
target, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.iterative import StepStore

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(cycle, ((place - 1) % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``).

    The targets add up to ``total_share`` times all sizes, unless every source
    is at its limit.  Sources fill up in the order of limit over weight.  With
    the first k full, the common level is what they leave over the weight of
    the rest; that level rises while the next source would overflow and falls
    afterwards, so the answer is its maximum.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_share))
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
            .drop("level"))


def _shuffle_order(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _last_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the place in the shuffle up to which documents are taken once more.

    Sizes are first added up per slice of the shuffle, which finds the slice
    where a source's remaining words run out; only that slice, one in
    ``_BUCKETS`` of a source, is then put in order.
    """
    slice_of = F.shiftright("place", 64 - 12)
    in_order = Window.partitionBy("source").orderBy("slice")
    slices = (sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(in_order) - F.col("words")))
    last = (slices.join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select("s", "slice", "before", "rest"))
    one_by_one = Window.partitionBy("source").orderBy("place")
    return (sized.join(last, F.col("source").eqNullSafe(F.col("s")) & (slice_of == F.col("slice")))
            .groupBy("source", "place", "before", "rest").agg(F.sum("size").alias("size"))
            .withColumn("middle", F.col("before") + F.sum("size").over(one_by_one) - F.col("size") / 2)
            .groupBy("source", "before")
            .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("inside"),
                 F.min("place").alias("first"))
            # When not even the slice's first document fits, end just before it.
            .select(F.col("source").alias("s"), F.coalesce("inside", F.col("first") - 1).alias("last_place")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix repeats each document.

    Returns (documents, sources).  The first has ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``repetitions``, one row
    per input row; the second one row per source.  A null source is a source
    of its own; null and empty texts have size 0.  Rows that share a
    ``doc_id`` are taken together.  Only ``doc_id``, ``source`` and ``text``
    are read, so other columns may have any names.
    """
    store = StepStore(docs.sparkSession, "mixing")
    sized = store.put(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                  _shuffle_order("doc_id", seed).alias("place")), pin=True)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = water_fill(cyclic_weights(sizes, weights), total_share, max_epochs)
    epochs = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    plan = store.put(plan.withColumn("whole", F.floor(epochs + 1e-12))
                     .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))),
                     pin=True)
    sources = store.put(
        plan.join(_last_taken(sized, plan), F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest"), pin=True)
    documents = _with_repetitions(sized, sources, F.col("place"), "repetitions").select(
        "doc_id", "source", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        "repetitions")
    return documents, sources


def _with_repetitions(docs: DataFrame, sources: DataFrame, place: Column, name: str) -> DataFrame:
    """Join each document's source row and name its number of repetitions."""
    once_more = F.coalesce((place <= F.col("_last_place")).cast("int"), F.lit(0))
    plan = sources.select([F.col(c).alias(f"_{c}") for c in sources.columns])
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn(name, (F.col("_whole") + once_more).cast("int")))


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the input's columns."""
    _, sources = mix_sources(docs, seed=seed, **options)
    counted = _with_repetitions(docs, sources, _shuffle_order("doc_id", seed), "_repetitions")
    return (counted.where("_repetitions > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repetitions")))).select(docs.columns))
