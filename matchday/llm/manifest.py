"""A Merkle tree over a dataset, so that every document can be checked on its own.

The documents of a source, in the order of their ids, are the leaves of the
source's tree.  Every three neighbouring nodes are hashed into their parent
until one is left, and the trees of all sources are joined to one root in the
same way.  A document's proof holds the siblings on its way to the root.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's
parent is the one whose interval contains its own; both are looked for in the
same bucket of the level, so this is a join on equal keys.  What is left of the
parent's interval without the node's own belongs to its siblings.

A level has a third of the rows of the one below, and proofs are handed down
from the root: no node is joined with more than its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.iterative import StepStore

FANOUT = 3


def _no_path() -> Column:
    return F.array().cast("array<struct<before: string, after: string>>")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is ``-``."""
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def document_digest(text: Column | None = None) -> Column:
    """The leaf of a row of ``documents``, with another ``text`` if one is given."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"),
                       F.col("text") if text is None else text)


def proof_digest(path: Column) -> Column:
    """One hash of all siblings, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def ranked(store: StepStore, rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``low``, the row's rank from 0 in its group, and ``n``, the size of the group.

    Rows are sorted in ranges, so a large group is spread over many tasks; only
    the row counts per group and range are summed up.
    """
    by_group = F.col(group).asc_nulls_first()
    placed = store.put(rows.repartitionByRange(by_group, *order).sortWithinPartitions(by_group, *order)
                       .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), pin=True)
    ranges = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(
        F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    window = Window.partitionBy("_group")
    before = F.sum("_rows").over(window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumns({"_before": F.coalesce(before, F.lit(0)), "n": F.sum("_rows").over(window)})
    return (placed.join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part")))
            .withColumn("low", F.col("_at") - F.col("_start") + F.col("_before"))
            .drop("_group", "_range", "_part", "_at", "_start", "_rows", "_before"))


def proven(store: StepStore, leaves: DataFrame, group: str) -> DataFrame:
    """Add ``top`` and ``path`` to leaves with ``digest``, ``low`` and ``n``.

    ``top`` is the last node of the leaf's group, and ``path`` lists for every
    level the joined digests of the siblings before and after.
    """
    leaves = store.put(leaves, pin=True)
    largest = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.select(F.col(group).alias("_group"), "n", "low", (F.col("low") + 1).alias("high"), "digest")
    levels, width = [], 1
    while width < largest:
        children = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        parents = (nodes.where(F.col("n") > width)
                   .groupBy("_group", "n", F.floor(F.col("low") / (width * FANOUT)).alias("bucket"))
                   .agg(children.alias("children"))
                   .select("_group", "n", "bucket", F.col("children")[0]["low"].alias("low"),
                           F.element_at("children", -1)["high"].alias("high"), "children",
                           F.sha2(F.array_join("children.digest", ""), 256).alias("digest")))
        width *= FANOUT
        nodes = store.put(parents, pin=True)
        levels.append((width, nodes))

    def attached(below: DataFrame, parents: DataFrame, width: int) -> DataFrame:
        """The nodes below with their ``top`` and ``path``, or their own digest if they have no parent."""
        above = parents.select(F.col("_group").alias("_above"), F.col("bucket").alias("_bucket"),
                               F.struct("low", "high", "children", "top", "path").alias("_parent"))
        inside = (F.col("_parent.low") <= F.col("low")) & (F.col("high") <= F.col("_parent.high"))
        siblings = F.struct(
            F.array_join(F.filter("_parent.children", lambda c: c["high"] <= F.col("low"))["digest"], "").alias("before"),
            F.array_join(F.filter("_parent.children", lambda c: c["low"] >= F.col("high"))["digest"], "").alias("after"))
        has_parent = F.col("_parent").isNotNull()
        return (below.join(above, F.col("_group").eqNullSafe(F.col("_above")) & inside
                           & (F.floor(F.col("low") / width) == F.col("_bucket")), "left")
                .withColumns({"top": F.when(has_parent, F.col("_parent.top")).otherwise(F.col("digest")),
                              "path": F.when(has_parent, F.concat(F.array(siblings), F.col("_parent.path")))
                              .otherwise(_no_path())})
                .drop("_above", "_bucket", "_parent"))

    below = [(1, leaves.withColumns({"_group": F.col(group), "high": F.col("low") + 1})), *levels]
    done = below[-1][1].withColumns({"top": F.col("digest"), "path": _no_path()})
    for (_, nodes), (width, _) in zip(below[-2::-1], below[:0:-1]):
        done = attached(nodes, done, width)
    return done.drop("_group", "high")


def dataset_manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """The leaf, subroot, root and proof path of every document.

    Returns ``doc_id``, ``source``, ``leaf``, ``subroot`` (its source's node),
    ``root`` and ``path`` (see :func:`folded_root`), and the ``carried``
    columns, computed from ``docs``.  Nulls in any column are hashed as such, and a
    null source is a source of its own, before all others.  Rows that share a
    source and ``doc_id`` are leaves of their own, in the order of their digests; so are
    repeated rows.  Other columns play no part.  An empty table has an empty manifest.
    """
    store = StepStore(docs.sparkSession, "manifest")
    leaves = docs.select("doc_id", "source", document_digest().alias("digest"),
                         *(column.alias(name) for name, column in carried.items()))
    by_id = [F.col("doc_id").asc_nulls_first(), F.col("digest")]
    leaves = store.put(proven(store, ranked(store, leaves, "source", by_id), "source"), pin=True)
    subroots = leaves.where(F.col("low") == 0).select("source", F.col("top").alias("digest"), F.lit(0).alias("all"))
    subroots = proven(store, ranked(store, subroots, "all", [F.col("source").asc_nulls_first()]), "all").select(
        F.col("source").alias("_source"), F.col("top").alias("root"), F.col("path").alias("_path"))
    return (leaves.join(subroots, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                    F.concat("path", "_path").alias("path"), *carried))
