"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle.

A document's fingerprint is the bitwise majority over the XXH64 hashes of its
word shingles.  Two fingerprints are linked when few bits differ, and linked
documents form groups.

Finding the links: cut a 64-bit fingerprint into four 16-bit segments placed
on a ring.  If two fingerprints differ in at most t bits, then from some
segment on, the differences summed over the next 1, 2, 3, 4 segments never
exceed 1, 2, 3, 4 quarters of t.  For t = 3 that means: the first segment is
equal, the first two differ in at most one bit, the first three in at most
two.  The first two conditions are an equality join on 32 bits (every
fingerprint looks itself up under each allowed change of the second segment);
the third prunes pairs before the full distance is computed.

Only distinct fingerprints are compared, so copies never multiply into pairs,
and a fingerprint can have no more partners than the Hamming ball around it
holds points, however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import utf8
from matchday.operators.graph import component_labels
from matchday.operators.iterative import StepStore

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def simhash64(text: bytes, shingle_words: int) -> int:
    """Majority bits over the hashes of the text's word shingles; 0 without words.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit SimHash of a text column, as a signed bigint; null counts as empty."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([simhash64(t, shingle_words) for t in utf8(texts)], pa.int64())

    return simhash(text)


def _segment(value: Column, index: int) -> Column:
    shift = SEGMENT_BITS * (SEGMENTS - 1 - index % SEGMENTS)
    return F.shiftrightunsigned(value, shift).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _ring_key(value: Column, start: int, change: int = 0) -> Column:
    """Segment number, its bits, and the next segment's bits with ``change`` flipped."""
    second = _segment(value, start + 1).bitwiseXOR(F.lit(change).cast("bigint"))
    return (F.lit(start).cast("bigint") * (1 << 2 * SEGMENT_BITS)
            + _segment(value, start) * (1 << SEGMENT_BITS) + second)


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= SEGMENTS - 1:
        raise ValueError(f"max_distance must lie in 0..{SEGMENTS - 1}, so that one segment stays equal")
    budget = [max_distance * n // SEGMENTS for n in range(SEGMENTS + 1)]
    changes = [0] + ([1 << bit for bit in range(SEGMENT_BITS)] if budget[2] >= 1 else [])
    value = F.col("fingerprint")
    entries = fingerprints.select(
        value.alias("b"), F.explode(F.array(*(_ring_key(value, i) for i in range(SEGMENTS)))).alias("key"))
    probes = fingerprints.select(
        value.alias("a"),
        F.explode(F.array(*(_ring_key(value, i, c) for i in range(SEGMENTS) for c in changes))).alias("key"))
    start = F.shiftright("key", 2 * SEGMENT_BITS)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    ends_with = [F.bit_count(_segment(difference, i)) for i in range(SEGMENTS)]
    second, third = (F.element_at(F.array(*(ends_with[(i + k) % SEGMENTS] for i in range(SEGMENTS))),
                                  (start + 1).cast("int")) for k in (1, 2))
    return (probes.join(entries, "key")
            .where((F.col("a") < F.col("b"))
                   & (second + third <= budget[3])
                   & (F.bit_count(difference) <= max_distance))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id in the document's group (its own when
    nothing is linked).  Null, empty and blank texts all have fingerprint 0
    and so fall into one group.  Rows with a null id keep a null id; they
    never name a group unless it has no other member.  Other columns,
    whatever their names, are not read.  An empty table gives an empty result.
    """
    store = StepStore(docs.sparkSession, "near-duplicates")
    marked = store.put(docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), pin=True)
    return (marked.join(_linked_groups(marked, max_distance, store), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def _linked_groups(marked: DataFrame, max_distance: int, store: StepStore) -> DataFrame:
    """(fingerprint, label, component_id): the group of every fingerprint in ``marked`` (``id``, ``fingerprint``).

    ``label`` tells the groups apart, also those without any id.
    """
    groups = store.put(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), pin=True)
    links = fingerprint_links(groups.select("fingerprint"), max_distance)
    labels = component_labels(groups.select(F.col("fingerprint").alias("id")),
                              links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = labels.join(groups.withColumnRenamed("fingerprint", "id"), "id")
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return store.put(named.join(smallest, "label")
                     .select(F.col("id").alias("fingerprint"), "label", "component_id"), pin=True)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one row of each group: the one with the smallest ``doc_id``, nulls last.

    Between rows that share it, a hash of the text decides; of rows equal in
    both, any one stays.
    """
    store = StepStore(docs.sparkSession, "near-duplicate-removal")
    marked = store.put(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"),
                                   fingerprint(F.col("text"), shingle_words).alias("fingerprint")), pin=True)
    rows = marked.groupBy("id", "text_hash", "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash", "copies"))
    kept = store.put(rows.join(_linked_groups(marked, max_distance, store), "fingerprint")
                     .groupBy("label").agg(first.alias("first"))
                     .select(F.col("first.id").alias("_id"), F.col("first.text_hash").alias("_hash"),
                             F.col("first.copies").alias("_copies")), pin=True)

    def those(wanted: DataFrame) -> DataFrame:
        return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_semi")

    copied = kept.where("_copies > 1")
    if copied.isEmpty():
        return those(kept)
    return those(kept.where("_copies = 1")).unionByName(those(copied).dropDuplicates(["doc_id", "text"]))
