"""Document fingerprints by weighted SimHash, and the search for similar ones.

Each distinct term of a text votes on 128 bits with the signs of its hash.
Its weight grows with its length and, slowly, with its count, so that short
words every text has say little.  The share of equal bits estimates the angle
between two texts' term vectors.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from math import cos, log, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import utf8

BITS = 128


def fingerprint(text: bytes) -> bytes:
    """16 bytes of weighted majority bits; all zero for a text without words."""
    terms = Counter(text.lower().split())
    if not terms:
        return bytes(BITS // 8)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), np.uint8).reshape(-1, BITS // 8)
    weights = np.array([len(term) * (1 + log(count)) for term, count in terms.items()], np.float32)
    votes = weights @ np.unpackbits(hashes, axis=1).astype(np.float32)
    return np.packbits(2 * votes > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine between the texts of two fingerprints, at least 0."""
    different = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    return max(0.0, cos(pi * different / BITS))


def similar_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (query, match) of ``fingerprint`` values (hex) at most ``radius`` bits apart.

    Cuts the bits into ``radius + 1`` blocks.  Two such fingerprints agree in
    one block at least, so there is one table per block, in which that block
    comes first and serves as the key.  Both inputs should hold distinct
    values; equal ones are not paired.
    """
    digits = BITS // 4
    edges = [digits * i // (radius + 1) for i in range(radius + 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        blocks = [F.concat(F.lit(f"{i}:"), F.substring("fingerprint", a + 1, b - a))
                  for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        return df.select(F.col("fingerprint").alias(name), F.explode(F.array(*blocks)).alias("block"))

    def half(name: str, start: int):
        return F.conv(F.substring(name, start, 16), 16, -10).cast("bigint")

    different = sum((F.bit_count(half("query", at).bitwiseXOR(half("match", at))) for at in (1, 17)), F.lit(0))
    return (tables(queries, "query").join(tables(fingerprints, "match"), "block")
            .where((F.col("query") != F.col("match")) & (different <= radius)).select("query", "match").distinct())


EDITED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in EDITED.split(", ")]
    before = None
    for batch in batches:
        rows = []
        for doc_id, borrowed, data in zip(batch.column("doc_id").to_pylist(), batch.column("borrowed").to_pylist(),
                                          utf8(batch.column("text"))):
            text, mark = data.decode(), fingerprint(data)
            if before:
                last_id, last_text, last_mark = before
                cut = len(last_text) // 3
                edited = (last_text[:len(last_text) - cut] + text[:cut]).encode()
                edited_mark = fingerprint(edited)
                rows.append((last_id, len(last_text), hashlib.sha256(edited).hexdigest(), last_mark.hex(),
                             edited_mark.hex(), likeness(last_mark, edited_mark), likeness(last_mark, mark)))
            before = None if borrowed else (doc_id, text, mark)
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, to see how well likeness follows an edit.

    The edit replaces the last third of a text by the beginning of the next
    document, in descending order of ``doc_id``; after the last one comes the
    first.  Null texts count as empty.  Rows that share a ``doc_id`` follow
    each other in the order of their texts.  Only ``doc_id`` and ``text`` are
    read.

    The order is cut into ranges of ids that are handled one by one.  Each
    range also gets the first document of the next, so that none needs more
    than its own rows.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = texts.approxQuantile("doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges)
    bounds = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))) if cuts else F.array().cast("array<bigint>")
    ranged = texts.withColumn("range", F.array_size(F.filter(bounds, lambda cut: cut < F.col("doc_id"))))
    firsts = {r["range"]: r["first"] for r in ranged.groupBy("range").agg(F.max("doc_id").alias("first")).collect()}
    filled = sorted(firsts)
    borrowers = {firsts[part]: filled[(i + 1) % len(filled)] for i, part in enumerate(filled)}
    # Rows without an id come last; they have a first one of their own if their range holds nothing else.
    to_null = F.lit(borrowers.pop(None, None)).cast("int")
    to = F.create_map(*(F.lit(x) for pair in borrowers.items() for x in pair)).cast("map<bigint,int>")
    lent = (texts.withColumn("range", F.when(F.col("doc_id").isNull(), to_null).otherwise(to[F.col("doc_id")]))
            .where(F.col("range").isNotNull()).groupBy("doc_id", "range").agg(F.min("text").alias("text"))
            .select("doc_id", "text", "range"))
    return (ranged.withColumn("borrowed", F.lit(False)).unionByName(lent.withColumn("borrowed", F.lit(True)))
            .repartitionById(n_ranges, F.col("range"))
            .sortWithinPartitions("range", "borrowed", F.col("doc_id").desc(), "text")
            .select("doc_id", "borrowed", "text").mapInArrow(_edit, EDITED))
