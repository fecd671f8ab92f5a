"""Exact removal of repeated byte strings with suffix arrays.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier in the corpus.  The work is split so that equal strings always meet:

1. Every string of that length contains an *anchor*, the gram with the
   smallest hash inside it, and equal strings contain equal anchors.  Anchors
   that occur once are settled: nothing around them repeats.
2. Around an anchor, all strings that contain it lie in one *context*.  Equal
   contexts are settled too: all but the first go.
3. The different contexts of one anchor are put in suffix order by the
   difference-cover algorithm: sort the suffixes at two of every three places
   by triples, recurse on their names, merge in the rest.  Equal strings are
   then neighbours.

An anchor with very many different contexts, such as the edge of a passage that
countless documents quote, is not handed to one task: its strings are grouped
by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.manifest import ranked
from matchday.llm.text import utf8
from matchday.operators.iterative import StepStore

GRAM = 40
MANY_CONTEXTS = 1000
BLOCK_BYTES = 1 << 17  # sorted at a time; the arrays of a larger block leave the processor's cache
RANGE = "doc_id bigint, start bigint, stop bigint"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (positive integers) in order, by difference cover."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    # One extra place when n % 3 == 1 keeps the two halves of the recursion apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _names(s[sample], s[sample + 1], s[sample + 2]) + 1
    if names.max() < len(sample):
        in_order = sample[suffix_array(names)]
    else:
        in_order = np.empty(len(sample), np.int64)
        in_order[names - 1] = sample
    rank = np.zeros(n + 4, np.int64)
    rank[in_order] = np.arange(1, len(sample) + 1)
    in_order = in_order[in_order < n]
    rest = np.arange(0, n, 3)
    rest = rest[_sorted(_key(s[rest], rank[rest + 1]))[1]]
    # How many sampled suffixes precede each of the rest: those at places 3k+1
    # compare by (symbol, rank), those at 3k+2 by (symbol, symbol, rank).
    ahead = np.arange(len(rest))
    for cover, kind in ((1, in_order[in_order % 3 == 1]), (2, in_order[in_order % 3 == 2])):
        both = np.concatenate([kind, rest])
        key = _key(*(s[both + i] for i in range(cover)), rank[both + cover])
        ahead = ahead + np.searchsorted(key[:len(kind)], key[len(kind):])
    result = np.full(n, -1, np.int64)
    result[ahead] = rest
    result[result < 0] = in_order
    return result


def _key(*columns: np.ndarray) -> np.ndarray:
    """One number per row, in the order of the rows compared column by column."""
    key, kinds = columns[0], int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if kinds * width >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            kinds = int(key.max(initial=0)) + 1
        key, kinds = key * width + column, kinds * width
    return key


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and their places before."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)) >> (63 - bits):
        order = np.argsort(key)
        return key[order], order
    # Sorting numbers that hold key and place is several times faster than an argsort.
    both = np.sort(key << bits | np.arange(len(key)))
    return both >> bits, both & ((1 << bits) - 1)


def _names(*columns: np.ndarray) -> np.ndarray:
    """Rank of each row among the distinct rows, compared column by column."""
    key, order = _sorted(_key(*columns))
    names = np.zeros(len(key), np.int64)
    names[order[1:]] = np.cumsum(key[1:] != key[:-1])
    return names


def _window(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window, by doubling."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes."""
    values = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span = 1

    def joined(shift: int) -> np.ndarray:
        both = (values[:-shift] ^ (values[:-shift] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + values[shift:]
        return both ^ (both >> np.uint64(29))

    while 2 * span <= size:
        values = joined(span)
        span *= 2
    return joined(size - span) if size > span else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in some string of ``length`` bytes."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(np.frombuffer(text, np.uint8), GRAM)
    width = length - GRAM + 1
    smallest = _window(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_window(np.concatenate([edge, smallest, edge]), width, np.maximum) == hashes)
    return places, hashes[places]


def _anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [anchors(text, length)[1] for text in utf8(batch.column("text"))]
            marks = np.concatenate(marks or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(marks)], names=["anchor"])
    return find


def _contexts(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            marks, contexts, ids, starts, stops = ([] for _ in range(5))
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                places, hashes = anchors(text, length)
                left = np.maximum(places + GRAM - length, 0)
                right = np.minimum(places + length, len(text))
                marks.append(hashes)
                contexts += [digest(text[a:b], p - a) for p, a, b in zip(places.tolist(), left.tolist(), right.tolist())]
                ids.append(np.full(len(places), doc_id, np.int64))
                starts.append(left)
                stops.append(right)
            columns = [np.concatenate(marks or [np.empty(0, np.uint64)]).view(np.int64), np.array(contexts, np.uint64).view(np.int64),
                       *(np.concatenate(c or [np.empty(0, np.int64)]).astype(np.int64) for c in (ids, starts, stops))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)),
                                             names=["anchor", "context", "doc_id", "start", "stop"])
    return find


def repeated_in(pieces: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Ranges (doc_id, start, stop) of the pieces' strings that also start earlier in one of them."""
    text = np.frombuffer(b"\0".join(p[2] for p in pieces) + b"\0" * 8, np.uint8)
    sizes = np.array([len(p[2]) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order = suffix_array(text[:sizes.sum()].astype(np.int64) + 1)
    owner = piece[order]
    order = order[order - begins[owner] + length < sizes[owner]]
    if not len(order):
        return []
    owner = piece[order]
    docs, starts = (np.array([p[i] for p in pieces], np.int64)[owner] for i in (0, 1))
    starts = starts + order - begins[owner]
    # Neighbours are equal if their bytes are, eight at a time; the last eight may overlap.
    eights = np.lib.stride_tricks.sliding_window_view(text, 8).copy().view(np.uint64).ravel()
    same = np.ones(len(order) - 1, bool)
    for shift in [*range(0, length - 8, 8), length - 8]:
        column = eights[order + shift]
        same &= column[1:] == column[:-1]
    group = np.concatenate([[0], np.cumsum(~same)])
    by_place = np.lexsort((starts, docs, group))
    group, docs, starts = group[by_place], docs[by_place], starts[by_place]
    lead = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))[group]
    later = (docs != docs[lead]) | (starts != starts[lead])
    return merge_ranges(docs[later], starts[later], starts[later] + length)


def merge_ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int, int]]:
    """Join overlapping and touching ranges of one document; ``stops`` may come in any order."""
    if not len(docs):
        return []
    order = np.lexsort((starts, docs))
    docs, starts, stops = docs[order], starts[order], stops[order]
    # Each document's places are moved behind those of the one before, so that one running maximum serves all.
    shift = np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]])) * (int(stops.max()) + 1)
    reached = np.maximum.accumulate(stops + shift)
    first = np.flatnonzero(np.concatenate([[True], (starts + shift)[1:] > reached[:-1]]))
    last = np.concatenate([first[1:], [len(docs)]]) - 1
    return list(zip(docs[first].tolist(), starts[first].tolist(), (reached - shift)[last].tolist()))


def _sort_suffixes(length: int):
    """Handle whole anchors, in blocks of about ``BLOCK_BYTES``; rows come sorted by anchor."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(pieces):
            columns = list(zip(*repeated_in(pieces, length))) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "stop"])

        pieces, size, last = [], 0, None
        for batch in batches:
            for anchor, *piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "bytes"))):
                if anchor != last and size > BLOCK_BYTES:
                    yield result(pieces)
                    pieces, size = [], 0
                pieces.append(piece)
                size += len(piece[2])
                last = anchor
        if pieces:
            yield result(pieces)
    return find


def _by_string(pieces: DataFrame, length: int) -> DataFrame:
    """The same result for ``pieces`` of crowded anchors: group every string by its hash."""
    strings = pieces.select("doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("i"))
    content = F.substring("bytes", F.col("i") + 1, F.lit(length))
    strings = strings.select("doc_id", (F.col("start") + F.col("i")).alias("start"),
                             F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b"))
    place = F.struct("doc_id", "start")
    first = strings.groupBy("a", "b").agg(F.min(place).alias("first"))
    return (strings.join(first, ["a", "b"]).where(place != F.col("first"))
            .select("doc_id", "start", (F.col("start") + length).alias("stop")))


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges (doc_id, start, stop) covered by a string that also starts earlier; they may overlap."""
    store = StepStore(docs.sparkSession, "suffixes")
    # Written first, so that the join below can split an anchor that very many documents have.
    shared = store.put(docs.select("text").mapInArrow(_anchors(length), "anchor bigint").groupBy("anchor").count()
                       .where("count > 1").select("anchor"), pin=True)
    found = docs.mapInArrow(_contexts(length), "anchor bigint, context bigint, doc_id bigint, start bigint, stop bigint")
    found = store.put(found.join(shared, "anchor"), pin=True)
    place = F.struct("doc_id", "start", "stop")
    firsts = store.put(found.groupBy("anchor", "context").agg(F.min(place).alias("first")), pin=True)
    copies = found.join(firsts, ["anchor", "context"]).where(place != F.col("first")).select("doc_id", "start", "stop")

    crowds = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    cuts = (firsts.join(crowds, "anchor").select("anchor", "contexts", "first.*")
            .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "contexts", "start", "stop")).alias("cuts")))
    data = F.encode("text", "UTF-8")
    pieces = store.put(
        docs.join(cuts, "doc_id").select("doc_id", data.alias("data"), F.explode("cuts").alias("c"))
        .select("c.anchor", "c.contexts", "doc_id", "c.start",
                F.substring("data", (F.col("c.start") + 1).cast("int"), (F.col("c.stop") - F.col("c.start")).cast("int"))
                .alias("bytes")), pin=True)
    sorted_pieces = (pieces.where(F.col("contexts") <= MANY_CONTEXTS).select("anchor", "doc_id", "start", "bytes")
                     .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_suffixes(length), RANGE))
    return copies.unionByName(sorted_pieces).unionByName(
        _by_string(pieces.where(F.col("contexts") > MANY_CONTEXTS), length))


def _numbered(texts: DataFrame) -> DataFrame:
    """Move ``doc_id`` to ``_id`` and give each row an id of its own in the same order.

    Ids that are unique already are taken as they are, which spares sorting the texts.
    """
    odd_ids = texts.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    if odd_ids.isEmpty():
        return texts.withColumn("_id", F.col("doc_id"))
    rows = texts.withColumnRenamed("doc_id", "_id").withColumn("all", F.lit(0))
    rows = ranked(StepStore(texts.sparkSession, "rows"), rows, "all", [F.col("_id").asc_nulls_first(), F.col("text")])
    return rows.select(F.col("low").alias("doc_id"), "text", "_id")


LEFT = "n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary"


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Take out of every text the bytes that repeat an earlier string of ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes; a cut can fall inside a character.
    Earlier means a smaller ``doc_id``, or an earlier start in the same
    document.  Null texts count as empty.  A null ``doc_id`` comes before all
    others, and rows with the same one follow each other in the order of their
    texts.  Only ``doc_id`` and ``text`` are read.
    """
    texts = _numbered(docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")))
    ranges = (repeated_ranges(texts, length).groupBy("doc_id")
              .agg(F.collect_set(F.struct("start", "stop")).alias("ranges")))
    kinds = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf(f"struct<{LEFT}>")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(utf8(column), found.to_pylist()):
            spans = np.array([(s["start"], s["stop"]) for s in spans or ()], np.int64).reshape(-1, 2)
            merged = merge_ranges(np.zeros(len(spans), np.int64), spans[:, 0], spans[:, 1])
            edges = [0, *(edge for _, *span in merged for edge in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), len(merged), kept))
        return pa.array([dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), row)) for row in rows], kinds)

    return (texts.join(ranges, "doc_id", "left")
            .select("_id", cut.asNondeterministic()("text", "ranges").alias("left"))
            .select(F.col("_id").alias("doc_id"), "left.*"))
