"""Finding passages of benchmark items in documents.

Every run of ten words of an item is a string to look for.  The search is the
one of Wu and Manber: a table says for each block of bytes how far the next
possible occurrence can end behind it, so most of a text is never looked at.
Where the distance is zero, the strings whose head ends in that block are
compared with the text.

Texts are compared as words of letters and digits, with A-Z in lower case, so
punctuation and line breaks make no difference.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import utf8
from matchday.operators.iterative import StepStore

#: Bytes of item texts that are searched for at once; more are split over several passes.
PART_BYTES = 1 << 22
BLOCK = 8

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
#: Maps A-Z to lower case and ASCII bytes that belong to no word to blanks.
_PLAIN = bytes(ord(chr(b).lower()) if b in _LETTERS_AND_DIGITS else b if b >= 128 else 32 for b in range(256))

FOUND = "struct<n_words: bigint, ranges: array<struct<first: int, until: int>>, items: array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def joined(words: list[bytes]) -> bytes:
    """The words with a blank around each, so that only whole words are found."""
    return b" %s " % b" ".join(words)


class StringTables:
    """Shift and bucket tables for strings of similar length."""

    def __init__(self, strings: Iterable[bytes]):
        self.strings = set(strings)
        self.head = min(map(len, self.strings))
        self.block = min(BLOCK, self.head)
        self.furthest = self.head - self.block + 1
        self.shifts: dict[bytes, int] = {}
        lengths = defaultdict(set)
        for wanted in self.strings:
            for left in range(self.furthest):
                end = self.head - left
                block = wanted[end - self.block:end]
                if self.shifts.get(block, self.furthest) > left:
                    self.shifts[block] = left
            lengths[wanted[self.head - self.block:self.head]].add(len(wanted))
        self.lengths = dict(lengths)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, string) of every occurrence in ``text``."""
        shift, block, furthest, end = self.shifts.get, self.block, self.furthest, self.head
        while end <= len(text):
            left = shift(text[end - block:end], furthest)
            if left:
                end += left
                continue
            start = end - self.head
            for length in self.lengths[text[end - block:end]]:
                if (found := text[start:start + length]) in self.strings:
                    yield start, found
            end += 1


class ItemSearch:
    """Looks for all windows of some items, given as (item_id, text)."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        holders = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                holders[joined(words[start:start + window])].add(item_id)
        self.holders = dict(holders)
        by_size = defaultdict(list)  # a few short strings would shorten the jumps for all others
        for wanted in self.holders:
            by_size[len(wanted).bit_length()].append(wanted)
        self.tables = [StringTables(strings) for strings in by_size.values()]

    def find(self, text: bytes) -> tuple[int, list[dict], list[str | None]]:
        """Number of words, ranges of words that lie in an occurrence, and the items that occur."""
        words = words_of(text)
        plain = joined(words)
        ranges: list[dict] = []
        found, at, word = set(), 0, 0
        for start, wanted in sorted(hit for table in self.tables for hit in table.occurrences(plain)):
            word += plain.count(b" ", at, start)
            at = start
            until = word + wanted.count(b" ") - 1
            if ranges and word <= ranges[-1]["until"]:
                ranges[-1]["until"] = max(until, ranges[-1]["until"])
            else:
                ranges.append({"first": word, "until": until})
            found.add(wanted)
        return len(words), ranges, list(set().union(*(self.holders[wanted] for wanted in found)))


def _search(text: Column, search) -> Column:
    """``search`` is a broadcast :class:`ItemSearch`."""
    kind = pa.struct([("n_words", pa.int64()),
                      ("ranges", pa.list_(pa.struct([("first", pa.int32()), ("until", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(search.value.find, utf8(texts)))) or [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    return find.asNondeterministic()(text)


def _covered(ranges: Column) -> Column:
    """How many words lie in at least one of the ranges."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("until"))
    return F.aggregate(F.array_sort(ranges), start, lambda done, r: F.struct(
        (done["n"] + F.greatest(F.lit(0), r["until"] - F.greatest(done["until"], r["first"]))).alias("n"),
        F.greatest(done["until"], r["until"]).alias("until")), lambda done: done["n"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the passages of ``benchmark`` (item_id, text) in the documents' ``text``.

    A document word is hit if it lies in ``window`` consecutive words that an
    item also has; an item with fewer words is looked for as a whole.  Adds
    ``n_words``, ``n_hit``, ``hit_ranges`` (word numbers from 0, the end
    excluded; they may overlap) and ``items`` (ids as text, in their order as
    text), replacing input columns of these names; all other columns and rows
    stay.  Null and empty texts have no words, and such items never occur.
    Rows of ``benchmark`` with the same ``item_id`` are one item; a null id
    is listed as null.

    The item texts go to every executor in parts of ``PART_BYTES`` at most
    (or one text, if that is longer).  Each further part takes one more pass.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    n_parts = -(-size // PART_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    store = StepStore(spark, "benchmark")
    found: list[str] = []
    for number in range(n_parts):
        rows = items.where("text is not null").where(part == number).distinct().collect()
        search = spark.sparkContext.broadcast(ItemSearch(((r["item_id"], bytes(r["text"])) for r in rows), window))
        if found:  # each part has Python workers, and their memory, to itself
            docs = store.put(docs)
        found.append(f"_found_{number}")
        docs = docs.withColumn(found[-1], _search(F.col("text"), search))
    ranges = F.flatten(F.array(*(F.col(c)["ranges"] for c in found)))
    items = F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in found))))
    return docs.withColumns({
        "n_words": F.col(found[0])["n_words"], "n_hit": _covered(ranges), "hit_ranges": F.array_sort(ranges),
        "items": F.array_sort(items)}).drop(*found)
