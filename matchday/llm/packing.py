"""Packing documents into fixed-length token sequences, similar documents together.

Words are hashed to vectors in a few dimensions and summed per document, so
documents with similar words get nearby points.  The points' places on a
Hilbert curve put the documents in one order; that order is cut into ranges,
and each range is tokenised and packed end to end.  Documents are cut wherever
a sequence ends, so only the last sequence of a range needs padding.
"""

from __future__ import annotations

import os
import re
import zlib
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.text import utf8

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast tokenizer overflows its stack on white space of about a million characters.
LONG_SPACE = 100_000
END_OF_DOCUMENT = 0
DIMENSIONS, LEVELS = 3, 10
SAMPLES_PER_RANGE = 200

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (integers below 2**bits).

    Works on the binary digits from the coarsest grid down: each level swaps
    or mirrors the axes so that neighbouring cells stay neighbours, and the
    digits are then Gray-decoded and interleaved.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            mirrored = (axes[i] & bit) != 0
            swap = np.where(mirrored, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(mirrored, below, swap)
            axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flips
    index = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((axis >> level) & 1)
    return index


def document_point(text: bytes) -> np.ndarray:
    """The text's words, hashed and projected: one value in [-1, 1] per dimension."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)
    if not len(hashes):
        return np.zeros(DIMENSIONS)
    directions = hashes.view(np.int8).reshape(-1, 8)[:, :DIMENSIONS]
    total = directions.sum(axis=0, dtype=np.int64)
    return np.tanh(total / (74.0 * 4.0 * np.sqrt(len(hashes))))


def curve_place(text: Column, tie: Column) -> Column:
    """A document's place on the curve as a double; ``tie`` spreads documents of one cell inside it."""

    @F.arrow_udf("double")
    def place(texts: pa.Array) -> pa.Array:
        points = np.array([document_point(t) for t in utf8(texts)]).reshape(-1, DIMENSIONS)
        cells = ((points + 1) / 2 * ((1 << LEVELS) - 1)).round()
        return pa.array(hilbert_index(cells, LEVELS).astype(np.float64))

    return place(text) + F.pmod(F.xxhash64(tie), F.lit(1 << 20)) / F.lit(float(1 << 20))


def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of a text, as the tokenizer description beside the ranks file defines them.

    Most texts take the faster tokenizer, which gives the same ids.  It knows
    no added tokens such as ``<|endoftext|>`` and fails on very long white space.
    """

    def __init__(self, ranks_file: str):
        self.fast = load_tokenizer(ranks_file)
        self.full = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")
        self.added = [token.content for token in self.full.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added) or (
                len(text) >= LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text)):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _pack(sequence_tokens: int, ranks_file: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks_file)
        sequence = offset = 0
        for batch in batches:
            rows = []
            ranges, ids = batch.column("range"), batch.column("doc_id").to_pylist()
            for part, doc_id, text in zip(ranges.to_pylist(), ids, utf8(batch.column("text"))):
                document = np.array([*encoder.encode(text.decode()), END_OF_DOCUMENT], "<u4")
                total = len(document)
                start = 0
                while start < total:
                    length = min(sequence_tokens - offset, total - start)
                    rows.append((doc_id, start, length, zlib.crc32(document[start:start + length]),
                                 total, (part << 40) + sequence, offset))
                    start, offset = start + length, offset + length
                    if offset == sequence_tokens:
                        sequence, offset = sequence + 1, 0
            names = [f.split()[0] for f in PIECES.split(", ")]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
    return pack


def pack_documents(docs: DataFrame, sequence_tokens: int = 1024, ranks_file: str | None = None) -> DataFrame:
    """Pack all documents; returns one row per piece of a document in a sequence.

    Each document is its token ids followed by id 0.  ``start`` counts the
    document's ids before the piece, ``offset`` the ids before it in its
    sequence, ``ids_crc32`` is the checksum of the ids as little-endian
    32-bit integers.  A null or empty text is a document of one token.  Rows
    that share a ``doc_id`` are packed one by one.  Other columns are ignored.
    ``ranks_file`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``;
    the ``.json`` description of the same name has to lie beside it.

    The curve is cut into as many ranges as the session has shuffle
    partitions, at quantiles of a sample: the sample only balances the
    ranges, every document is packed.  Documents on one spot of the curve,
    such as copies, are spread over that spot so that they can be cut too.
    """
    spark = docs.sparkSession
    if ranks_file is None:
        ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(1, docs.count()))
    places = texts.sample(fraction, seed=1).select(curve_place(F.col("text"), F.col("doc_id")).alias("place"))
    cuts = places.approxQuantile("place", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges)
    ranged = (texts.withColumn("place", curve_place(F.col("text"), F.col("doc_id")))
              .withColumn("range", F.array_size(F.filter(F.lit(sorted(cuts)) if cuts else F.array().cast("array<double>"),
                                                         lambda cut: cut <= F.col("place")))))
    return (ranged.repartitionById(n_ranges, F.col("range"))
            .sortWithinPartitions("range", "place", "doc_id")
            .select("range", "doc_id", "text")
            .mapInArrow(_pack(sequence_tokens, ranks_file), PIECES))
