"""Toxic text by compression distance.

Two zstandard dictionaries hold the word openings that toxic and ordinary
documents, respectively, use far more often than the other kind.  Each word of
a document is a window: it is compressed with either dictionary, and it counts
as a hit when the toxic one makes it shorter by enough bytes.  How many bytes
are enough, and how likely a document with a given number of hits is toxic, is
calibrated on the labelled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.text import utf8
from matchday.operators.iterative import StepStore

OPENINGS = (5, 8)  # characters of a word that are counted, the space before it included
DICTIONARY_BYTES = 1000
MIN_DOCUMENTS = 4
LEAST_EVIDENCE = 0.05  # of an opening, against the strongest one of its kind
#: Zstandard stores a window as it is unless compression gains a few bytes.  This
#: repetitive text goes behind every word, so that it always does.
CARRIER = b"        " + 3 * b" the and of to "
MARGINS = range(1, 9)
MOST_HITS = 8


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    margin: int = 1
    #: Probability of the toxic label by number of hits, the last for that many or more.
    scores: tuple[float, ...] = ()


def opening_counts(texts: DataFrame) -> DataFrame:
    """(opening, toxic, ordinary): labelled documents that have a word with this opening.

    ``texts`` has ``text`` and ``toxic`` (0 or 1).
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
    openings = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(
        *(F.substring(F.concat(F.lit(" "), w, F.lit(" ")), 1, size) for size in OPENINGS)))))
    return (texts.select("toxic", F.explode(openings).alias("opening")).where("opening != '  '")
            .groupBy("opening").agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                                    F.count_if(F.col("toxic") == 0).alias("ordinary")))


def _dictionary(counts: DataFrame, kind: str, other: str, totals: dict[str, int], ratio: float) -> bytes:
    """The most telling openings of one kind of text, the best at the end, where they cost least to refer to."""
    share = F.col(kind) / max(1, totals[kind])
    rival = (F.col(other) + 1) / max(1, totals[other])
    best = (counts.where((F.col(kind) >= MIN_DOCUMENTS) & (share > ratio * rival))
            .select("opening", (F.col(kind) * F.log(share / rival)).alias("evidence"))
            .orderBy(F.col("evidence").desc(), F.length("opening").desc(), "opening")
            .limit(DICTIONARY_BYTES).collect())
    content = b""
    for row in best:
        if row["evidence"] < LEAST_EVIDENCE * best[0]["evidence"]:
            break
        opening = row["opening"].encode()
        if opening.strip() not in content and len(content) + len(opening) <= DICTIONARY_BYTES:
            content = opening + content
    return content or b" " * 8


def train_dictionaries(labelled: DataFrame) -> ToxicityModel:
    """Fit both dictionaries on all rows of ``labelled`` (``text``, ``toxic``)."""
    store = StepStore(labelled.sparkSession, "toxicity")
    counts = store.put(opening_counts(labelled).where(f"greatest(toxic, ordinary) >= {MIN_DOCUMENTS}"), pin=True)
    totals = labelled.select(F.count_if(F.col("toxic") == 1).alias("toxic"),
                             F.count_if(F.col("toxic") == 0).alias("ordinary")).first().asDict()
    return ToxicityModel(_dictionary(counts, "toxic", "ordinary", totals, 4.0),
                         _dictionary(counts, "ordinary", "toxic", totals, 2.0))


class WindowGains(dict):
    """Bytes by which the toxic dictionary beats the ordinary one on a word, kept once computed."""

    def __init__(self, model: ToxicityModel, capacity: int = 300_000):
        options = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, target_length=64, min_match=3, window_log=12, hash_log=10,
            chain_log=10, search_log=5, write_content_size=False, write_dict_id=False)
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            # The last bytes of a dictionary are not indexed, so they hold nothing of use.
            dictionary = zstandard.ZstdCompressionDict(content + b"\n" * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=options)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options))
        self.capacity = capacity

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.capacity:
            self.clear()
        ordinary, toxic = (len(c.compress(b" " + word + b" " + CARRIER)) for c in self.compressors)
        self[word] = ordinary - toxic
        return ordinary - toxic


@lru_cache(maxsize=1)
def _window_gains(model: ToxicityModel) -> WindowGains:
    """One store per worker process, so that it lasts from batch to batch."""
    return WindowGains(model)


def window_hits(text: Column, model: ToxicityModel) -> Column:
    """For each margin in ``MARGINS``, the words whose gain reaches it (array of counts)."""

    @F.arrow_udf("array<int>")
    def hits(texts: pa.Array) -> pa.Array:
        gains = _window_gains(model)
        rows = []
        for text in utf8(texts):
            found = [g for g in map(gains.__getitem__, text.decode().lower().encode().split()) if g > 0]
            rows.append([sum(g >= margin for g in found) for margin in MARGINS])
        return pa.array(rows, pa.list_(pa.int32()))

    return hits(text)


def calibrate(model: ToxicityModel, hits: DataFrame) -> ToxicityModel:
    """Choose the margin and the scores from labelled rows (``hits``, ``toxic``).

    The table of counts by margin, hits and label is small whatever the input.
    The margin that misjudges fewest rows wins.  Scores never fall with more hits.
    """
    counted = (hits.select("toxic", F.posexplode("hits").alias("margin", "n"))
               .groupBy("margin", F.least("n", F.lit(MOST_HITS)).alias("n")).agg(
                   F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")))
    table = {(r["margin"], r["n"]): (r["toxic"], r["ordinary"]) for r in counted.collect()}
    best = (math.inf, MARGINS[0], (0.0,) * (MOST_HITS + 1))
    for place, margin in enumerate(MARGINS):
        scores, wrong = [], 0
        for n in range(MOST_HITS + 1):
            toxic, ordinary = table.get((place, n), (0, 0))
            rate = (toxic + 0.1) / (toxic + ordinary + 0.2) if toxic + ordinary else 0.0
            scores.append(max([rate, *scores]))
            wrong += ordinary if scores[-1] >= 0.5 else toxic
        best = min(best, (wrong, margin, tuple(scores)))
    return ToxicityModel(model.toxic, model.ordinary, *best[1:])


def _sample(known: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of their ``doc_id``; all rows if there are no more."""
    share = size / max(1, known.count())
    return known if share >= 1 else known.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = 100_000) -> DataFrame:
    """Score every document; labels are learnt only from rows where ``held_out`` is false.

    The dictionaries are fitted on about ``training_rows`` labelled documents.
    That many ids fit in a broadcast, so that no text is shuffled.  Margin and
    scores are calibrated on all labels.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from a score of 0.5 on), one row per input row.  Null and empty texts have
    no hits and get the score of such texts.  Documents without a label are
    scored like the others; null labels are ignored.  Without any labels every
    score is 0.  Only ``doc_id`` and ``text`` are read of ``docs``.
    """
    store = StepStore(docs.sparkSession, "toxicity-scores")
    texts = docs.select("doc_id", "text")
    known = labels.where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic").distinct()
    model = train_dictionaries(texts.join(F.broadcast(_sample(known, training_rows)), "doc_id"))
    hits = store.put(texts.select("doc_id", window_hits(F.col("text"), model).alias("hits")), pin=True)
    model = calibrate(model, hits.join(known, "doc_id"))
    n = F.least(F.element_at("hits", model.margin - MARGINS[0] + 1), F.lit(MOST_HITS))
    score = F.element_at(F.array(*map(F.lit, model.scores)), n + 1)
    return hits.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                       (score >= 0.5).cast("int").alias("predicted"))
