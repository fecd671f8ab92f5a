"""Fuzzy passages that documents share, by chaining word k-mers.

Sampled five-word seeds are joined to their first occurrence in the corpus, and
so are runs of neighbouring seeds: the parts of a passage may each occur in some
other document first, but a long run leads to a document that has them together.
Matches between two documents that keep their order form a chain; a Fenwick
tree finds each match's best predecessor, where words skipped on either side
cost.  Every chain, even of one match, is extended word by word into the text
around it, and only then judged by its length and similarity.

Most single matches are stock phrases between unrelated texts.  Every seed
therefore carries two 32-bit sets of the words before and after it.  A match
inside a shared passage has such words in common on one side at least; the
others are dropped before any text is read again.

A seed or run is only ever paired with its first occurrence, so a passage that
very many documents share gives a few matches per document and not one per pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.text import utf8
from matchday.operators.iterative import StepStore

SEED_WORDS = 5
WINDOW = 8  # one seed at least is taken from this many in a row
RUNS = (2, 4, 8)  # seeds in a run; eight span about 36 words
LOOK_BACK = 8  # a seed that one of so many before it equals is left out
GAP_COST = 0.2  # per skipped word, against SEED_WORDS gained per match
WIDEST_GAP = 2 * WINDOW  # words without a match; chains end there, and extension decides whether they go on
EDIT_COST, GIVE_UP = 2, 16  # extension: cost of an edited word against 1 per equal word, and the loss that ends it
MOST_SKIPPED = 6  # words one edit can add, drop or replace
NEARBY = 12  # words in the sets before and after a seed
LEAST_NEARBY = 0.5  # share of such a set that both places must have on one side
RUN = "seed bigint, doc_id bigint, place bigint"
SEED = RUN + ", nearby bigint"
CHAIN = "doc_id bigint, first_word bigint, n_words bigint, source_id bigint, source_word bigint, source_words bigint"
PASSAGE = CHAIN + ", similarity double, more boolean"
SLICE = "doc_id bigint, start bigint, stop bigint, here boolean, there boolean, words binary"
SLICE_STEP = 32  # slices of a text start and end at multiples of this, so that many chains ask for the same one
SLICE_BYTES = 16 << 20  # of slices per Arrow batch


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all others."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def seeds(text: bytes) -> np.ndarray:
    """The text's sampled seeds, the smallest hash of every window: rows of hash, place and words nearby."""
    words = text.lower().split()
    if len(words) < SEED_WORDS:
        return np.empty((3, 0), np.int64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
    for i in range(SEED_WORDS):
        hashes = _mixed(hashes + single[i:i + len(hashes)])
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # Text that repeats itself ("the the the") keeps the seeds of its first turn; extension covers the rest.
    new = np.ones(len(places), bool)
    for back in range(1, LOOK_BACK + 1):
        new[back:] &= hashes[places[back:]] != hashes[places[:-back]]
    places = places[new]
    bits = np.pad(np.uint64(1) << (single & np.uint64(31)), NEARBY)
    nearby = np.lib.stride_tricks.sliding_window_view(bits, NEARBY)
    before, after = (np.bitwise_or.reduce(nearby[places + shift], axis=1) for shift in (0, NEARBY + SEED_WORDS))
    return np.stack([hashes[places].view(np.int64), places, (before | after << np.uint64(32)).view(np.int64)])


def _document_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [seeds(text) for text in utf8(batch.column("text"))]
        ids = np.repeat(np.array(batch.column("doc_id").to_pylist(), np.int64), [f.shape[1] for f in found])
        hashes, *rest = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes, ids, *rest)], names=_names(SEED))


def _seed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs of neighbouring repeated seeds, each at the place of its first seed."""
    for batch in batches:
        lists = batch.column("seeds")
        sizes = lists.value_lengths().to_numpy()
        place, seed = (c.to_numpy() for c in lists.flatten().flatten())
        ids = np.repeat(batch.column("doc_id").to_numpy(), sizes)
        parts = []
        for size in RUNS:
            starts = np.flatnonzero(ids[:max(0, len(ids) - size + 1)] == ids[size - 1:])
            hashes = np.full(len(starts), size, np.uint64)
            for i in range(size):
                hashes = _mixed(hashes + seed[starts + i].view(np.uint64))
            parts.append([hashes.view(np.int64), *(c[starts] for c in (ids, place))])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=_names(RUN))


class PrefixMaximum:
    """Fenwick tree: the largest (score, item) stored at or before a place."""

    def __init__(self, size: int):
        self.tree = [(0.0, -1)] * (size + 1)

    def add(self, place: int, score: float, item: int) -> None:
        while place < len(self.tree):
            if self.tree[place][0] < score:
                self.tree[place] = (score, item)
            place += place & -place

    def best(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.tree[place])
            place -= place & -place
        return found


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches (place here, place there) into the best ordered chains, without overlap.

    A chain scores ``SEED_WORDS`` per match less ``GAP_COST`` per word between
    its matches on either side.  Storing score + cost * (sum of places) turns
    the best predecessor into a prefix maximum.
    """
    matches = sorted(set(matches))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree, scores, before = PrefixMaximum(len(rank)), [], []
    # Matches at the same place here cannot follow each other: add them once the place is done.
    waiting: list[int] = []
    for item, (x, y) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < x:
            for i in waiting:
                tree.add(rank[matches[i][1]], scores[i] + GAP_COST * sum(matches[i]), i)
            waiting = []
        stored, previous = tree.best(rank[y] - 1)
        gain = stored - GAP_COST * (x + y)
        scores.append(SEED_WORDS + max(0.0, gain if previous >= 0 else 0.0))
        before.append(previous if previous >= 0 and gain > 0 else -1)
        waiting.append(item)
    chains, used = [], [False] * len(matches)
    for item in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        links = []
        while item >= 0 and not used[item]:
            used[item] = True
            links.append(matches[item])
            item = before[item]
        if links:
            chains.append(links[::-1])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = _names(CHAIN)
    for batch in batches:
        rows = []
        for doc_id, matches in zip(batch.column("doc_id").to_pylist(), batch.column("matches").to_pylist()):
            sources = defaultdict(list)
            for match in matches:
                sources[match["source_id"]].append((match["place"], match["source_place"]))
            for source_id, pairs in sources.items():
                for links in chain(pairs):
                    first = last = links[0]
                    for link in [*links[1:], None]:
                        if link is None or max(link[0] - last[0], link[1] - last[1]) > WIDEST_GAP + SEED_WORDS:
                            rows.append((doc_id, first[0], last[0] - first[0] + SEED_WORDS,
                                         source_id, first[1], last[1] - first[1] + SEED_WORDS))
                            first = link
                        last = link
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted ranges of words of every text, which is split once for all of them."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.bool_()] * 2 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names=_names(SLICE))

    for batch in batches:
        rows, size = [], 0
        for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")),
                                        batch.column("wanted").to_pylist()):
            words = text.lower().split()
            for at in wanted:
                rows.append((doc_id, *at.values(), b" ".join(words[at["start"]:at["stop"]])))
                size += len(rows[-1][-1])
                if size > SLICE_BYTES:
                    yield table(rows)
                    rows, size = [], 0
        yield table(rows)


def _with_words(chains: DataFrame, texts: DataFrame, margin: int, store: StepStore) -> DataFrame:
    """Add the words of both sides of each chain and ``margin`` words around them (``here``, ``there``).

    The distinct ranges per document depend on its length only, however many
    chains lead to it.  Each is marked with the sides that need it.
    """
    def around(doc_id: str, first: str, size: str) -> Column:
        start = F.greatest(F.col(first) - margin, F.lit(0))
        stop = F.col(first) + F.col(size) + margin
        return F.struct(F.col(doc_id).alias("doc_id"), (start - start % SLICE_STEP).alias("start"),
                        (stop + F.pmod(-stop, F.lit(SLICE_STEP))).alias("stop"))

    asking = chains.withColumns({"here_at": around("doc_id", "first_word", "n_words"),
                                 "there_at": around("source_id", "source_word", "source_words")})
    sides = F.array(*(F.struct(F.col(f"{side}_at").alias("at"), F.lit(side).alias("side")) for side in ("here", "there")))
    wanted = (asking.select(F.inline(sides)).groupBy("at")
              .agg(*(F.bool_or(F.col("side") == side).alias(side) for side in ("here", "there")))
              .groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "at.stop", "here", "there")).alias("wanted")))
    slices = store.put(texts.join(wanted, "doc_id").mapInArrow(_slices, SLICE))
    for side in ("there", "here"):  # "here" last: that leaves the rows spread over the documents
        found = slices.where(side).select(F.struct("doc_id", "start", "stop").alias(f"{side}_at"), F.col("words").alias(side))
        asking = asking.join(found, f"{side}_at")
    return asking


def _next_match(a: list[bytes], b: list[bytes], i: int, j: int) -> tuple[int, int]:
    """Words to skip from an edit at ``i`` and ``j`` until the texts agree again; (1, 1) if they don't soon."""
    for most in range(1, MOST_SKIPPED + 1):
        if a[i + most:i + most + 1] == b[j + most:j + most + 1] != []:
            return most, most
        for fewer in range(most):
            for x, y in ((most, fewer), (fewer, most)):
                # One equal word is often chance where the places shift.
                if a[i + x:i + x + 2] == b[j + y:j + y + 2] and i + x + 2 <= len(a):
                    return x, y
    return 1, 1


def reach(a: list[bytes], b: list[bytes]) -> tuple[int, int]:
    """How many words at the start of ``a`` and of ``b`` belong together, edits included."""
    i = j = score = 0
    best = (0, 0, 0)
    while i < len(a) and j < len(b) and score > best[0] - GIVE_UP:
        if a[i] == b[j]:
            i, j, score = i + 1, j + 1, score + 1
            if score > best[0]:
                best = (score, i, j)
        else:
            x, y = _next_match(a, b, i, j)
            i, j, score = i + x, j + y, score - EDIT_COST * max(x, y)
    return best[1:]


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    everything = (1 << len(a)) - 1
    row = everything
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & everything
    return len(a) - row.bit_count()


def _extended(min_words: int, min_similarity: float, margin: int):
    """Extend chains by about ``margin`` words per side at most; ``more`` marks those that may go on beyond."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _names(PASSAGE)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                x, n, y, m = (row[c] for c in ("first_word", "n_words", "source_word", "source_words"))
                here, there = row["here"].split(), row["there"].split()
                start, source_start = x - row["here_at"]["start"], y - row["there_at"]["start"]
                left, source_left = reach(here[:start][::-1], there[:source_start][::-1])
                after, source_after = here[start + n:], there[source_start + m:]
                right, source_right = reach(after, source_after)
                a = here[start - left:start + n + right]
                b = there[source_start - source_left:source_start + m + source_right]
                # The ends may have been edited, hence the allowance of a window.
                if max(len(a), len(b)) + 2 * WINDOW < min_words:
                    continue
                similarity = common_words(a, b) / max(len(a), len(b))
                if similarity >= min_similarity:
                    more = max(left, source_left, right, source_right) > margin - MOST_SKIPPED
                    rows.append((row["doc_id"], x - left, len(a), row["source_id"], y - source_left, len(b), similarity, more))
            columns = list(zip(*rows)) or [()] * len(names)
            kinds = [pa.int64()] * 6 + [pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
    return extend


def _first_matches(found: DataFrame) -> DataFrame:
    """The rows whose ``seed`` occurs more than once, with the place of its first occurrence.

    Rows move once, to the others of their seed, and are never joined.
    """
    columns = found.columns[1:]
    occurrences = Window.partitionBy("seed").orderBy(*columns)
    return (found.withColumns({**{f"source_{c.removeprefix('doc_')}": F.first(c).over(occurrences) for c in columns},
                               "_before": F.lag("seed").over(occurrences), "_after": F.lead("seed").over(occurrences)})
            .where("_before is not null or _after is not null").drop("_before", "_after"))


def _alike_nearby() -> Column:
    """Whether the words before or those after both places are largely the same."""
    def alike(side: int) -> Column:
        here, there = (F.col(c).bitwiseAND(F.lit(side)) for c in ("nearby", "source_nearby"))
        most = F.greatest(F.bit_count(here), F.bit_count(there))
        return (most > 0) & (F.bit_count(here.bitwiseAND(there)) >= LEAST_NEARBY * most)
    return alike(0xFFFFFFFF) | alike(-1 << 32)


def _uncovered(passages: DataFrame) -> DataFrame:
    """Without those that lie by half or more in an earlier one: chains of two documents can grow into one passage."""
    end = F.col("first_word") + F.col("n_words")
    earlier = (Window.partitionBy("doc_id", "source_id").orderBy("first_word", F.desc("n_words"), "source_word")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (passages.withColumn("_covered", F.max(end).over(earlier))
            .where(F.col("_covered").isNull() | (2 * (F.col("_covered") - F.col("first_word")) < F.col("n_words")))
            .drop("_covered"))


def shared_passages(docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8) -> DataFrame:
    """Passages that repeat an earlier document's, exactly or with edits.

    Returns one row per passage: ``doc_id``, ``first_word``, ``n_words``, where
    it came from (``source_id``, ``source_word``, ``source_words``) and the
    ``similarity`` of the two.  Sources have smaller ids; repeats inside one
    document are not reported.  A passage counts from about ``min_words``
    words on, up to a sampling window at either end.  Words are compared in
    lower case.  Null and short texts have no passages, and neither have rows
    without a ``doc_id``.  Rows that share a ``doc_id`` count as one document.  Only ``doc_id`` and ``text`` are read.
    """
    store = StepStore(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    repeated = store.put(_first_matches(texts.mapInArrow(_document_seeds, SEED)), pin=True)
    store.free_shuffles()
    runs = (repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "seed"))).alias("seeds"))
            .mapInArrow(_seed_runs, RUN))
    run_matches = store.put(_first_matches(runs).where("doc_id != source_id").drop("seed"))
    store.free_shuffles()
    matches = (repeated.where(_alike_nearby()).where("doc_id != source_id").drop("seed", "nearby", "source_nearby")
               .unionByName(run_matches))
    chains = store.put(
        matches.groupBy("doc_id").agg(F.collect_set(F.struct("place", "source_id", "source_place")).alias("matches"))
        .mapInArrow(_chains, CHAIN), pin=True)

    margin, passages = min_words, None
    while passages is None or not chains.isEmpty():
        store.free_shuffles()
        grown = _with_words(chains, texts, margin, store).mapInArrow(
            _extended(min_words, min_similarity, margin), PASSAGE)
        extended = store.put(_uncovered(grown), pin=True)
        whole = extended.where("not more")
        passages = whole if passages is None else passages.unionByName(whole)
        chains, margin = extended.where("more").drop("similarity", "more"), 4 * margin

    return _uncovered(passages.drop("more"))
