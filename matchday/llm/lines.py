"""Removing lines that repeat an earlier line, exactly or up to a few edits.

If two strings are within t edits and one is cut into t + 1 segments, at least
one segment occurs unchanged in the other, at nearly the same position.  So
every line is indexed under its own segments and looked up under the
substrings of its own text that could match a segment of a line of the same or
a slightly smaller length.  Lines that meet in the index are compared with the
banded edit distance.

Lines meet in the index as 64-bit hashes, which are aggregated by key, so a
segment shared by very many lines is no burden.  Texts are compared only for
lines that met another one, and each comparison stops at its first match.
Many lines can share a segment without being alike, such as those made from one
template.  A line's marks, 64 bits that an edit changes little, tell most of
these apart: the lines under a crowded key only meet if they also share a block
of their marks, which spreads them over many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators.iterative import StepStore

#: Up to so many values are broadcast to drop rows before a shuffle.
MAX_SCREENED = 1 << 22
#: Keys with more lines than this are crowded.
CROWDED = 200


def _segment_start(length: Column, segment: int, segments: int) -> Column:
    return F.floor(length * segment / segments).cast("int")


def _key(line: Column, length: Column, segment: int, start: Column, size: Column) -> Column:
    """Hash of (indexed length, segment number, substring); ``start`` counts from 0."""
    return F.xxhash64(length, F.lit(segment), F.substring(line, start + 1, size))


def segment_keys(line: Column, max_edits: int) -> Column:
    """The keys a line is indexed under, one per segment."""
    n, length = max_edits + 1, F.char_length(line)
    return F.array(*(
        _key(line, length, i, _segment_start(length, i, n),
             _segment_start(length, i + 1, n) - _segment_start(length, i, n)) for i in range(n)))


def probe_keys(line: Column, max_edits: int) -> Column:
    """The keys under which lines of the same or a smaller length can share a segment.

    For a line shorter by ``d``, a match that leaves few enough edits on both
    sides shifts segment ``i`` by at most ``i`` from the front and by at most
    ``max_edits - i`` from the back.
    """
    n, own = max_edits + 1, F.char_length(line)
    keys = []
    for d in range(max_edits + 1):
        length = own - d
        for i in range(n):
            start, end = _segment_start(length, i, n), _segment_start(length, i + 1, n)
            for shift in range(max(-i, d - (max_edits - i)), min(i, d + max_edits - i) + 1):
                if d or shift:  # the line's own segments are in the index already
                    keys.append(_key(line, length, i, start + shift, end - start))
    return F.array(*keys)


def document_lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank: ``doc_id``, ``line_no``, ``line`` and 128 bits (a, b) for its text."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .withColumns({"a": F.xxhash64("line"), "b": F.xxhash64(F.lit(1), "line")}))


def screened(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``df`` without most of the rows whose ``column`` does not occur in ``wanted``, for use before a join.

    The wanted values, each in one row of ``wanted``, are mapped to slots, at
    least sixteen for each of them, and the slots are broadcast.  With more
    than ``MAX_SCREENED`` values all rows stay.
    """
    n_wanted = wanted.count()
    if n_wanted > MAX_SCREENED:
        return df
    n_slots = 1 << (16 * n_wanted).bit_length()
    slot = F.pmod(F.col(column), F.lit(n_slots)).cast("int")
    return df.join(F.broadcast(wanted.select(slot.alias("_slot")).distinct()), slot == F.col("_slot"), "left_semi")


def _only(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in the table ``wanted``, which holds nothing else."""
    return screened(df, wanted, column).join(wanted, column, "left_semi")


def marks(line: Column) -> Column:
    """64 bits, each the parity of how many pairs of neighbouring characters fall on it.

    An edit takes away two pairs and adds two at most, so it changes no more than four bits.
    """
    characters = F.split(line, "")
    pairs = F.zip_with(characters, F.slice(characters, 2, F.size(characters)), lambda one, next_one: F.hash(one, next_one))
    return F.aggregate(pairs, F.lit(0).cast("bigint"), lambda bits, pair: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(pair, F.lit(64)))))


def repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """The lines that repeat an earlier one: (doc_id, line_no, near).

    Earlier means a smaller ``doc_id``, or an earlier line of the same
    document.  ``near`` tells lines that differ from every earlier line from
    exact repeats.  Lines under ``min_chars`` characters only count as exact
    repeats: a few edits turn any of them into any other.  Blank lines stay.
    """
    store = StepStore(docs.sparkSession, "lines")
    place = F.struct("doc_id", "line_no")
    lines = document_lines(docs)
    marked = store.put(lines.select("doc_id", "line_no", "a", "b"), pin=True)
    first = store.put(marked.groupBy("a", "b").agg(F.min(place).alias("first")), pin=True)

    every_key = F.concat(segment_keys(F.col("line"), max_edits), probe_keys(F.col("line"), max_edits))
    keys = lines.where(F.char_length("line") >= min_chars).select("a", F.posexplode(every_key).alias("segment", "key"))
    shared = store.put(keys.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high"),
                                               F.min("segment").alias("segment"))
                       .where((F.col("segment") <= max_edits) & (F.col("low") != F.col("high"))).select("key"), pin=True)
    met = store.put(_only(keys, shared, "key").select("a").distinct(), pin=True)
    texts = store.put(_only(lines, met, "a").join(first, ["a", "b"]).where(place == F.col("first"))
                      .select("a", "b", "line", "first", marks(F.col("line")).alias("marks")), pin=True)
    own = texts.select(F.explode(segment_keys(F.col("line"), max_edits)).alias("key"))
    crowded = store.put(own.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), pin=True)
    near = store.put(_near_earlier(texts, crowded, max_edits).withColumn("near", F.lit(True)), pin=True)
    return (marked.join(first.join(near, ["a", "b"], "left"), ["a", "b"])
            .where((place != F.col("first")) | F.col("near"))
            .select("doc_id", "line_no", (place == F.col("first")).alias("near")))


def _spread(keyed: DataFrame, crowded: DataFrame, max_edits: int) -> DataFrame:
    """Replace each crowded key by one key for every block of the line's marks.

    There is one block more than bits that may differ, so near lines share one.
    """
    n_blocks = 4 * max_edits + 1
    width = 64 // n_blocks
    blocks = F.array(*(F.xxhash64("key", F.lit(i), F.call_function("shiftrightunsigned", "marks", F.lit(i * width))
                                  .bitwiseAND(F.lit((1 << width) - 1))) for i in range(n_blocks)))
    is_crowded = F.col("_crowded").isNotNull()
    return (keyed.join(crowded.withColumnRenamed("key", "_crowded"), F.col("key") == F.col("_crowded"), "left")
            .withColumn("key", F.explode(F.when(is_crowded, blocks).otherwise(F.array("key")))).drop("_crowded"))


def _near_earlier(texts: DataFrame, crowded: DataFrame, max_edits: int) -> DataFrame:
    """The distinct lines that have an earlier line within ``max_edits``.

    Either of two lines can be the earlier one, so both directions of the
    index are tried.  A semi join stops at a line's first match, so groups of
    similar lines do not multiply into pairs.
    """
    line = F.col("line")
    every_key = F.concat(segment_keys(line, max_edits), probe_keys(line, max_edits))
    own = _spread(texts.withColumn("key", F.explode(segment_keys(line, max_edits))), crowded, max_edits)
    probing = _spread(texts.withColumn("key", F.explode(every_key)), crowded, max_edits)

    def matched(later: DataFrame, earlier: DataFrame) -> DataFrame:
        alike = F.bit_count(F.col("l.marks").bitwiseXOR(F.col("e.marks"))) <= 4 * max_edits
        close = F.levenshtein(F.col("l.line"), F.col("e.line"), max_edits) >= 0
        return (later.alias("l").join(earlier.alias("e"), (F.col("l.key") == F.col("e.key")) & alike
                                      & (F.col("e.first") < F.col("l.first")) & close, "left_semi")
                .select("a", "b"))

    return matched(probing, own).unionByName(matched(own, probing)).distinct()


def without_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """The documents with repeated lines taken out of ``text``.

    Adds ``n_lines``, ``n_exact`` and ``n_near`` (removed lines), replacing
    input columns of these names; all other columns stay.  Null texts stay
    null.  A document whose lines all repeat earlier ones keeps an empty text.
    Rows that share a ``doc_id`` are judged as one document, so a line that
    repeats at the same place of such a row is kept in all of them.
    """
    removed = (repeated_lines(docs, max_edits, min_chars).groupBy(F.col("doc_id").alias("_doc"))
               .agg(F.collect_set("line_no").alias("_lines"), F.count_if(~F.col("near")).alias("n_exact"),
                    F.count_if("near").alias("n_near")))
    lines = F.split("text", "\n")
    kept = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(lines, lambda _, i: ~F.array_contains("_lines", i)), "\n"))
    return (docs.drop("n_lines", "n_exact", "n_near").join(removed, F.col("doc_id") == F.col("_doc"), "left")
            .withColumns({"n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
                          "n_exact": F.coalesce("n_exact", F.lit(0)), "n_near": F.coalesce("n_near", F.lit(0)),
                          "text": kept})
            .drop("_doc", "_lines"))
