"""Quality rules that reject documents made of repetition.

Every n-gram of five to ten words is hashed with a rolling hash in numpy, and
the words inside n-grams that occur more than once are marked.  A document is
rejected when too much of it lies inside repeated n-grams or repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.llm.text import utf8

SYMBOLS = b"#*$%&|<>"

#: Largest share of a document's word bytes that may lie inside repeated n-grams, by n.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of the bytes in lines that may belong to repeats of earlier lines.
MAX_LINE_SHARE = 0.20
MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd 64-bit multiplier of the rolling hash

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, base_failed boolean, kept boolean")


def repeated_words(words: np.ndarray, lengths: range) -> dict[int, np.ndarray]:
    """For each n, which words lie in an n-gram that occurs at least twice (its first included).

    ``words`` holds one 64-bit value per word, equal for equal words.
    """
    marks = {}
    rolling = np.zeros(len(words), np.uint64)
    for n in range(1, lengths[-1] + 1):
        if len(words) < n:
            break
        rolling = rolling[:len(words) - n + 1] * _STEP + words[n - 1:]
        if n not in lengths:
            continue
        ordered = np.sort(rolling)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(rolling, twice))
            edges = np.zeros(len(words) + 1, np.int32)
            edges[starts] += 1
            edges[starts + n] -= 1
            marks[n] = np.cumsum(edges)[:-1] > 0
    return marks


def measure(text: bytes) -> tuple:
    """The values named in ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    n_words = len(words)
    word_chars = len(b"".join(words).decode())
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    n_dup_lines = repeated_bytes = line_bytes = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            line_bytes += len(line)
            if line in seen:
                n_dup_lines += 1
                repeated_bytes += len(line)
            seen.add(line)
    # Python's own 64-bit hash is enough: values are compared within one document only.
    ids = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    marks = repeated_words(ids, range(min(MAX_NGRAM_SHARE), max(MAX_NGRAM_SHARE) + 1))
    n_repeat_words = int(marks[WINDOW].sum()) if WINDOW in marks else 0
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_WINDOW_PERCENT * n_words
    repetitive = repeated_bytes > MAX_LINE_SHARE * line_bytes
    if marks and not (base_failed or repetitive):
        sizes = np.fromiter(map(len, words), np.int64, n_words)
        repetitive = any(sizes[mark].sum() > MAX_NGRAM_SHARE[n] * sizes.sum() for n, mark in marks.items())
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
            not (base_failed or repetitive))


def repetition(text: Column) -> Column:
    """A struct of the text's counts and the verdict ``kept``.

    Words are runs of anything but ASCII white space; lines are split at
    ``\\n`` and count only if they hold a word.  A null text counts as empty,
    and an empty text fails the base rules (fewer than 20 words).
    """
    fields = [f.split() for f in MEASURES.split(", ")]
    kinds = pa.struct([(name, pa.bool_() if kind == "boolean" else pa.int64()) for name, kind in fields])

    @F.arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in fields)}>")
    def measures(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(measure, utf8(texts)))) or [()] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(values, kind.type) for values, kind in zip(columns, kinds)], fields=list(kinds))

    # Marked so that a filter on the verdict does not run the function a second time.
    return measures.asNondeterministic()(text)
