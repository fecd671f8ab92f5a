"""Benchmark passages against a plain search over word lists, on made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from matchday.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for start in range(len(words) - size + 1):
            if tuple(words[start:start + size]) in wanted:
                hit |= set(range(start, start + size))
                found.add(None if item_id is None else str(item_id))
    return len(words), len(hit), sorted(found, key=lambda i: (i is None, i or ""))


def random_text(rng, count: int) -> str:
    return " ".join("".join(rng.choice(list("abcÉ9"), rng.integers(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(5)
    items = [(i, random_text(rng, 4 + i)) for i in range(12)]
    items += [(12, "ÉÉ"), (13, None), (14, " ,. "), (None, random_text(rng, 9)), (3, random_text(rng, 8)), items[5],
              (15, " ".join(["ab"] * 20)), (16, items[7][1])]
    texts = [None, "", "\n", "ab " * 50, random_text(rng, 5000)]
    for i in range(60):
        parts = [random_text(rng, int(rng.integers(0, 20)))]
        for k in rng.integers(0, len(items), 2):
            own = words_of(items[k][1])
            cut = int(rng.integers(0, 4))
            parts += [", ".join(own[cut:]).upper().replace("É", "É"), random_text(rng, int(rng.integers(0, 5)))]
        texts.append("\n".join(parts))
    return items, texts


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 300])
def test_marks_equal_plain_search(spark, tables, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items, texts = tables
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, items string, item_id int")  # names of the operator and its items
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.benchmark_passages(docs, benchmark, window=6).collect()
    assert len(got) == len(texts)
    for row in got:
        want = plain_search(texts[row.doc_id], items, 6)
        assert (row.n_words, row.n_hit, row["items"]) == want, row.doc_id
        assert len({w for r in row.hit_ranges for w in range(r["first"], r["until"])}) == row.n_hit
    assert sum(row.n_hit > 0 for row in got) > 30


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    items = spark.createDataFrame(tables[0], "item_id bigint, text string")
    assert decontamination.benchmark_passages(docs.where("false"), items).count() == 0
    row = decontamination.benchmark_passages(docs, items.where("false")).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
