"""Corpus operators against brute force, round trips and odd rows, on made-up texts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm import fingerprints, lines, mixing, near_duplicates, packing, passages, repetition, suffixes
from matchday.llm import toxicity, transcripts

SCHEMA = "doc_id bigint, text string, source string, size string, n bigint, key string"  # names the operators use too


def words(seed: int, count: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, shared passages, repeated lines, and null, empty and very long texts."""
    base, passage = words(1, 300), words(2, 80)
    texts = [base, base, base + " end", None, "", "  \n ", "one", words(3, 40_000), passage, words(4, 60) + " " + passage,
             "a line that comes again\n" * 4 + "a line that comes agaim", "é" * 150 + words(5, 30), "é" * 150]
    rows = [(i, t, ["s1", None, "s2"][i % 3], "x", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(df) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_near_duplicate_groups_equal_union_of_all_close_pairs(spark):
    rng = np.random.default_rng(0)
    values = [int(v) for v in rng.integers(-2**63, 2**63 - 1, 60)]
    values += [v ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for v in values[:30] for k in (1, 2, 3, 4)]
    values = sorted(set(values))
    close = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    assert {tuple(r) for r in near_duplicates.fingerprint_links(df, 3).collect()} == close


def test_copies_and_blank_texts_share_groups(corpus):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(corpus).collect()}
    assert groups[1] == groups[0] == 0 and groups[4] == groups[5] == groups[3] == 3 and groups[7] == 7


def test_one_row_of_each_group_stays(spark):
    a, b, c = words(81, 50), words(82, 50), words(83, 50)
    rows = [(None, a), (None, b), (1, c), (1, c), (1, c + " "), (2, c), (1, words(84, 50))]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in left) == sorted([(0, a), (0, b), (1, c), (1, rows[-1][1])])


def test_suffixes_are_sorted_and_ranges_merged():
    rng = np.random.default_rng(3)
    for kinds in (1, 2, 4, 200):
        for size in range(40):
            text = rng.integers(1, kinds + 1, size)
            assert list(suffixes.suffix_array(text)) == sorted(range(size), key=lambda i: tuple(text[i:]))
    docs, starts, stops = np.array([[2, 5, 9], [1, 0, 4], [2, 0, 5], [1, 3, 4], [1, 5, 6], [-7, 8, 9]]).T
    assert suffixes.merge_ranges(docs, starts, stops) == [(-7, 8, 9), (1, 0, 4), (1, 5, 6), (2, 0, 9)]


def test_repeated_strings_equal_brute_force(corpus):
    got = {r["doc_id"]: r for r in suffixes.without_repeats(corpus).collect()}
    seen = set()
    for doc_id, text in sorted(texts_of(corpus).items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                gone[start:start + 100] = True
            seen.add(string)
        assert bytes(got[doc_id]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone]), doc_id
        assert got[doc_id]["n_removed"] == gone.sum()


def test_null_and_repeated_ids(spark):
    passage = words(6, 40)
    rows = [(None, passage), (None, words(7, 40)), (3, passage + "b"), (3, "a" + passage), (4, passage)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in suffixes.without_repeats(df).collect())
    assert left == sorted([(0, passage), (0, rows[1][1]), (3, "b"), (3, "a"), (4, "")])
    marked = fingerprints.edited_fingerprints(df).collect()
    assert len(marked) == 5
    nothing_but_nulls = fingerprints.edited_fingerprints(df.where("doc_id is null")).collect()
    assert [r.doc_id for r in nothing_but_nulls] == [None, None]


def test_crowded_anchors_give_the_same_ranges(corpus, monkeypatch):
    want = {tuple(r) for r in suffixes.without_repeats(corpus).select("doc_id", "n_removed", "n_spans").collect()}
    monkeypatch.setattr(suffixes, "MANY_CONTEXTS", 1)
    assert {tuple(r) for r in suffixes.without_repeats(corpus).select("doc_id", "n_removed", "n_spans").collect()} == want


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("crowded", [lines.CROWDED, 1])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(lines, "CROWDED", crowded)
    rng = np.random.default_rng(3)
    texts = []
    for i in range(40):
        text = list(words(i % 8, 6))
        for _ in range(int(rng.integers(0, 4))):
            at = int(rng.integers(0, len(text)))
            text[at:at + int(rng.integers(0, 2))] = "z" * int(rng.integers(0, 2))
        texts.append("".join(text))
    df = spark.createDataFrame([(i, "\n".join(texts[2 * i:2 * i + 2])) for i in range(20)], "doc_id bigint, text string")
    want = {(i // 2, i % 2) for i, t in enumerate(texts)
            if len(t) >= 20 and any(len(e) >= 20 and edit_distance(e, t) <= 2 for e in texts[:i])}
    assert {(r["doc_id"], r["line_no"]) for r in lines.repeated_lines(df).collect()} == want


def test_most_rows_without_a_partner_are_dropped_before_a_join(spark, monkeypatch):
    rows, wanted = spark.range(10_000), spark.range(5, 8)
    left = {r.id for r in lines.screened(rows, wanted, "id").collect()}
    assert {5, 6, 7} <= left and len(left) < 1_000
    monkeypatch.setattr(lines, "MAX_SCREENED", 2)
    assert lines.screened(rows, wanted, "id").count() == 10_000


def test_edits_change_few_marks(spark):
    rng = np.random.default_rng(4)
    pairs = []
    for i in range(200):
        line = words(i, 8)
        at, kind = int(rng.integers(0, len(line))), i % 3
        pairs.append((line, line[:at] + ("x" if kind else "") + line[at + (kind != 1):]))
    df = spark.createDataFrame(pairs, "a string, b string")
    changed = F.bit_count(lines.marks(F.col("a")).bitwiseXOR(lines.marks(F.col("b"))))
    assert df.select(F.max(changed)).first()[0] <= 4


def test_many_lines_of_one_template(spark):
    # Made-up lines that share their beginning; the last one repeats the first with an edit.
    texts = [f"Posted in the open forum for general questions by {words(i, 3)}" for i in range(3000)]
    texts.append(texts[0][:-1] + "?")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [tuple(r) for r in lines.repeated_lines(df).collect()] == [(3000, 0, True)]


def test_short_lines_go_when_they_repeat_exactly(spark):
    df = spark.createDataFrame([(1, "Share\n\nfirst"), (2, "Share\n\nShape")], "doc_id bigint, text string")
    assert texts_of(lines.without_repeated_lines(df)) == {1: "Share\n\nfirst", 2: "\nShape"}


def test_lines_keep_odd_texts(corpus):
    left = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(corpus).collect()}
    assert left[3] is None and left[4] == "" and left[6] == "one" and left[10].count("again") == 1 and len(left) == 13


def test_packing_restores_every_token(corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [0], "<u4") for i, t in texts_of(corpus).items()}
    sequences, starts = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(corpus).collect():
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        starts[p.doc_id].append((p.start, p.length))
    for pieces in [*sequences.values(), *starts.values()]:
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:])) and min(pieces)[0] == 0
    assert {i: sum(n for _, n in s) for i, s in starts.items()} == {i: len(x) for i, x in ids.items()}


def test_packing_takes_added_tokens_and_very_long_white_space(spark):
    texts = ["one <|endoftext|> two", "a" + " " * 1_100_000 + "b"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.doc_tokens for r in packed.collect()} == want


def test_mix_meets_targets(spark, corpus):
    df = spark.range(0, 3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 7).alias("source"),
                                     F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    rows = mixing.mix_sources(df)[0].toPandas()
    by = rows.assign(taken=rows["size"] * rows.repetitions).groupby("source").agg(
        {"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by.taken - by.target) <= 50).all() and rows.repetitions.max() <= 2
    assert abs(by.target.sum() - 1.5 * by.source_size.sum()) < 1e-6
    assert mixing.mixed_documents(corpus).columns == corpus.columns


def test_repeated_words_and_lines():
    text = " ".join(map(str, range(100)))
    assert repetition.measure(text.encode())[-1]
    got = repetition.measure((text + "\n" + text + "\n$ #").encode())
    assert got[:1] + got[2:] == (202, 2, 1, 200, True, False)
    assert repetition.measure(b"") == (0, 0, 0, 0, 0, True, False)


def test_shared_passages_are_found(corpus):
    found = {(r["doc_id"], r["source_id"]) for r in passages.shared_passages(corpus).collect()}
    assert {(1, 0), (2, 0), (9, 8)} == found


def test_passage_whose_parts_occur_elsewhere_is_found(spark):
    one, two = words(61, 30), words(62, 30)
    texts = [f"{words(63, 40)} {one} {words(64, 40)}", f"{words(65, 40)} {two} {words(66, 40)}",
             f"{words(67, 40)} {one} {two} {words(68, 40)}", f"{words(69, 40)} {one} {two} {words(70, 40)}"]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id bigint, text string"))
    assert [tuple(r)[:6] for r in found.collect()] == [(4, 40, 60, 3, 40, 60)]


def test_repeated_seeds_move_once(spark):
    rows = [(7, 3, 1), (7, 1, 9), (8, 2, 2), (7, 1, 4), (9, 1, 0), (9, 1, 0)]
    found = passages._first_matches(spark.createDataFrame(rows, passages.RUN))
    assert sorted(map(tuple, found.collect())) == [
        (7, 1, 4, 1, 4), (7, 1, 9, 1, 4), (7, 3, 1, 1, 4), (9, 1, 0, 1, 0), (9, 1, 0, 1, 0)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Window" in plan


def test_edited_passages_are_found(spark):
    rng, rows = np.random.default_rng(7), []
    for i in range(100):
        passage = words(1000 + i, 60).split()
        edited = list(passage)
        for at in rng.choice(60, 3 + i % 7, replace=False):  # 0.85 to 0.95 of the words stay
            edited[at] = "edited"
        rows += [(i, f"{words(2000 + i, 50)} {' '.join(passage)} {words(3000 + i, 50)}"),
                 (1000 + i, f"{words(4000 + i, 50)} {' '.join(edited)} {words(5000 + i, 50)}")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len({r.doc_id for r in found if r.source_id == r.doc_id - 1000}) >= 95 and len(found) <= 100


def test_edited_fingerprints(corpus):
    rows = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(corpus).collect()}
    assert len(rows) == 13 and rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[1]["near_next"] == 1.0
    assert rows[7]["near_edited"] > rows[7]["near_next"]


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts: the "toxic" ones hold an invented insult.
    rows = [(i, words(i, 40) + (" zorgblat " if i % 3 == 0 else " ") + words(i + 1000, 20), int(i % 3 == 0))
            for i in range(600)]
    df = spark.createDataFrame([*rows, (9999, None, None)], "doc_id bigint, text string, toxic int")
    scored = toxicity.toxicity_scores(df, df.select("doc_id", "toxic"), F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id")
    held = [(scored.predicted[i], y) for i, _, y in rows if i % 5 == 0]
    assert np.mean([a == b for a, b in held]) > 0.95 and scored.predicted[9999] == 0


def test_transcript_roles(spark):
    # Made-up chat turns.
    talk = [("What is " + words(i, 5) + "?\nUser continues " + words(i, 3), words(i + 50, 30)) for i in range(40)]
    rows = [(f"User: {q}\nAssistant: {a}", ["user+", "user", "assistant+"]) for q, a in talk]
    model = transcripts.train_roles(spark.createDataFrame(rows, "transcript string, states array<string>"))
    assert transcripts.parse_transcript(rows[0][0], model) == [
        {"role": "user", "content": talk[0][0]}, {"role": "assistant", "content": talk[0][1]}]
    assert transcripts.parse_transcript("", model) == []


def test_transcripts_keep_labels_and_blank_lines_inside_turns():
    # Made-up chat turns and counts.
    sees = {"user+": "user", "user": "none", "assistant+": "assistant", "assistant": "assistant"}
    text = "User: which one?\n\nAssistant: this:\n\nModel: X200\nAnswer: 42"
    seen, _ = transcripts.observations(text)
    states = ["user+", "assistant+", "assistant", "assistant"]
    shows = {s: {"": 9} for s in sees}
    for state, line in zip(states, seen):
        shows[state][line] = 9
    moves = {"user+": {"assistant+": 9, "": 9}, "assistant+": {"assistant": 9, "": 9}, "assistant": {"assistant": 9, "": 9}}
    model = transcripts.RoleModel({"": {"user+": 9, "": 9}}, moves, shows)
    assert transcripts.parse_transcript(text, model) == [
        {"role": "user", "content": "which one?"},
        {"role": "assistant", "content": "this:\n\nModel: X200\nAnswer: 42"}]


def test_empty_table(corpus):
    empty = corpus.where("false")
    for result in (near_duplicates.near_duplicate_groups(empty), suffixes.without_repeats(empty),
                   lines.without_repeated_lines(empty), packing.pack_documents(empty), mixing.mix_sources(empty)[0],
                   passages.shared_passages(empty), fingerprints.edited_fingerprints(empty)):
        assert result.count() == 0


def test_toxicity_training_sample(spark):
    known = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert 800 < toxicity._sample(known, 1_000).count() < 1_200
    assert toxicity._sample(known, 20_000).count() == 20_000
    assert toxicity._sample(known.limit(0), 10).count() == 0
