"""Manifest digests and proofs against a tree built in plain Python, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from matchday.llm import jobs, manifest

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, digest string, low int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, source, lang, n_chars = row[:5]
    values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))
    return digest(*values)


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and every leaf's siblings in order."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    siblings[i] += [nodes[other] for other in run if other != k]
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def test_digests_and_proofs_equal_a_plain_tree(spark):
    sizes = {None: 4, "a": 1, "b": 28, "ü": 3, "Z": 10, "c": 82, "": 2}
    rows = [(None if i == 1 else i, [None, "", "one\ntwo"][i % 3], source, None if i % 5 else "en", i if i % 7 else None, "x", 1)
            for source, size in sizes.items() for i in range(size)]
    rows += [rows[-1], (5, "other", "c", None, None, "x", 1)]  # a repeated row, and a repeated id
    got = jobs.verified_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), F.translate("text", "\n", "")).collect()

    by_source = {s: sorted((r for r in rows if r[2] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in by_source[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = [(row[0] or 0, leaf(row), trees[s][0], root, digest(*own, *more), "\n" not in (row[1] or ""))
            for s, more in zip(order, above) for row, own in zip(by_source[s], trees[s][1])]
    assert sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == sorted(want)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "text", "s", "en", 4, "x", 1)], SCHEMA)
    row = jobs.verified_documents(one, F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    assert manifest.dataset_manifest(one.where("false")).count() == 0
