"""Whitened components against an eigendecomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from matchday.llm.whitening import whitened


def scores(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "id bigint, v array<double>, component string")
    return whitened(df, "id", "v", **options).toPandas()


def test_components_equal_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    rows = np.rint(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 20 + 1_000_000)
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    got = scores(spark, [*rows.tolist(), *odd], components=5)
    centred = (len(rows) * rows - rows.sum(axis=0)) / len(rows)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    want = (centred @ vectors / np.sqrt(variances))[:, ::-1][:, :5]
    found = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.explained[:5], variances[::-1][:5] / variances.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-12 and set(got.n) == {400}
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, rows.sum(axis=0))) for row in rows]
    assert got.groupby("id").deviation.first().tolist() == exact


def test_vectors_of_lower_rank_have_fewer_components(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(50, 2))
    rows = np.column_stack([base, base.sum(axis=1), base[:, 0], np.full(50, 7.0)])
    got = scores(spark, [*rows.tolist(), *rows[:10].tolist()])
    assert got.component.max() == 2 and len(got) == 120 and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[3.0, 4.0]] * 5])
def test_nothing_to_whiten(spark, rows):
    assert len(scores(spark, rows)) == 0
