"""Whitened vectors against numpy, on made-up vectors with gaps, copies and odd values."""

import math
import os
import tempfile

import numpy as np
import pytest

from strata.llm import jobs
from strata.llm.whitening import whiten


def _folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="strata-vectors-")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, at string").write.parquet(os.path.join(folder, "embeddings.parquet"))
    return folder


def test_embeddings_match_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 6)) * [3, 1, 2, 0.5, 1, 1] + [5, 0, 0, -1, 0, 0]).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(100 + i, vectors[0], "x") for i in range(30)]  # copies count once in means and variances
    rows += [(200, None, "x"), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (202, [math.nan] * 6, "x"), (203, [math.inf] + [0.0] * 5, "x"), (204, [], "x"), (0, vectors[0], "x")]
    found = jobs.whiten_embeddings(spark, _folder(spark, rows)).collect()

    x = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions / np.sqrt(values)
    held = {i: i for i in range(60)} | {100 + i: 0 for i in range(30)}
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in [*held, 0] for c in (1, 2, 3, 4))
    signs = {r.component: np.sign(r.whitened * want[1, r.component - 1]) for r in found if r.vec_id == 1}
    for r in found:
        at, c = held[r.vec_id], r.component - 1
        assert (r.n, r.deviation) == (n, int(((n * x[at] - sums) ** 2).sum()))
        assert r.whitened == pytest.approx(signs[r.component] * want[at, c], abs=1e-9)
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x")] * 3):
        assert jobs.whiten_embeddings(spark, _folder(spark, rows)).collect() == []


def test_flat_directions_and_other_lengths_are_left_out(spark):
    rows = [(i, [i, 2 * i, 7], i, "kept") for i in range(5)] + [(9, [1, 2], 9, "kept")]
    found, fit = whiten(spark.createDataFrame(rows, "at long, vector array<long>, whitened long, place string"), "vector", 3)
    found = sorted(found.collect())
    assert [(r.at, r.place, len(r.whitened)) for r in found] == [(i, "kept", 1) for i in range(5)]
    assert fit.shares == pytest.approx([1.0])
    assert abs(found[0].whitened[0]) == pytest.approx(2 / math.sqrt(2))
