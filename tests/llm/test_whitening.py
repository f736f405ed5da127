"""Whitened embeddings against numpy over the expanded rows, on made-up vectors."""

from __future__ import annotations

import numpy as np

from quarry.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, key string, n string"


def test_whitening_counts_every_copy_once(spark):
    x = np.random.default_rng(2).normal(size=(300, 12)).astype(np.float32) * np.linspace(1, 3, 12, dtype=np.float32)
    x[100:220] = x[100]  # a large group of equal vectors
    rows = [(i % 290 if i else None, v.tolist(), "k", "n") for i, v in enumerate(x)]  # some ids repeat, one is null
    unusable = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, []]
    found = whiten_embeddings(spark.createDataFrame(rows + [(900 + i, v, "k", "n") for i, v in enumerate(unusable)], SCHEMA).repartition(5), 8).collect()

    whole = np.floor(1024 * x.astype(float)) + 100_000
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    whitened = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    off = (300 * whole - whole.sum(axis=0)).astype(np.int64)
    expected = sorted((r[0] or 0, c + 1, int((off[i] ** 2).sum()), abs(whitened[i, c])) for i, r in enumerate(rows) for c in range(8))
    got = sorted((r.vec_id or 0, r.component, r.deviation, abs(r.whitened)) for r in found)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], atol=1e-9)
    assert {r.n for r in found} == {300} and len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[c + 1] for c in range(8)], (values / values.sum())[::-1][:8])
    for component in range(1, 9):  # one sign for all rows; ids from 10 on occur once
        signs = {np.sign(r.whitened * whitened[r.vec_id, component - 1]) for r in found if r.component == component and (r.vec_id or 0) >= 10}
        assert len(signs) == 1


def test_sizes_are_whitened_apart_and_constant_vectors_left_out(spark):
    rows = [(i, [float(i), float(i * i)], "k", "n") for i in range(6)] + [(10 + i, [2.0, 2.0, 2.0], "k", "n") for i in range(4)]
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id, r.component, r.n) for r in found} == {(i, c, 6) for i in range(6) for c in (1, 2)}
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [float(i % 2) * 2e6, float(i)], "k", "n") for i in range(4)]
    deviations = {r.vec_id: r.deviation for r in whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = np.floor(1024 * np.array([r[1] for r in rows])).astype(object)
    exact = ((4 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert deviations == {i: int(d) if d < 2**63 else None for i, d in enumerate(exact)} and None in deviations.values()
