"""Operators on vectors against brute force, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from daybook.llm import flat_graph, near_vectors, vector_codes

ODD = [None, [], [0.5] * 15 + [None], [0.5] * 15 + [math.nan], [0.5] * 15 + [math.inf]]


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered and repeated vectors, some of them unusable; made up for the test."""
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(20, 16))
    rows = (middles[draw.integers(20, size=900)] + draw.normal(size=(900, 16)) * draw.choice([0.01, 0.5], size=(900, 1))).tolist()
    rows += [rows[0]] * 40 + [[0.0] * 16] * 3 + ODD
    order = draw.permutation(len(rows)).tolist()
    return [(i, rows[k], k % 7 or None, "clashing") for i, k in enumerate(order)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")


def _plain_codes(rows, parts, entries, rounds):
    """The same by comparing every part with every entry."""
    kept = sorted((i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    points = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    books = points[:entries].copy()
    for step in range(rounds + 1):
        away = ((points[:, None] - books[None]) ** 2).sum(axis=3)  # row, entry, part
        near = away.argmin(axis=1)
        if step < rounds:
            for p in range(parts):
                for e in set(near[:, p].tolist()):
                    own = points[near[:, p] == e, p]
                    books[e, p] = own.sum(axis=0) // len(own)
    codes = {i: ("".join(f"{e:02x}" for e in near[k]), int(away.min(axis=1)[k].sum())) for k, (i, _) in enumerate(kept)}
    return codes, books.transpose(1, 0, 2)


@pytest.mark.parametrize(("parts", "entries"), [(4, 16), (2, 5), (16, 1)])
def test_codes_equal_those_of_plain_comparison(spark, vectors, parts, entries):
    coded, books = vector_codes.compress(_frame(spark, vectors).repartition(3), parts=parts, entries=entries, rounds=4)
    expected, expected_books = _plain_codes(vectors, parts, entries, 4)
    assert {r.row.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert (books == expected_books).all()
    assert coded.first().row.code == "clashing"


def test_codes_of_few_odd_and_no_vectors(spark):
    few = [(1, [1.0, 2.0], 1, None), (None, [1.0, 2.0], 1, None), (1, [0.0, -0.5], None, None), (2, [1.0], 1, None), (3, [3e38, -3e38], 1, None)]
    coded, books = vector_codes.compress(_frame(spark, few), parts=2)
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0, 0] and books.shape == (2, 4, 1)
    for rows in ([], [(i, v, 1, None) for i, v in enumerate(ODD)]):
        coded, books = vector_codes.compress(_frame(spark, rows))
        assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(_frame(spark, few), parts=3)


def _plain_links(rows, least):
    """(links, smallest id reachable, kept) of each row by comparing all pairs; ids are unique."""
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(unit)
    linked = np.array([unit[i] for i in ids]) @ np.array([unit[i] for i in ids]).T >= least
    np.fill_diagonal(linked, False)
    name = np.arange(len(ids))
    for _ in ids:
        before, name = name, np.minimum(name, np.where(linked, name[None, :], len(ids)).min(axis=1))
        if (before == name).all():
            break
    out = {i: (0, i, True) for i, *_ in rows}
    return out | {i: (int(linked[k].sum()), ids[name[k]], name[k] == k) for k, i in enumerate(ids)}


@pytest.mark.parametrize("sample", [8192, 150])
def test_links_equal_those_of_all_pairs(spark, vectors, monkeypatch, sample):
    monkeypatch.setattr(near_vectors, "SAMPLE", sample)
    monkeypatch.setattr(near_vectors, "REGION", 100)
    monkeypatch.setattr(near_vectors, "BLOCK", 30)
    monkeypatch.setattr(flat_graph, "CLUSTER", 60)
    for least in (0.9, 0.97):
        found = near_vectors.near_vectors(_frame(spark, vectors).repartition(4), least=least, recall=0.999).collect()
        expected = _plain_links(vectors, least)
        right = sum((r.n_links, r.component_id, r.kept) == expected[r.vec_id] for r in found)
        assert len(found) == len(vectors) and right >= 0.98 * len(vectors), right
        assert all(r.n_links <= expected[r.vec_id][0] for r in found)
        assert sum(r.n_links for r in found) >= 0.99 * sum(n for n, *_ in expected.values())


def test_links_of_few_odd_and_no_vectors(spark):
    few = [(3, [1.0, 0.0], 1, None), (None, [2.0, 0.1], 1, None), (3, [1.0, 0.0], 1, None), (4, [0.0, 1.0], 1, None), (5, [1.0], 1, None), (1, [0.0, 0.0], 1, None), (2, None, 1, None)]
    found = near_vectors.near_vectors(_frame(spark, few)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found) == [
        (0, 2, 3, False), (1, 0, 1, True), (2, 0, 2, True), (3, 2, 3, False), (3, 2, 3, True), (4, 0, 4, True), (5, 0, 5, True)]
    assert near_vectors.near_vectors(_frame(spark, [])).count() == 0
