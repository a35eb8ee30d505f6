"""Periodic runs against a plain search, on made-up sequences with many and with few words."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from daybook.llm import periodic_runs
from daybook.llm.periodic_runs import WaveletTree, collapse_runs, strongest


def _plain(ids) -> list[tuple[int, int, int]]:
    """For every period the maximal stretches that keep it, if no smaller one does."""
    found = {}
    for q in range(1, len(ids) // 3 + 1):
        same = np.flatnonzero(np.diff(np.concatenate([[0], ids[q:] == ids[:-q], [0]])))
        for a, b in zip(same[::2].tolist(), (same[1::2] + q).tolist(), strict=True):
            if b - a >= max(24, 3 * q):
                found.setdefault((a, b), q)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _sequence(draw) -> np.ndarray:
    kinds, pieces = int(draw.choice([1, 2, 3, 30])), []
    for _ in range(draw.integers(1, 7)):
        piece = draw.integers(kinds, size=draw.integers(1, 40))
        if draw.random() < 0.3:
            piece = np.tile(piece[:6], 6)
        pieces.append(np.tile(piece, draw.integers(1, 6))[: draw.integers(1, 200)])
    return np.unique(np.concatenate(pieces), return_inverse=True)[1]


def test_runs_equal_those_of_a_plain_search():
    draw, total = np.random.default_rng(7), 0
    for _ in range(1000):
        ids = _sequence(draw)
        expected = _plain(ids)
        total += len(expected)
        assert periodic_runs.runs(ids) == expected, ids.tolist()
    assert total > 300


def test_wavelet_tree_counts_and_selects():
    draw = np.random.default_rng(1)
    values = draw.permutation(300)[:193]
    tree = WaveletTree(values)
    low = draw.integers(0, 190, size=500)
    high = np.minimum(low + draw.integers(1, 60, size=500), 193)
    limit, rank = draw.integers(0, 700, size=500), draw.integers(0, 1 << 30, size=500) % (high - low)
    parts = [np.sort(values[a:b]) for a, b in zip(low, high, strict=True)]
    assert tree.below(low, high, limit).tolist() == [int((p < x).sum()) for p, x in zip(parts, limit, strict=True)]
    assert tree.smallest(low, high, rank).tolist() == [int(p[r]) for p, r in zip(parts, rank, strict=True)]


@pytest.mark.parametrize("slice_words", [50, 1 << 18])
def test_collapsed_texts(spark, monkeypatch, slice_words):
    monkeypatch.setattr(periodic_runs, "SLICE_WORDS", slice_words)
    draw = np.random.default_rng(2)
    rows = [(i, " \t".join(f"w{x}" for x in _sequence(draw)), "x") for i in range(60)]
    rows += [(60, None, None), (61, "", "x"), (62, " \n", "x"), (None, "a " * 30, "x"), (5, "a b " * 30 + "c", "x"), (5, "a b " * 30 + "c", "x")]
    found = collapse_runs(spark.createDataFrame(rows, "id long, text string, runs string").coalesce(1), id_column="id")
    found = found.select("*", strongest().alias("top")).collect()
    assert len(found) == len(rows)
    for (i, text, _), r in zip(rows, found, strict=True):
        words = (text or "").split()
        expected = _plain(np.unique(words, return_inverse=True)[1]) if words else []
        gone = {w for a, n, q in expected for w in range(a + q, a + n)}
        assert (r.id, r.n_words, [tuple(x) for x in r.runs]) == (i, len(words), expected)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (tuple(r.top) if r.top else None) == min(expected, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)


def test_no_rows(nothing):
    assert collapse_runs(nothing).count() == 0
