"""Periodic runs of words, found by internal pattern matching, and their removal.

A run is a stretch of words that repeats with a period q, at least three times and over at
least 24 words.  Blocks of 8, 16, 32, ... words start at multiples of their length.  Every
run with a period from b to 2b holds a whole block of b words (of 8 for shorter periods)
whose copy follows one period later.  So each block is looked up in the windows next to it:
its occurrences are a range of the suffix array, and a wavelet tree over the array gives the
next ones after a position.  Occurrences within one window form an arithmetic progression,
whose members are the candidate periods.  A candidate is then extended, word by word, to
the whole stretch that keeps its period.

Texts are worked on in slices, in which no word of one text equals a word of another, so a
slice is one sequence without matches across texts.  Memory is bounded by the slice or the
longest text, about 100 bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewest words and repetitions of a run; the shortest block serves runs of at least this many words.
LEAST_WORDS, LEAST_REPEATS, SHORTEST_BLOCK = 24, 3, 8
#: Words of a slice.
SLICE_WORDS = 1 << 18


class WaveletTree:
    """Ranks and order statistics of ranges of an array of positions, for many queries at once.

    Level by level, values are split by one bit, highest first; each level keeps its bits in
    64-bit words with running counts.
    """

    def __init__(self, values: np.ndarray):
        self.levels, self.bits = [], max(1, int(values.max(initial=0)).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            ones = values >> bit & 1 == 1
            packed = np.packbits(np.concatenate([ones, np.zeros(64 - len(ones) % 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Number of set bits before each place."""
        packed, before, _ = self.levels[level]
        word = at >> 6
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range [low, high) are less than its limit."""
        found, over = np.zeros(len(low), np.int64), limit >> self.bits > 0
        everything = high - low
        for level in range(self.bits):
            one_low, one_high = self._ones(level, low), self._ones(level, high)
            zero_low, zero_high, zeros = low - one_low, high - one_high, self.levels[level][2]
            up = limit >> (self.bits - 1 - level) & 1 == 1
            found += np.where(up, zero_high - zero_low, 0)
            low, high = np.where(up, one_low + zeros, zero_low), np.where(up, one_high + zeros, zero_high)
        return np.where(over, everything, found)

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with the given rank, from 0, of each range."""
        value = np.zeros(len(low), np.int64)
        for level in range(self.bits):
            one_low, one_high = self._ones(level, low), self._ones(level, high)
            zero_low, zero_high, zeros = low - one_low, high - one_high, self.levels[level][2]
            up = rank >= zero_high - zero_low
            rank = np.where(up, rank - (zero_high - zero_low), rank)
            value = value << 1 | up
            low, high = np.where(up, one_low + zeros, zero_low), np.where(up, one_high + zeros, zero_high)
        return value


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order that sorts the keys, start of each sorted key's group)."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=keys[order[:1]] - 1) != 0
    return order, np.flatnonzero(new)[np.cumsum(new) - 1]


def _blocks(ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffixes whose first words repeat, in order, and per length (length, blocks, ranges of their occurrences).

    Suffixes are sorted by prefix doubling, as deep as a block can be; those that stand alone are sorted no further.
    """
    n = len(ids)
    rank = np.append(ids.astype(np.int64), np.full(SHORTEST_BLOCK, -1))
    length = 1
    while length < SHORTEST_BLOCK:
        key = (rank[:n] + 1) * (n + 2) + rank[length : n + length] + 1
        order, group = _grouped(key)
        rank[order] = group
        length *= 2
    again = np.bincount(rank[:n], minlength=n)[rank[order]] > 1
    suffixes = order[again]  # only these can hold a repeated block
    _, start = _grouped(rank[suffixes])
    place = np.full(n, -1)  # where the suffixes that share the first words begin
    place[suffixes] = start
    levels = []
    while len(suffixes):
        size = np.bincount(place[suffixes], minlength=len(suffixes))
        blocks = suffixes[(suffixes % length == 0) & (size[place[suffixes]] > 1)]
        levels.append((length, blocks, place[blocks], place[blocks] + size[place[blocks]]))
        tied = np.flatnonzero(size[place[suffixes]] > 1)
        if not len(tied) or length * 2 * LEAST_REPEATS > n:
            break
        own = suffixes[tied]
        after = own + length
        then = np.where(after < n, place[np.minimum(after, n - 1)], -1)
        # A suffix whose continuation stands alone is like no other: its own position tells it apart.
        then = np.where((after < n) & (then < 0), n + after, then)
        order, group = _grouped(place[own] * (2 * n + 2) + then + 1)
        suffixes[tied], moved = own[order], tied[group]
        place[own[order]] = moved
        length *= 2
    return suffixes, levels


def _candidates(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(block length, block, distance to a later copy) for every distance that can be the period of a run."""
    suffixes, levels = _blocks(ids)
    if not len(suffixes):
        return
    tree = WaveletTree(suffixes)
    for length, block, low, high in levels:
        if not len(block):
            continue
        before = tree.below(low, high, block + length)
        last = tree.smallest(low, high, before - 1)  # the block itself at least
        if length == SHORTEST_BLOCK:
            rank = tree.below(low, high, block + 1)
            near = np.flatnonzero(rank < before)
            yield length, block[near], tree.smallest(low[near], high[near], rank[near]) - block[near]
        found = tree.below(low, high, block + 2 * length) - before
        some = np.flatnonzero(found)
        block, low, high, before, last, found = (x[some] for x in (block, low, high, before, last, found))
        first = tree.smallest(low, high, before)
        step = tree.smallest(low, high, before + np.minimum(found - 1, 1)) - first
        # Where the progression only carries on what began at the block, the step is the period, not the distance.
        fresh = (found < 3) | (first - last != step) | ((first - block) % np.maximum(step, 1) != 0)
        block, first, step, found = block[fresh], first[fresh], step[fresh], found[fresh]
        which = np.repeat(np.arange(len(block)), found)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
        yield length, block[which], first[which] + nth * step[which] - block[which]


def _agreeing(ids: np.ndarray, at: int, period: int, forward: bool) -> int:
    """How many words from ``at`` on, or before it, equal those one period later."""
    total, step = 0, 32
    while True:
        low, high = (at + total, min(at + total + step, len(ids) - period)) if forward else (max(0, at - total - step), at - total)
        if low >= high:
            return total
        differ = np.flatnonzero(ids[low:high] != ids[low + period : high + period])
        if len(differ):
            return total + int(differ[0] if forward else high - low - 1 - differ[-1])
        total, step = total + high - low, step * 2


def runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of numbers, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    for length, block, period in _candidates(ids):
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        new = np.ones(len(block), bool)  # neighbouring blocks with one period belong to one stretch
        new[1:] = (period[1:] != period[:-1]) | (block[1:] - block[:-1] > length)
        starts = np.flatnonzero(new)
        stops = np.append(starts, len(block))[1:] - 1
        first, last, period = block[starts], block[stops] + length, period[starts]
        short = last - first < np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period
        left = (first > 0) & (ids[first - 1] == ids[first - 1 + period])
        right = (last + period < len(ids)) & (ids[np.minimum(last, len(ids) - 1)] == ids[np.minimum(last + period, len(ids) - 1)])
        for i in np.flatnonzero(~short | left | right).tolist():
            a, b, q = int(first[i]), int(last[i]), int(period[i])
            a -= _agreeing(ids, a, q, forward=False)
            b += _agreeing(ids, b, q, forward=True) + q
            if b - a >= max(LEAST_WORDS, LEAST_REPEATS * q):
                found[a, b] = min(q, found.get((a, b), q))  # multiples of a period cover the same stretch
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _slices(column: pa.Array) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """Words of consecutive texts, and their numbers, which no two texts share."""
    texts, numbers, size = [], [], 0
    for text in column:
        words = (text.as_py() or b"").split()
        known = {w: i for i, w in enumerate(dict.fromkeys(words), size)}
        texts.append(words)
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        size += len(words)
        if size >= SLICE_WORDS:
            yield texts, np.concatenate(numbers)
            texts, numbers, size = [], [], 0
    if texts:
        yield texts, np.concatenate(numbers)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, n_words, runs and collapsed: its words without the repetitions of runs, joined by spaces.

    ``runs`` are (start, length, period) by start, then period, in words from 0.  A run has at least 24 words and three
    times its smallest period, and no neighbouring word carries it on.  A word goes if a run holds it after
    its first period.  Null and wordless texts have no runs and an empty ``collapsed``; repeated rows and ids are rows of their own.
    """
    rows = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].cast("binary").alias("text"))
    run = T.StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = T.StructType([rows.schema["id"]]).add("n_words", "long").add("runs", T.ArrayType(run)).add("collapsed", "string")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts, numbers in _slices(batch["text"]):
                ends = np.cumsum([len(words) for words in texts])
                own: list[list[dict]] = [[] for _ in texts]
                for start, length, period in runs(numbers):
                    doc = int(np.searchsorted(ends, start, "right"))
                    own[doc].append({"start": start - int(ends[doc]) + len(texts[doc]), "length": length, "period": period})
                left = []
                for words, found in zip(texts, own, strict=True):
                    if found:
                        stays = np.ones(len(words), bool)
                        for r in found:
                            stays[r["start"] + r["period"] : r["start"] + r["length"]] = False
                        words = [words[i] for i in np.flatnonzero(stays)]
                    left.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(texts)), pa.array([len(words) for words in texts], pa.int64()),
                     pa.array(own, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                     pa.array(left, pa.binary()).cast(pa.string())], schema.names)
                row += len(texts)

    return rows.mapInArrow(collapsed, schema).withColumnRenamed("id", id_column)


def strongest(runs: str = "runs") -> Column:
    """Of an array of runs the one with the greatest exact length / period, then the least start and period; null without runs."""
    better = lambda a, b: (b["length"] * a["period"] > a["length"] * b["period"]) | (
        (b["length"] * a["period"] == a["length"] * b["period"]) & (F.struct(b["start"], b["period"]) < F.struct(a["start"], a["period"])))
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda a, b: F.when(better(a, b), b).otherwise(a))
