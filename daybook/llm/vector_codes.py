"""Compression of vectors to short codes by product quantization, learned with a dual-tree Lloyd iteration.

Vectors become integers and are cut into equal parts; each part position has its own
codebook.  Blocks of vectors are stored once as trees, one per part position, whose nodes
hold the box and the sum of their points.  In every round the trees meet a small tree over
the codebook entries: bounds on the distance between two boxes rule out entries for whole
nodes.  A node with one entry left is assigned at once by its stored sum; only points of
leaves that stay uncertain are compared one by one.  All arithmetic is on integers, so the
result does not depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.text import stored

#: Vectors of a block and, about, points of a leaf.
BLOCK, LEAF = 4096, 32
#: Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 28


def _levels(count: int, leaf: int) -> int:
    """Depth at which ``count`` points lie in leaves of at most ``leaf``."""
    return max(0, int(np.ceil(np.log2(max(1, count) / leaf))))


def _bounds(count: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin; node i has the children 2i and 2i + 1 on the next."""
    return (np.arange((1 << level) + 1) * count) >> level


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of the points in which every node of a balanced k-d tree is one run of them."""
    order = np.arange(len(points))
    for level in range(depth):
        cuts, middles = _bounds(len(points), level), _bounds(len(points), level + 1)[1::2]
        for a, b, middle in zip(cuts[:-1], cuts[1:], middles, strict=True):
            if b - a > 1:
                own = points[order[a:b]]
                widest = np.argmax(own.max(axis=0) - own.min(axis=0))
                order[a:b] = order[a:b][np.argpartition(own[:, widest], middle - a)]
    return order


@dataclass
class Entries:
    """The entries of one codebook and the boxes of their tree, level by level."""

    points: np.ndarray
    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # (node has entries, least corner, greatest corner)

    @classmethod
    def of(cls, points: np.ndarray) -> Entries:
        depth = _levels(len(points), 1)
        order = tree_order(points, depth)
        levels = []
        for level in range(depth + 1):
            cuts = _bounds(len(points), level)
            full = cuts[1:] > cuts[:-1]
            at = np.minimum(cuts[:-1], len(points) - 1)
            levels.append((full, *(f.reduceat(points[order], at, axis=0) for f in (np.minimum, np.maximum))))
        return cls(points, order, levels)

    def possible(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(box, entry) for every entry that can be the nearest to some point in a box; sorted by box."""
        box, node = np.arange(len(low)), np.zeros(len(low), np.int64)
        for level, (full, least, most) in enumerate(self.levels):
            if level:
                box, node = np.repeat(box, 2), (2 * node[:, None] + [0, 1]).ravel()
                box, node = box[full[node]], node[full[node]]
            gap = np.maximum(np.maximum(low[box] - most[node], least[node] - high[box]), 0)
            reach = np.maximum(high[box] - least[node], most[node] - low[box])
            bound = np.minimum.reduceat((reach * reach).sum(axis=1), np.flatnonzero(np.diff(box, prepend=-1)))
            near = (gap * gap).sum(axis=1) <= bound[box]
            box, node = box[near], node[near]
        first = _bounds(len(self.points), len(self.levels) - 1)
        return box, self.order[first[node]]


@dataclass
class PartTree:
    """One part position of a block: points in tree order, with the box and sum of every node."""

    order: np.ndarray
    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray) -> PartTree:
        depth = _levels(len(points), LEAF)
        order = tree_order(points, depth)
        own = points[order]
        cuts = [_bounds(len(points), level)[:-1] for level in range(depth + 1)]
        return cls(order, own, *([f.reduceat(own, at, axis=0) for at in cuts] for f in (np.minimum, np.maximum, np.add)))

    def nearest(self, entries: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(entry of each point in tree order, number of points of each entry, their sum)."""
        n, k = len(self.points), len(entries.points)
        found, counts, sums = np.zeros(n, np.int64), np.zeros(k, np.int64), np.zeros_like(entries.points)
        open_nodes = np.zeros(1, np.int64)
        for level, (low, high, total) in enumerate(zip(self.low, self.high, self.sums, strict=True)):
            if level:
                open_nodes = (2 * open_nodes[:, None] + [0, 1]).ravel()
            cuts = _bounds(n, level)
            box, entry = entries.possible(low[open_nodes], high[open_nodes])
            left = np.bincount(box, minlength=len(open_nodes))
            sure = left[box] == 1
            for node, e in zip(open_nodes[box[sure]], entry[sure], strict=True):
                found[cuts[node] : cuts[node + 1]] = e
                counts[e] += cuts[node + 1] - cuts[node]
                sums[e] += total[node]
            if level == len(self.low) - 1:
                self._compare(open_nodes[box[~sure]], entry[~sure], cuts, entries, found, counts, sums)
            open_nodes = open_nodes[left > 1]
            if not len(open_nodes):
                break
        return found, counts, sums

    def _compare(self, node, entry, cuts, entries, found, counts, sums) -> None:
        """Settle the points of uncertain leaves among the entries that are left for each leaf."""
        if not len(node):
            return
        best = np.full(len(self.points), np.iinfo(np.int64).max)
        for e in np.unique(entry):  # ascending, so that equal distances stay with the lower entry
            leaves = node[entry == e]
            sizes = cuts[leaves + 1] - cuts[leaves]
            at = np.repeat(cuts[leaves] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            away = self.points[at] - entries.points[e]
            distance = (away * away).sum(axis=1)
            nearer = distance < best[at]
            best[at[nearer]], found[at[nearer]] = distance[nearer], e
        at = np.flatnonzero(best < np.iinfo(np.int64).max)
        for e in np.unique(found[at]):
            own = self.points[at[found[at] == e]]
            counts[e] += len(own)
            sums[e] += own.sum(axis=0)

    def pack(self) -> list[bytes]:
        return [self.order.astype(np.int32).tobytes(), self.points.astype(np.int32).tobytes(),
                *(np.concatenate(x).astype(kind).tobytes() for x, kind in ((self.low, np.int32), (self.high, np.int32), (self.sums, np.int64)))]

    @classmethod
    def unpack(cls, data: list[bytes]) -> PartTree:
        order = np.frombuffer(data[0], np.int32)
        points = np.frombuffer(data[1], np.int32).reshape(len(order), -1).astype(np.int64)
        ends = np.cumsum([1 << level for level in range(_levels(len(order), LEAF))])
        nodes = (np.frombuffer(x, kind).reshape(-1, points.shape[1]).astype(np.int64)
                 for x, kind in zip(data[2:], (np.int32, np.int32, np.int64), strict=True))
        return cls(order, points, *(np.split(x, ends) for x in nodes))


def usable(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes and codebooks: a DataFrame with ``row`` (all columns of the input), ``code`` and ``error``, and an
    integer array (part, entry, position).

    ``code`` has two hex digits per part, the entry's number; ``error`` is the squared distance between the scaled
    vector and its code, on integers.  A codebook starts with that part of the ``entries`` rows with the smallest ids
    (fewer rows: fewer entries; rows with equal ids: the smaller vector first, null ids last).  Each round moves an entry to the floor of its parts' mean; an
    entry without parts stays.  Rows whose vector is null, empty or holds a null or non-finite component are left out,
    and so are vectors of another length than the first entry's.  Scaled components are cut to 2**28 either way.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be 1 to 256, two hex digits")
    vector = vectors[f"`{vector_column}`"]
    kept = vectors.filter(usable(vector)).select(
        F.struct(*[vectors[f"`{c}`"] for c in vectors.columns]).alias("row"), vectors[f"`{id_column}`"].alias("id"), vector.alias("vector"))
    first = kept.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = [r.vector for r in first if len(r.vector) == length]
    books = np.zeros((parts, len(start), length // parts), np.int64)
    if start:
        books[:] = np.clip(np.floor(np.array(start, np.float64) * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    kept = kept.filter(F.size("vector") == length).select("row", "vector")

    schema = T.StructType().add("rows", T.ArrayType(kept.schema["row"].dataType)).add("trees", T.ArrayType(T.ArrayType(T.BinaryType())))

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                points = _integers(block["vector"], scale).reshape(len(block), parts, -1)
                trees = [PartTree.of(points[:, p]).pack() for p in range(parts)]
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block["row"]]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.list_(pa.list_(pa.binary())))], schema.names)

    blocks = stored(kept.mapInArrow(grown, schema))
    for _ in range(rounds if start else 0):
        totals = _totals(blocks, books)
        for r in totals:
            books[r.part, r.entry, r.position] = r.total // r.points
    return _codes(blocks, books), books


def _totals(blocks: DataFrame, books: np.ndarray) -> list:
    """Points and component sums of every entry that has points; as many rows as the codebooks have components."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Entries.of(b) for b in books]
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for trees in batch["trees"]:
                for p, tree in enumerate(trees.as_py()):
                    _, count, total = PartTree.unpack(tree).nearest(codebooks[p])
                    counts[p] += count
                    sums[p] += total
        part, entry, position = np.nonzero(np.broadcast_to(counts[:, :, None], sums.shape))
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "position": position, "points": counts[part, entry],
                                          "total": sums[part, entry, position]})

    sums = blocks.select("trees").mapInArrow(added, "part long, entry long, position long, points long, total long")
    return sums.groupBy("part", "entry", "position").agg(F.sum("points").alias("points"), F.sum("total").alias("total")).collect()


def _codes(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    row = blocks.schema["rows"].dataType.elementType
    schema = T.StructType().add("row", row).add("code", "string").add("error", "long")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Entries.of(b) for b in books] if books.size else []
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
                codes, error = np.zeros((len(rows), len(codebooks)), np.uint8), np.zeros(len(rows), np.int64)
                for p, data in enumerate(trees.as_py()):
                    tree = PartTree.unpack(data)
                    found, _, _ = tree.nearest(codebooks[p])
                    away = tree.points - codebooks[p].points[found]
                    codes[tree.order, p] = found
                    error[tree.order] += (away * away).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], schema.names)

    return blocks.mapInArrow(coded, schema)
