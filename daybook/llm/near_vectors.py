"""Near-duplicate vectors by cosine, from flat neighbour graphs over overlapping regions.

Every vector lies in the regions of its few most similar centres, so near-copies share at
least one.  Each region gets a flat graph (:mod:`daybook.llm.flat_graph`), in which every
vector searches what lies in range.  A pair that shares several regions counts in the first
one only.

Crowded spots, where a bounded sample already holds several near-copies, are taken out
first: vectors within half the range of such a spot are all linked with each other, which
needs no comparison however many they are.  Vectors that lie just outside, but within range
of some of them, are compared with all of them in blocks.

The links found are counted against those of a plain comparison for some vectors; if too few
were found, the search is repeated with twice as many regions for each vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import flat_graph
from daybook.llm.components import components
from daybook.llm.text import stored
from daybook.llm.vector_codes import usable

#: Vectors drawn to place centres and to find crowded spots; as many of them near one spot make it crowded.
SAMPLE, CROWD = 8192, 4
#: Vectors per centre (more if the sample has too few centres), and regions that each vector lies in.
REGION, OVERLAP = 1024, 4
#: Vectors of one side of a block comparison, and vectors whose links are checked.
BLOCK, AUDITED = 4096, 256

FOUND = "uid long, links long, other long"


@dataclass
class Places:
    """Centres of crowded spots and of regions, and the range as a cosine."""

    crowded: np.ndarray
    centres: np.ndarray
    least: float

    @property
    def half(self) -> float:
        """Cosine of half the range: two vectors as near as that to a spot are in range of each other."""
        return float(np.cos(np.arccos(self.least) / 2)) + 1e-9

    @property
    def beyond(self) -> float:
        """Cosine of one and a half ranges: only vectors as near as that to a spot can be in range of its crowd."""
        return float(np.cos(min(np.pi, np.arccos(self.least) * 1.5))) - 1e-9


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows scaled to length one."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300)  # squares stay finite
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def places(sample: np.ndarray, rows: int, least: float) -> Places:
    """Crowded spots of a sample and, among the rest, centres for ``rows`` vectors, no two of them in range of each other."""
    found = Places(sample[:0], sample[:0], least)
    near = [np.flatnonzero(row >= found.half) for at in range(0, len(sample), 512) for row in sample[at : at + 512] @ sample.T]
    free, crowded = np.ones(len(sample), bool), []
    for i in sorted((i for i in range(len(sample)) if len(near[i]) >= CROWD), key=lambda i: -len(near[i])):
        own = near[i][free[near[i]]]
        if len(own) >= CROWD:
            middle = sample[own].sum(axis=0)
            crowded.append(middle / np.linalg.norm(middle))
            free[own] = False
    if crowded:
        found.crowded = np.array(crowded)
    rest = sample[free] if free.any() else sample[:1]
    centres, count = rest.copy(), 1
    for vector in rest[1:]:
        if count * REGION >= rows:
            break
        if (centres[:count] @ vector).max() < least:
            centres[count] = vector
            count += 1
    found.centres = centres[:count]
    return found


def _placed(rows: DataFrame, at: Places, overlap: int) -> DataFrame:
    """Each row's crowded spot (-1: none), the regions it lies in otherwise, and other spots with which it must be compared."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                own = batch.slice(start, 1024)
                vectors = _units(own["vector"])
                spot, visits = np.full(len(own), -1), [[]] * len(own)
                if len(at.crowded):
                    alike = vectors @ at.crowded.T
                    best = np.argmax(alike, axis=1)
                    spot = np.where(alike.max(axis=1) >= at.half, best, -1)
                    alike[np.arange(len(own))[spot >= 0], spot[spot >= 0]] = -1
                    visits = [np.flatnonzero(row) for row in alike >= at.beyond]
                count = min(overlap, len(at.centres))
                near = np.argpartition(-(vectors @ at.centres.T), count - 1, axis=1)[:, :count]
                regions = [np.sort(row) if s < 0 else [] for row, s in zip(near, spot.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [own["uid"], own["vector"], pa.array(spot, pa.int32()), pa.array(regions, pa.list_(pa.int32())),
                     pa.array(visits, pa.list_(pa.int32()))], ["uid", "vector", "spot", "regions", "visits"])

    return rows.mapInArrow(placed, "uid long, vector array<double>, spot int, regions array<int>, visits array<int>")


def _found(uid: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.Table:
    return pa.table({"uid": uid, "links": links.astype(np.int64), "other": other})


def _joined(name: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of groups, each the least place of its group, after links join some of them."""
    while (name[a] != name[b]).any():
        one, two = name[a], name[b]
        low = np.minimum(one, two)
        np.minimum.at(name, one, low), np.minimum.at(name, two, low)
        while not np.array_equal(name, name[name]):
            name = name[name]
    return name


def _in_regions(placed: DataFrame, least: float) -> DataFrame:
    """Links within regions: for each vector their number, and one that it is connected with."""

    def searched(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        uid, region = rows["uid"].to_numpy(), rows["region"][0].as_py()
        order = np.argsort(uid)  # the graph must not depend on the order in which rows arrive
        uid, rows = uid[order], rows.take(pa.array(order))
        vectors = _units(rows["vector"].combine_chunks())
        shared = rows["regions"].combine_chunks()
        width = len(shared[0])
        regions = shared.flatten().to_numpy().reshape(len(rows), width)
        graph, links, name = flat_graph.FlatGraph(vectors), np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start in range(0, len(rows), flat_graph.SIDE_BY_SIDE):
            stop = min(len(rows), start + flat_graph.SIDE_BY_SIDE)
            a, b = np.nonzero(graph.within(start, stop, least))
            a += start
            name = _joined(name, a, b)
            # The pair belongs to the first region that both lie in.
            both = np.where((regions[a][:, :, None] == regions[b][:, None, :]).any(axis=2), regions[a], np.iinfo(np.int32).max)
            np.add.at(links, a[both.min(axis=1) == region], 1)
        some = np.flatnonzero((links > 0) | (name != np.arange(len(rows))))
        return _found(uid[some], links[some], uid[name[some]])

    loose = placed.filter("spot < 0").select("uid", "vector", "regions", F.explode("regions").alias("region"))
    return loose.groupBy("region").applyInArrow(searched, FOUND)


def _in_crowds(placed: DataFrame, sizes: dict[int, tuple[int, int]], least: float) -> DataFrame:
    """Links of the members of crowded spots with each other, and with vectors outside that are in range of some."""
    spots = placed.sparkSession.createDataFrame([(s, *x) for s, x in sizes.items()], "spot int, size long, head long")
    members = placed.filter("spot >= 0").join(F.broadcast(spots), "spot")
    inner = members.select("uid", (F.col("size") - 1).alias("links"), F.col("head").alias("other"))
    outside = placed.select("uid", "vector", F.col("spot").alias("home"), F.explode("visits").alias("spot"))
    visits = {r.spot: r["count"] for r in outside.groupBy("spot").count().collect()}
    if not visits:
        return inner

    blocks = placed.sparkSession.createDataFrame(
        [(s, -(-sizes[s][0] // BLOCK), -(-n // BLOCK)) for s, n in visits.items() if s in sizes] or [(-2, 1, 1)], "spot int, rows int, columns int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("uid"), F.col(n)).cast("int")
    members = members.select("uid", "vector", "spot").join(F.broadcast(blocks), "spot").withColumn("row", part("rows")).withColumn("column", every("columns"))
    outside = outside.join(F.broadcast(blocks), "spot").withColumn("column", part("columns")).withColumn("row", every("rows"))

    def compared(inside: pa.Table, outside: pa.Table) -> pa.Table:
        if not len(inside) or not len(outside):
            return _found(*[np.zeros(0, np.int64)] * 3)
        a, b = inside["uid"].to_numpy(), outside["uid"].to_numpy()
        linked = _units(outside["vector"].combine_chunks()) @ _units(inside["vector"].combine_chunks()).T >= least
        # Vectors of other crowds are visited in turn by the members of this one.
        back = linked[outside["home"].to_numpy() < 0].sum(axis=0)
        return pa.concat_tables([_found(b, linked.sum(axis=1), np.where(linked.any(axis=1), a[linked.argmax(axis=1)], b)), _found(a, back, a)])

    key = ["spot", "row", "column"]
    outside = outside.select(*[F.col(c).alias(c) for c in outside.columns])  # so that no column is one of the members' side
    return inner.union(members.groupBy(*key).cogroup(outside.groupBy(*key)).applyInArrow(compared, FOUND))


def _true_links(rows: DataFrame, audited: np.ndarray, least: float) -> np.ndarray:
    """How many vectors are in range of each of a few, itself included, by plain comparison."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(audited), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                total += (_units(batch["vector"].slice(at, 4096)) @ audited.T >= least).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"query": np.arange(len(audited)), "links": total})

    found = rows.select("vector").mapInArrow(counted, "query long, links long").groupBy("query").agg(F.sum("links").alias("links")).collect()
    return np.array([r.links for r in sorted(found, key=lambda r: r.query)], np.int64)


def near_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.9, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Each row's id, n_links, component_id and kept.

    Vectors link if their cosine in double precision is at least ``least``.  ``component_id`` is the smallest id that links lead
    to, null ids last; ``kept`` tells the row that has it.  Vectors that are null, empty or zero, hold null or non-finite components,
    or have another length than the first drawn for the sample link with nothing.  Of rows with equal ids each counts on its own.  At least the share
    ``recall`` of the links of audited vectors is found; with fewer the search goes on with more regions.
    """
    vector = vectors[f"`{vector_column}`"]
    filled = usable(vector) & F.exists(vector, lambda x: x != 0)
    rows = stored(vectors.select(vectors[f"`{id_column}`"].alias("id"), F.when(filled, vector.cast("array<double>")).alias("vector"))
                  .select(F.monotonically_increasing_id().alias("uid"), "id", "vector"))
    total = rows.filter("vector is not null").count()
    share = int(min(1, SAMPLE / max(1, total)) * (1 << 30))
    drawn = rows.filter(F.col("vector").isNotNull() & (F.pmod(F.xxhash64("uid"), F.lit(1 << 30)) < share)).select("uid", "vector").toArrow().sort_by("uid")
    if not len(drawn):
        links = rows.sparkSession.createDataFrame([], FOUND)
        return _named(rows, links, id_column)
    length = len(drawn["vector"][0])
    drawn = drawn.filter(pc.equal(pc.list_value_length(drawn["vector"]), length))
    sample = _units(drawn["vector"].combine_chunks())
    at = places(sample, total, least)
    same = rows.filter(F.size("vector") == length).select("uid", "vector")
    checked = np.linspace(0, len(sample) - 1, min(AUDITED, len(sample))).astype(int)
    expected = dict(zip(drawn["uid"].to_numpy()[checked].tolist(), (_true_links(same, sample[checked], least) - 1).tolist(), strict=True))

    overlap = OVERLAP
    while True:
        placed = stored(_placed(same, at, overlap))
        found = _in_regions(placed, least)
        sizes = {r.spot: (r.n, r.head) for r in placed.filter("spot >= 0").groupBy("spot").agg(F.count("*").alias("n"), F.min("uid").alias("head")).collect()}
        if sizes:
            found = found.union(_in_crowds(placed, sizes, least))
        found = stored(found)
        counts = found.filter(F.col("uid").isin(list(expected))).groupBy("uid").agg(F.sum("links").alias("links")).collect()
        if sum(r.links for r in counts) >= recall * sum(expected.values()) or overlap >= len(at.centres):
            return _named(rows, found, id_column)
        overlap *= 2


def _named(rows: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """Links counted for every row, and components named by their smallest id."""
    counts = found.groupBy(F.col("uid").alias("node")).agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("uid").alias("a"), F.col("other").alias("b")))
    linked = counts.join(groups, "node").join(rows.select(F.col("uid").alias("node"), "id"), "node")
    least = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("least")
    linked = linked.join(linked.groupBy("component").agg(least), "component").select("node", "n_links", "least")
    return rows.join(linked, rows["uid"] == linked["node"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("least").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        F.coalesce(F.col("least.node") == F.col("uid"), F.lit(True)).alias("kept"))
