"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A document belongs to the first point
clockwise of its text's hash, so equal texts meet in one shard; when that shard is
full, the document continues clockwise to the next shard that has room.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.llm.text import filled, stored

#: The ring is cut into this many cells, and each cell's documents by their ids into so many parts.
#: Loads are planned on at most CELLS * PARTS sums, whatever the number of documents.
CELLS, PARTS = 1024, 64


def clockwise_shards(shards: int, points: int) -> list[list[int]]:
    """For each cell of the ring the shards in the order in which they are met clockwise."""
    ring = sorted((xxhash.xxh64_intdigest(f"shard {s} point {p}") % CELLS, s) for s in range(shards) for p in range(points))
    orders = []
    for cell in range(CELLS):
        first = next((i for i, (at, _) in enumerate(ring) if at >= cell), 0)
        met = dict.fromkeys(s for _, s in ring[first:] + ring[:first])
        orders.append(list(met))
    return orders


def _planned(loads: DataFrame, shards: int, points: int) -> DataFrame:
    """Stretches of each part's documents with their shard and first slot.

    In each round a part's documents ask the next shard clockwise; a shard takes those that
    it has, then newcomers in ring order, until it is full.  The rest go on, so that after as
    many rounds as there are shards nobody is left: the capacities add up to the number of rows.
    """
    total = loads.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    orders = F.expr("array(" + ",".join(f"array({','.join(map(str, o))})" for o in clockwise_shards(shards, points)) + ")")
    room = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    ask = lambda tried: F.element_at(F.col("order"), tried + 1)
    state = loads.select("cell", "part", F.lit(0).cast("long").alias("low"), "n", F.lit(0).alias("tried"),
                         F.element_at(orders, F.col("cell") + 1).alias("order"))
    by_shard = Window.partitionBy("shard").orderBy("since", "cell", "part", "low")
    state = state.withColumn("shard", ask(F.col("tried"))).withColumn("since", F.lit(0))
    for round_ in range(1, shards + 1):
        taken = F.greatest(F.lit(0), F.least(F.col("n"), room - (F.col("upto") - F.col("n"))))
        stays = F.struct(F.col("low"), F.col("taken").alias("n"), F.col("tried"), F.col("since"))
        goes = F.struct((F.col("low") + F.col("taken")).alias("low"), (F.col("n") - F.col("taken")).alias("n"),
                        (F.col("tried") + 1).alias("tried"), F.lit(round_).alias("since"))
        state = (
            state.withColumn("upto", F.sum("n").over(by_shard)).withColumn("taken", taken)
            .select("cell", "part", "order", F.explode(F.filter(F.array(stays, goes), lambda x: x["n"] > 0)).alias("x"))
            .select("cell", "part", "order", "x.*").withColumn("shard", ask(F.col("tried")))
        )
    return state.select("cell", "part", "low", "n", "shard", (F.sum("n").over(by_shard) - F.col("n")).alias("slot"))


def shard(docs: DataFrame, shards: int = 8, points: int = 64, id_column: str = "doc_id",
          text_column: str = "text", carry: list[Column] | None = None) -> DataFrame:
    """Each row's id, ``carry`` columns, ``shard`` and ``slot``, its gapless place in the shard.

    Numbers of rows differ by one at most between shards.  Null texts count as empty, null
    ids as one id; repeated rows take neighbouring slots.  An empty table gives no rows.
    The session needs a checkpoint folder: the planned loads are written there once.
    """
    at, by_id = F.xxhash64(filled(docs[text_column])), F.xxhash64(docs[id_column].cast("string"))
    rows = docs.select(
        docs[id_column].alias("id"), F.struct(*(carry or [F.lit(None).alias("none")])).alias("carried"),
        F.shiftrightunsigned(at, 54).cast("int").alias("cell"), F.pmod(by_id, F.lit(PARTS)).cast("int").alias("part"),
        at.alias("at"), by_id.alias("by_id"),
    )
    loads = stored(rows.groupBy("cell", "part").agg(F.count("*").alias("n")))
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell", "part").orderBy("at", "by_id", "id")).cast("long") - 1
    ).alias("r")
    plan = _planned(loads, shards, points).alias("p")
    joined = ranked.join(plan, (F.col("r.cell") == F.col("p.cell")) & (F.col("r.part") == F.col("p.part"))
                         & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + F.col("n")))
    return joined.select(F.col("id").alias(id_column), *([F.col("carried.*")] if carry else []), "shard",
                         (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
