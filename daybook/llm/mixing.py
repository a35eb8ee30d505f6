"""Mix sources to target weights: exact block quotas dealt down a splitting tree.

Each source's documents lie in a fixed order on a line of words, repeated end to end; the
mix takes the line up to the source's target.  Chance decides which documents come early on
the line, and short ones lie where it ends, so the target is met closely.  Pieces of the
line, dealt in turn, make up blocks of equal size.  A binary tree halves all blocks of a node at random, which splits the sources' quotas as a
multivariate hypergeometric draw would, until each leaf is an output shard; documents of
a shard are then shuffled among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.llm.text import filled, packed, stored, word_count

#: Chances that a document can draw; with its length class they cut a large source into many tasks.
CHANCES_LOG2 = 6
#: Pieces of the line in each block.
PIECES = 32
#: A shard's shuffled order is cut into this many stretches, as a power of two, so that a task need not hold a whole shard.
STRETCHES_LOG2 = 10


def targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """Adds ``target``, the words to take, to rows of (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size.
    No target exceeds ``repeats`` times its source; what that frees is shared by weight among the rest.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    every = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * repeats
    before = lambda c: F.coalesce(F.sum(c).over(by_ratio), F.lit(0))
    rows = sources.withColumn("weight", weight).withColumn("ratio", cap / F.col("weight"))
    # The level of words per weight if exactly the sources with lower ratios are at their cap.
    level = (F.sum("source_size").over(every) - before(cap)) / (F.sum("weight").over(every) - before(F.col("weight")))
    rows = rows.withColumn("level", level).withColumn("capped", F.col("level") >= F.col("ratio"))
    shared = F.min(F.when(~F.col("capped"), F.struct("ratio", F.col("source").isNull(), "source", "level"))).over(every)["level"]
    target = F.when(F.col("capped"), cap.cast("double")).otherwise(shared * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _dealt(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The shard of every (source, block): each node of the tree deals half its blocks to either side."""
    last = F.ceil(F.col("target") / block_words) - 1
    blocks = (
        sources.filter(F.col("target") > 0).select("source", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
        .withColumn("shard", F.lit(0))
    )
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"), "source", "block"))
        right = (drawn * 2 > F.count("*").over(node) + 1).cast("int")
        blocks = blocks.withColumn("right", right).select("source", "block", (F.col("shard") * 2 + F.col("right")).alias("shard"))
    return blocks


def draws(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, shards: int = 64, blocks: int = 4096,
          seed: int = 0, keep_rows: bool = False) -> DataFrame:
    """One row per drawn copy of a document, and one with a null shard for each that is not drawn.

    Columns: id, size (words), source_size, target, place (names the row within its source), copy,
    shard and order (the place in the shuffled shard); with ``keep_rows`` also the whole ``row``.
    ``shards`` is a power of two; about ``blocks`` blocks are dealt.  Taken words miss a source's target by
    half a document at most, as a rule a short one.  Null texts have size 0; a null source is a source; empty tables give no rows.
    """
    if shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    size = word_count(filled(docs[text_column]))
    key = F.xxhash64(F.lit(seed), docs[id_column].cast("string"))
    stretch = ["length", "chance"]
    rows = docs.select(
        docs[id_column].alias("id"), docs[source_column].cast("string").alias("source"), size.alias("size"), key.alias("key"),
        F.shiftrightunsigned(key, 64 - CHANCES_LOG2).cast("int").alias("chance"), *([packed(docs)] if keep_rows else []),
    ).withColumn("length", F.ceil(F.log2(F.col("size") + 1)).cast("int"))
    sums = stored(rows.groupBy("source", *stretch).agg(F.sum("size").alias("words")))
    total = sums.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    block_words = max(1, -(-total // blocks))
    sources = targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats)

    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    # Early stretches come with long documents first, late ones with short documents first.
    passes = F.col("target") / F.greatest("source_size", F.lit(1))
    way = F.when(F.col("chance") < F.round((passes - F.floor(passes)) * (1 << CHANCES_LOG2)), -1).otherwise(1)
    line = Window.partitionBy("source").orderBy("way", F.col("way") * F.col("length"), "chance")
    starts = (
        sums.alias("a").join(sources.alias("b"), same("a", "b")).select("a.source", *stretch, "words", "source_size", "target", way.alias("way"))
        .withColumn("start", F.sum("words").over(line) - F.col("words")).drop("words", "way")
    )
    within = Window.partitionBy("source", *stretch).orderBy("key", "id", "size")
    placed = (
        rows.withColumn("rank", F.row_number().over(within)).withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("d").join(starts.alias("s"), same("d", "s") & (F.col("d.length") == F.col("s.length")) & (F.col("d.chance") == F.col("s.chance")))
        .withColumn("at", F.col("start") + F.col("upto") - F.col("size"))
    )
    copies = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(repeats - 1).cast("long")),
                      lambda c: c * F.col("source_size") + F.col("at") + F.col("size") / 2 < F.col("target"))
    piece = F.floor((F.col("copy") * F.col("source_size") + F.col("at")) / max(1, block_words // PIECES))
    drawn = placed.select(
        "d.id", "d.source", "size", "source_size", "target", F.struct("d.length", "d.chance", "rank").alias("place"),
        *(["row"] if keep_rows else []), "at", F.explode_outer(copies).alias("copy"),
    ).withColumn("block", F.pmod(piece, F.ceil(F.col("target") / block_words)))
    shard = _dealt(sources, block_words, shards, seed)
    return drawn.alias("x").join(shard.alias("y"), same("x", "y") & (F.col("x.block") == F.col("y.block")), "left").select(
        "id", "x.source", "size", "source_size", "target", "place", *(["row"] if keep_rows else []), "copy", "shard",
        F.xxhash64(F.lit(seed + 1), F.col("id").cast("string"), "copy").alias("order"),
    )


def words_taken(drawn: DataFrame) -> DataFrame:
    """What the mix takes of each document, repeats counted: one row per document of ``draws``.

    ``draws`` lists where its copies went: at most ``repeats`` rows of copy, shard and order.
    """
    went = F.when(F.col("shard").isNotNull(), F.struct("copy", "shard", "order"))
    return drawn.groupBy("id", "source", "place", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0)).alias("taken"),
        F.sort_array(F.collect_list(went)).alias("draws"),
    )


def mixed(docs: DataFrame, shards: int = 64, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as drawn, each shard shuffled and cut into stretches that tasks share.

    All columns stay, whatever their names; null texts and texts without words are drawn as rows of size 0; empty tables give no rows.
    """
    drawn = draws(docs, shards=shards, keep_rows=True, **settings).filter(F.col("shard").isNotNull())
    stretch = F.shiftrightunsigned("order", 64 - STRETCHES_LOG2)
    return drawn.repartition("shard", stretch).sortWithinPartitions("shard", "order").select("row.*")
