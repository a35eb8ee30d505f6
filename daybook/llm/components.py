"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.hot_keys import looked_up
from daybook.llm.text import stored


#: A node with more than this fraction of all links has them spread over several tasks.
SPLITS = 1000


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Every node's larger neighbours link to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"), F.count("*").alias("n"))
    return looked_up(both, least, ["a"], ["b"], 2 * total, SPLITS).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Every node and its smaller neighbours link to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    smaller = looked_up(edges, least, ["a"], ["b"], total, SPLITS).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.filter(F.col("a") != F.col("b")).union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b); a component is named by its smallest node.

    Rounds are stored, so a lost executor repeats one at most; their number grows with the
    logarithm of the longest path.  Loops and repeated links change nothing.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.filter(F.col("a") != F.col("b")).select(a.alias("a"), b.alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            named = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return named.union(edges.select("b", "b")).distinct()
        before, edges = state, stored(_small_star(_large_star(edges, state[0]), state[0]))
