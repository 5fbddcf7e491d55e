"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import store


def _hang(links: DataFrame) -> DataFrame:
    """Point each neighbour ``v`` of a node ``u`` to the smallest neighbour of ``u``.

    ``links`` holds ``(u, v)``. The minima are stored before they are joined
    back, so that adaptive execution can split a node with very many links.
    """
    least = store(links.groupBy("u").agg(F.least("u", F.min("v")).alias("least")))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that occurs in ``links(a, b)``.

    The component is the smallest node in it. Links to a larger neighbour and
    links to a smaller one are moved to the smallest neighbour in turn until
    every node hangs on its component directly, which takes a number of
    rounds logarithmic in the number of nodes. Nodes are numbers; links with
    NULL ends and loops are ignored; an empty table gives an empty result.
    """
    current = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    state = _state(current)
    while state[0]:
        both = current.select(F.col("node").alias("u"), F.col("component").alias("v"))
        both = both.unionByName(current.select(F.col("component").alias("u"), F.col("node").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        hung = _hang(store(large))
        small = hung.select("v", "least").unionByName(hung.select(F.col("u").alias("v"), "least"))
        current = store(small.where("v <> least").select(F.col("v").alias("node"), F.col("least").alias("component")).distinct())
        before, state = state, _state(current)
        if state == before:
            break
    return current


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a set of links."""
    mark = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mark)).first())
