"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.tables import staged


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on its smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b: long).

    Returns ``node`` and ``component``; a component's smallest node has no row.
    The two star steps alternate until the edges stop changing. Both aggregate
    before they shuffle and write their edges to the shared folder, so lineage
    stays short. Self loops and repeated edges are allowed; an edge with a null
    end is ignored.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "components")
    state = _state(edges)
    while state[0]:
        edges = staged(
            _hang_smaller(_hang_larger(edges).where("a <> b").distinct()).where("a <> b").distinct(),
            "components",
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
