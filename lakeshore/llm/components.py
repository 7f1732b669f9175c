"""Connected components of a large graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import settle


def _hang_on_smallest(edges: DataFrame, also_self: bool) -> DataFrame:
    """Link the second end of each (from, to) edge, or both ends, to the smallest end around ``from``."""
    smallest = edges.groupBy("from").agg(F.min(F.least("from", "to")).alias("root"))
    joined = edges.join(smallest, "from")
    ends = F.explode(F.array("from", "to")) if also_self else F.col("to")
    kept = joined if also_self else joined.where(F.col("to") > F.col("from"))
    return kept.select(ends.alias("from"), F.col("root").alias("to")).where("from != to").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): each node that has an edge, and the smallest node it can reach, itself included.

    ``edges`` has two columns of one ordered type; edges with a null end are left out.  Each round
    hangs all neighbours of a node on the smallest of them, first the larger, then the smaller ones,
    so chains shorten by half or more.  The edges are written after every round and never grow in
    number beyond those given.
    """
    now = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("from"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        now = settle(now, "component-edges")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("from", "to"))).first()
        if state == before:
            roots = now.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct()
            return now.toDF("node", "root").unionByName(roots)
        before = state
        both = now.unionByName(now.select(F.col("to").alias("from"), F.col("from").alias("to")))
        now = _hang_on_smallest(_hang_on_smallest(both, also_self=False), also_self=True)
