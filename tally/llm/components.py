"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tally.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``root`` (the smallest vertex of its component) for every linked vertex.

    ``edges`` has columns ``a`` and ``b`` of any sortable type; loops and repeats are
    allowed.  Alternates two star steps: link each vertex's larger neighbours to its
    smallest neighbour, then do the same for its smaller neighbours.  Both keep the
    components, and the edges shrink to one star per component in a logarithmic number of
    rounds.  Every round is an aggregate and a join, stored once in the shared folder.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = stored(now, "component-edges"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = _to_smallest(both, larger=True)
        now = stored(_to_smallest(now, larger=False), "component-edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # Each vertex now hangs on its root directly.
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("vertex"), F.col("b").alias("root"))).distinct()


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Move the edges of each vertex ``a`` to the smallest of its neighbours and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()
