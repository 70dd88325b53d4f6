"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorflow.session import write_and_read


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node of its neighbourhood.

    The large step moves the larger neighbours, the small step the smaller ones
    and the node itself. Both keep the components as they are.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    joined = around.join(least, "node")
    root = F.least("node", "least")
    if large:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), root.alias("b"))
    else:
        moved = joined.where(F.col("other") != F.col("least")).select(F.col("other").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); component is the smallest node reachable.

    Links may come in either direction, repeat, or join a node to itself; those
    with a null end are ignored. Nodes without a link to another node are not
    returned. Each round is written to the shared work folder, so lineage stays
    short; rounds grow with the logarithm of the longest chain.
    """
    ends = links.where("a is not null and b is not null and a != b")
    edges = write_and_read(
        ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    state = None
    while True:
        edges = write_and_read(_contract(_contract(edges, True), False), "components")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(mark)
