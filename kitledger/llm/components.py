"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.llm.tables import keep


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node among them and itself.

    ``large`` moves the neighbours above each node, otherwise those below it
    and the node itself.  The smallest neighbour is an aggregate that Spark
    combines before the shuffle; the join that hands it out has a plain key,
    so adaptive execution can split the rows of a node with many neighbours.
    """
    if large:
        near = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved = edges.select(F.col("v").alias("node"), F.col("u").alias("other"))
    else:
        near = edges
        moved = edges.select(F.col("u").alias("node"), F.col("v").alias("other"))
    least = near.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    hung = moved.join(least, "node").select(F.col("other").alias("u"), F.col("least").alias("v"))
    if not large:
        hung = hung.unionByName(least.select(F.col("node").alias("u"), F.col("least").alias("v")))
    return hung.where("u > v")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge to a centre, and no centre hangs on another node."""
    ends = (edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))))
    return (ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where("hangs > 1 or hangs = 1 and holds = 1").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Repeated links, links in both directions and links of a node to itself
    are allowed; a node that has only the latter is left out, as is a link
    with a null end.  Every round is written to the shared folder, and the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
                 "components")
    while not _is_settled(edges):
        edges = keep(_star(_star(edges, large=True), large=False).distinct(), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
