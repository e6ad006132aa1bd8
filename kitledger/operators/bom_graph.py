"""The BOM graph as a whole: products made from themselves, and what an edited BOM reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.operators.bom import explode_bom
from kitledger.session import scratch_root


# Links that numbers are passed along before the result is stored and looked at.
HOPS = 8


def _ends(links: DataFrame) -> DataFrame:
    """For every node the smallest node that leads to it (``above``) and that it leads to (``below``), itself included."""
    nodes = links.select(F.col("source").alias("node")).union(links.select("target")).distinct()
    ways = (links.select("source", "target", F.lit("down").alias("way"))
            .union(links.select("target", "source", F.lit("up")))
            .union(nodes.select("node", "node", F.lit("stay"))).checkpoint())
    ends = ways.filter("way = 'stay'").select("source", F.col("source").alias("above"), F.col("source").alias("below"))
    while True:
        for _ in range(HOPS):
            # Merge joins use one shuffle of the links for all hops, and send nothing through the driver.
            ends = (ways.join(ends.hint("merge"), "source").groupBy(F.col("target").alias("source"))
                    .agg(F.min(F.when(F.col("way") != "up", F.col("above"))).alias("above"),
                         F.min(F.when(F.col("way") != "down", F.col("below"))).alias("below"),
                         F.min(F.when(F.col("way") == "stay", F.col("above") + F.col("below"))).alias("before")))
        ends = ends.checkpoint()
        if ends.filter("above + below < before").isEmpty():
            return ends.select(F.col("source").alias("node"), "above", "below")
        ends = ends.drop("before")


def strong_groups(links: DataFrame) -> DataFrame:
    """Strongly connected components of a graph: (``node``, ``group``), the group named by its smallest node.

    ``links`` has ``source`` and ``target``.  Nodes on no cycle come out as
    groups of their own or not at all.  Nodes are numbered in random order.
    Every round finds for each node the smallest number that leads to it and
    that it leads to.  If both are the same, that node heads its component.
    All nodes of a component agree in both, so links between nodes that differ
    are cut, and the rest goes on.  The order being random, the number of
    rounds follows the logarithm of the number of nodes, and the steps of
    a round the length of the paths.
    """
    scratch_root(links.sparkSession)
    links = links.select("source", "target").distinct().checkpoint()
    names = (links.select(F.col("source").alias("node")).union(links.select("target")).distinct()
             .orderBy(F.xxhash64("node")).select("node", F.monotonically_increasing_id().alias("number")).checkpoint())
    number = lambda end: names.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number"))
    links = (links.join(number("source"), "source").join(number("target"), "target")
             .select(F.col("source_number").alias("source"), F.col("target_number").alias("target")).checkpoint())
    found = names.select("number", F.col("number").alias("head")).limit(0)
    while not links.isEmpty():
        ends = _ends(links)
        found = found.unionByName(ends.filter("above = below").select(F.col("node").alias("number"), F.col("above").alias("head")))
        open_ends = ends.filter("above <> below")
        links = (links.join(open_ends.withColumnRenamed("node", "source"), "source")
                 .join(open_ends.withColumnRenamed("node", "target"), ["target", "above", "below"]).select("source", "target").checkpoint())
    members = found.join(names, "number").select("node", "head").checkpoint()
    return members.join(members.groupBy("head").agg(F.min("node").alias("group")), "head").select("node", "group")


def bom_cycles(edges: DataFrame) -> DataFrame:
    """Products that are made from themselves, through one BOM or many, with the BOMs to correct.

    ``edges`` is ``bom_edges`` output.  Products that are made from each other
    form one ``cycle``, named by its smallest code; ``bom_ids`` are the BOMs that
    make the product from a product of its cycle.  Without all of them no cycle is left.
    """
    made = edges.filter(F.col("output").isNotNull() & F.col("input").isNotNull()).select("bom_id", "input", "output").distinct()
    groups = strong_groups(made.select(F.col("input").alias("source"), F.col("output").alias("target")))
    of = lambda end: groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_cycle"))
    inside = made.join(of("output"), "output").join(of("input"), "input").filter("input_cycle = output_cycle")
    products = (inside.groupBy(F.col("output").alias("product_code"), F.col("output_cycle").alias("cycle"))
                .agg(F.array_sort(F.collect_set("bom_id")).alias("bom_ids")))
    sizes = products.groupBy("cycle").agg(F.count(F.lit(1)).alias("products"))
    return products.join(sizes, "cycle").select("product_code", "cycle", "products", "bom_ids")


def changed_boms(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Ids of the BOMs whose edges differ between two versions, repeated edges counted."""
    gone, come = old_edges.exceptAll(new_edges), new_edges.exceptAll(old_edges)
    return gone.select("bom_id").union(come.select("bom_id")).distinct()


def tops_over(edges: DataFrame, boms: DataFrame, max_level: int = 10) -> DataFrame:
    """The BOMs whose explosion to ``max_level`` includes one of ``boms`` (bom_id), those themselves included.

    The search climbs from BOM to BOM by what they make, and looks at each once.
    """
    reached = frontier = boms.select("bom_id")
    for _ in range(max_level):
        makes = edges.join(frontier, "bom_id", "left_semi").select(F.col("output").alias("input")).distinct()
        frontier = (edges.join(makes, "input", "left_semi").select("bom_id").distinct()
                    .join(reached, "bom_id", "left_anti").checkpoint())
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
    return reached


def refreshed_explosion(stored: DataFrame, old_edges: DataFrame, new_edges: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """The stored explosion brought up to date by exploding only the top BOMs that changed BOMs reach.

    ``stored`` is ``explode_bom`` output over ``old_edges``.  A top BOM is
    affected if a changed BOM is, or was, part of it; its rows are replaced
    and carry ``as_of``.  All other rows stay as they are.
    """
    scratch_root(stored.sparkSession)
    changed = changed_boms(old_edges, new_edges).checkpoint()
    before = stored.join(changed.withColumnRenamed("bom_id", "bomID"), "bomID", "left_semi").select("topBomID")
    now = tops_over(new_edges, changed).select(F.col("bom_id").alias("topBomID"))
    affected = before.union(now).distinct().checkpoint()
    if affected.isEmpty():
        return stored
    rebuilt = explode_bom(new_edges, products, as_of=as_of, tops=affected)
    return stored.join(affected, "topBomID", "left_anti").select(*stored.columns).unionByName(rebuilt)
