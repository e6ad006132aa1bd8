"""Bills of materials: flattening, multi-level explosion, kit paths and what stock can build.

The explosion is a bounded graph closure.  It runs as a frontier loop: each
level is one join of the (de-duplicated) frontier with the edge table, and
each level is checkpointed to the shared checkpoint folder, so the lineage
stays one level deep and a lost executor recomputes at most one level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitledger.functions.dates import lit_date
from kitledger.functions.flags import flag_of
from kitledger.functions.uom import convert_uom
from kitledger.session import scratch_root

EDGE_COLUMNS = ["bom_id", "bom_name", "botf", "output", "ouom", "oqty",
                "input", "quantity", "uom", "quantity_buildable_source"]

EXPLODED_COLUMNS = ["bomID", "bom_name", "output", "ouom", "oqty", "level", "input", "quantity",
                    "UoM", "quantity_buildable_source", "BotF", "topSku", "topSkuBotF",
                    "topBomName", "topBomID", "sequence", "ts"]

TOP_COLUMNS = ["topSku", "topSkuBotF", "topBomName", "topBomID"]


def bom_edges(boms: DataFrame) -> DataFrame:
    """One row per (active BOM, output element, input element).

    An empty outputs or inputs list keeps the other side with NULLs; both
    empty give one row of NULLs.  Repeated elements repeat rows.
    """
    return (boms.filter(F.col("active"))
            .select(F.col("id").alias("bom_id"), "bom_name",
                    F.col("is_built_on_the_fly").alias("botf"),
                    F.explode_outer("outputs").alias("o"), "inputs")
            .select("bom_id", "bom_name", "botf", "o", F.explode_outer("inputs").alias("i"))
            .select("bom_id", "bom_name", "botf",
                    F.col("o.product_code").alias("output"),
                    F.col("o.output_uom_name").alias("ouom"),
                    F.col("o.quantity").alias("oqty"),
                    F.col("i.product_code").alias("input"),
                    F.col("i.quantity").alias("quantity"),
                    F.col("i.input_uom_name").alias("uom"),
                    F.col("i.quantity_buildable_source").alias("quantity_buildable_source")))


def normalize_uom(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Each edge's input quantity in the input product's default unit."""
    units = products.select(F.col("code").alias("input"), F.col("default_uom_name").alias("to_uom"))
    return (edges.join(units, "input", "left")
            .select("bom_id", "input", "quantity", "uom", "to_uom",
                    convert_uom(F.col("quantity"), F.col("uom"), F.col("to_uom")).alias("converted")))


def bom_sequences(products: DataFrame) -> DataFrame:
    """Lowest sequence listed for each BOM id in any product's BOM list."""
    return (products.select(F.explode("boms").alias("b"))
            .groupBy(F.col("b.bom_id").alias("topBomID"))
            .agg(F.min("b.sequence").alias("listed_sequence")))


def _edge_rows(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("bom_id").alias("bomID"), "bom_name", "output", "ouom", "oqty",
                        "input", "quantity", F.col("uom").alias("UoM"),
                        "quantity_buildable_source", F.col("botf").alias("BotF"))


def explode_bom(edges: DataFrame, products: DataFrame, max_level: int = 10,
                as_of="2024-06-30", tops: DataFrame | None = None) -> DataFrame:
    """Every edge reachable from every top BOM, to ``max_level``, as distinct rows.

    Every edge is a level-0 row whose top fields are its own; a row extends to
    each edge whose output equals its input.  Quantities are per edge, not
    multiplied along the path.  Cycles repeat until the cap.  Because the
    result is distinct, the frontier carried between levels is the distinct
    set of (top fields, input), which bounds the work per level.  ``tops``
    (topBomID) limits the explosion to these top BOMs.
    """
    spark = edges.sparkSession
    scratch_root(spark)
    base = _edge_rows(edges)
    level0 = base.select(*base.columns,
                         F.col("output").alias("topSku"), F.col("BotF").alias("topSkuBotF"),
                         F.col("bom_name").alias("topBomName"), F.col("bomID").alias("topBomID"),
                         F.lit(0).cast("long").alias("level")).distinct()
    if tops is not None:
        level0 = level0.join(tops, "topBomID", "left_semi").select(*level0.columns)
    current = level0.checkpoint()
    levels = [current]
    # Edges keyed by the output they make, for the join with the frontier's inputs.
    by_output = base.withColumnRenamed("output", "_make")
    for level in range(1, max_level + 1):
        frontier = (current.filter(F.col("input").isNotNull())
                    .select(*TOP_COLUMNS, F.col("input").alias("_make")).distinct())
        nxt = (frontier.join(by_output, "_make")
               .withColumnRenamed("_make", "output")
               .withColumn("level", F.lit(level).cast("long"))
               .select(*level0.columns).distinct().checkpoint())
        if nxt.isEmpty():
            break
        levels.append(nxt)
        current = nxt
    rows = levels[0]
    for df in levels[1:]:
        rows = rows.unionByName(df)
    seq = bom_sequences(products)
    return (rows.join(seq, "topBomID", "left")
            .withColumn("sequence", F.coalesce(F.col("listed_sequence"), F.lit(10)).cast("long"))
            .withColumn("ts", lit_date(as_of))
            .select(*EXPLODED_COLUMNS))


def kit_edges(boms: DataFrame) -> DataFrame:
    """Parent/child kit edges: one per element pair of active BOMs with both codes present."""
    e = bom_edges(boms)
    return (e.filter(F.col("output").isNotNull() & F.col("input").isNotNull())
            .select(F.col("output").alias("parent"), F.col("input").alias("child"),
                    F.col("quantity").alias("qty")))


def kit_hierarchy(edges: DataFrame, max_level: int = 7) -> DataFrame:
    """Path closure of the kit graph to ``max_level``, one row per path, with ``sub_level``.

    Paths are carried as counts of identical rows, so repeated sub-paths do
    not multiply the rows shuffled per level; the rows are expanded once at
    the end.  ``sub_level`` counts parent changes in (level, parent, child)
    order under a top parent; it only depends on the distinct (level, parent)
    pairs, so the window runs over those, not over every path.
    """
    spark = edges.sparkSession
    scratch_root(spark)
    weighted = edges.groupBy("parent", "child", "qty").agg(F.count(F.lit(1)).alias("m"))
    level0 = (weighted.select(F.col("parent").alias("top_parent"), "parent", "child", "qty",
                              F.lit(0).cast("long").alias("level"), F.col("m").alias("n"))
              .checkpoint())
    levels = [level0]
    current = level0
    for level in range(1, max_level + 1):
        frontier = (current.groupBy("top_parent", F.col("child").alias("parent"))
                    .agg(F.sum("n").alias("f")))
        nxt = (frontier.join(weighted, "parent")
               .groupBy("top_parent", "parent", "child", "qty")
               .agg(F.sum(F.col("f") * F.col("m")).alias("n"))
               .select("top_parent", "parent", "child", "qty",
                       F.lit(level).cast("long").alias("level"), "n")
               .checkpoint())
        if nxt.isEmpty():
            break
        levels.append(nxt)
        current = nxt
    rows = levels[0]
    for df in levels[1:]:
        rows = rows.unionByName(df)
    groups = rows.select("top_parent", "level", "parent").distinct()
    w = Window.partitionBy("top_parent").orderBy("level", "parent")
    groups = (groups.withColumn("_chg", F.when(F.lag("parent").over(w).isNull(), 0)
                                .when(F.lag("parent").over(w) != F.col("parent"), 1).otherwise(0))
              .withColumn("sub_level", F.sum("_chg").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"))
              .drop("_chg"))
    return (rows.join(groups, ["top_parent", "level", "parent"])
            .select("top_parent", "parent", "child", "qty", "level", "sub_level",
                    F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_copy"))
            .drop("_copy"))


def firm_sale_lines(orders: DataFrame, extra_header: list[str] | None = None) -> DataFrame:
    """Lines of firm external sales: processing/done orders, type 'sale', quantity > 0, not 'Shipping'."""
    from kitledger.operators.orders import is_external, is_firm, order_lines
    header = ["order_id", "order_date", "company_id", "customer_id"] + (extra_header or [])
    kept = orders.filter(is_firm() & is_external())
    return (order_lines(kept, header)
            .filter((F.col("line_type") == "sale") & (F.col("quantity") > 0)
                    & ~(F.col("product_code") == "Shipping")))


def bom_rows_for_mode(exploded: DataFrame, mode: str = "all", flags=(True,)) -> DataFrame:
    """Default-BOM rows (sequence 10) kept by the component mode."""
    rows = exploded.filter(F.col("sequence") == 10)
    if mode == "flags":
        rows = rows.filter(F.col("topSkuBotF").isin(*flags))
    elif mode == "top":
        rows = rows.filter(F.col("topSkuBotF"))
    elif mode == "forecast":
        rows = rows.filter(F.col("topSkuBotF") & F.col("BotF"))
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    return rows


def component_lines(direct: DataFrame, exploded: DataFrame, products: DataFrame,
                    mode: str = "all", flags=(True,), collapse: bool = False,
                    grain: tuple[str, ...] = ("day",)) -> DataFrame:
    """Component quantity consumed by sold kits, per input and ``grain``.

    ``direct`` holds sold quantity ``sold`` per (``product_code``, grain).
    BOM rows are totalled per (top SKU, input) first, so the join fans out
    once per input, not once per BOM row.  Inputs that are active products
    are converted to their default unit.
    """
    grain = list(grain)
    rows = bom_rows_for_mode(exploded, mode, flags).select("topSku", "input", "quantity", "UoM")
    if collapse:
        rows = rows.distinct()
    active = products.filter(F.col("active")).select(F.col("code").alias("input"), "default_uom_name")
    per_unit = (rows.join(active, "input", "left")
                .select("topSku", "input",
                        convert_uom(F.col("quantity"), F.col("UoM"), F.col("default_uom_name")).alias("q"))
                .groupBy("topSku", "input").agg(F.sum("q").alias("per_unit")))
    return (direct.join(per_unit, direct["product_code"] == per_unit["topSku"])
            .filter(F.col("input").isNotNull())
            .select(F.col("input").alias("product_code"), *grain,
                    (F.col("sold") * F.col("per_unit")).alias("component_qty")))


def component_demand(sales: DataFrame, exploded: DataFrame, products: DataFrame,
                     mode: str = "all", flags=(True,), collapse: bool = False,
                     grain: tuple[str, ...] = ("day",)) -> DataFrame:
    """Direct sales plus the kit components they consume, per SKU and ``grain``.

    ``sales`` has ``product_code``, ``quantity`` and the grain columns.  Sales
    are totalled per (SKU, grain) before the join with the BOM rows, so a hot
    SKU contributes one row per grain value, not one per line.
    """
    grain = list(grain)
    direct = (sales.filter(F.col("product_code").isNotNull())
              .groupBy("product_code", *grain).agg(F.sum("quantity").alias("sold")))
    component = (component_lines(direct, exploded, products, mode, flags, collapse, tuple(grain))
                 .withColumn("direct_qty", F.lit(0.0)))
    both = direct.select("product_code", *grain, F.col("sold").alias("direct_qty"),
                         F.lit(0.0).alias("component_qty")).unionByName(component)
    return (both.groupBy("product_code", *grain)
            .agg(F.sum("direct_qty").alias("direct_qty"), F.sum("component_qty").alias("component_qty"))
            .withColumn("quantity", F.col("direct_qty") + F.col("component_qty"))
            .filter(F.col("quantity") > 0))


def popularity_grade(rate) -> "F.Column":
    """A to E from a daily sales rate; NULL and zero are E."""
    return (F.when(rate >= 0.5, "A").when(rate >= 0.2, "B").when(rate >= 0.1, "C")
            .when(rate > 0, "D").otherwise("E"))


def product_velocity(orders: DataFrame, exploded: DataFrame, products: DataFrame,
                     days: int = 90, as_of="2024-06-30", flags=(True, False),
                     collapse: bool = True) -> DataFrame:
    """Units sold per SKU over the last ``days`` days, kit components included, with grade.

    ``flags`` may be booleans or their text, as a dashboard filter gives them.
    """
    a, flags = lit_date(as_of), tuple(map(flag_of, flags))
    sales = (firm_sale_lines(orders)
             .filter((F.col("order_date") >= F.date_sub(a, days)) & (F.col("order_date") <= a))
             .select("product_code", "quantity", F.col("order_date").alias("day")))
    demand = component_demand(sales, exploded, products, mode="flags", flags=flags,
                              collapse=collapse, grain=())
    # Sums of doubles depend on the order of addition; rounding the total to
    # nine places first keeps the derived grade and average stable.
    rate = F.round(F.col("velocity"), 9) / F.lit(days)
    return (demand.select("product_code", F.col("quantity").alias("velocity"))
            .select("product_code", "velocity", F.round(rate, 3).alias("daily_avg"),
                    popularity_grade(rate).alias("pop_code")))


def popularity_class(orders: DataFrame, products: DataFrame, as_of="2024-06-30",
                     days: int = 90) -> DataFrame:
    """Grade every active product A-E by its daily sales rate over the last ``days`` days."""
    from kitledger.operators.orders import is_firm, order_lines
    a = lit_date(as_of)
    kept = orders.filter(is_firm() & (F.col("order_date") >= F.date_sub(a, days))
                         & (F.col("order_date") <= a))
    sold = (order_lines(kept, ["order_id"])
            .filter((F.col("line_type") == "sale") & (F.col("quantity") > 0))
            .groupBy("product_code").agg(F.sum("quantity").alias("q")))
    active = products.filter(F.col("active")).select(F.col("code").alias("product_code"))
    rate = F.col("q") / F.lit(days)
    return (active.join(sold, "product_code", "left")
            .select("product_code", rate.alias("rate"), popularity_grade(rate).alias("grade")))


def latest_stock(snapshots: DataFrame, warehouses=("HQ",)) -> DataFrame:
    """Available stock per product on the latest snapshot day of the chosen warehouses.

    Repeated snapshot rows count once.  The latest day is a scalar subquery
    evaluated once by the executors (no driver round trip in the plan).
    """
    rows = snapshots.filter(F.col("warehouse_code").isin(*warehouses))
    last = rows.agg(F.max("date_recorded")).scalar()
    return (rows.filter(F.col("date_recorded") == last).distinct()
            .groupBy(F.col("product").alias("code"))
            .agg(F.sum(F.coalesce(F.col("qty_available"), F.lit(0.0))).alias("available")))


def buildable_quantity(exploded: DataFrame, snapshots: DataFrame, products: DataFrame,
                       warehouses=("HQ",)) -> DataFrame:
    """Units available stock can build per exploded BOM line, with minima per top BOM and per BOM.

    The next-level minimum and both minima are grouped aggregates joined
    back, so a BOM shared by many tops is combined map-side instead of being
    sorted in one window partition.
    """
    stock = latest_stock(snapshots, warehouses)
    units = products.select(F.col("code").alias("input"), F.col("default_uom_name").alias("_to"))
    rows = (exploded.join(units, "input", "left")
            .join(stock.select(F.col("code").alias("input"), F.col("available").alias("_in_avail")),
                  "input", "left")
            .join(stock.select(F.col("code").alias("output"), F.col("available").alias("_out_avail")),
                  "output", "left"))
    conv = convert_uom(F.col("quantity"), F.col("UoM"), F.col("_to"))
    rows = rows.withColumn("qb", F.try_divide(F.coalesce(F.col("_in_avail"), F.lit(0.0)), conv))
    nxt = (rows.groupBy("topBomID", "sequence", (F.col("level") - 1).alias("level"))
           .agg(F.min("qb").alias("_next")))
    rows = rows.join(nxt, ["topBomID", "sequence", "level"], "left")
    src = F.col("quantity_buildable_source")
    value = (F.when(src == "quantity_available", F.col("qb"))
             .when(src == "quantity_buildable", F.col("_next"))
             .when(src == "quantity_available+buildable",
                   F.col("_next") + F.coalesce(F.col("_out_avail"), F.lit(0.0)))
             .otherwise(F.lit(0.0)))
    rows = rows.withColumn("line_qty", value.cast("long"))
    zero = F.coalesce(F.col("line_qty"), F.lit(0))
    min_top = rows.groupBy("topBomID", "sequence").agg(F.min(zero).alias("min_top"))
    min_out = rows.groupBy("bomID").agg(F.min(zero).alias("min_out"))
    return (rows.join(min_top, ["topBomID", "sequence"]).join(min_out, "bomID")
            .select("topBomID", "sequence", "topSku", "bomID", "level", "input", "qb",
                    "line_qty", "min_top", "min_out"))


def kit_availability(boms: DataFrame, stock: DataFrame, parent_warehouse: str = "HQ") -> DataFrame:
    """Single-level kit check: buildable units of each kit and whether its components are in stock.

    ``stock`` has one row per product and warehouse (see ``current_stock``).
    Every component is looked at in each warehouse that holds it.  A BOM
    without inputs, or without outputs, gives no edge; an input without a code
    is an edge that nothing in stock can serve.
    """
    edges = (boms.filter("active").select(F.explode("outputs").alias("o"), "inputs")
             .select(F.col("o.product_code").alias("parent"), F.explode("inputs").alias("i"))
             .filter(F.col("parent").isNotNull())
             .select("parent", F.col("i.product_code").alias("child"), F.col("i.quantity").alias("quantity")))
    available = stock.select(F.col("product").alias("child"), F.col("qty_available").alias("available"))
    per_pair = (edges.join(available, "child", "left").groupBy("parent")
                .agg(F.min(F.coalesce(F.try_divide(F.col("available"), F.col("quantity")), F.lit(0.0))).alias("_least"),
                     F.count_if(F.col("available") >= F.col("quantity")).alias("children_in_stock")))
    counts = edges.groupBy("parent").agg(F.count(F.lit(1)).alias("edges"))
    on_hand = (stock.filter(F.col("warehouse_code") == parent_warehouse)
               .select(F.col("product").alias("parent"), F.col("qty_on_hand").alias("_oh")))
    return (counts.join(per_pair, "parent").join(on_hand, "parent", "left")
            .select("parent", "edges", F.col("_least").cast("long").alias("qty_buildable"),
                    "children_in_stock",
                    F.when(F.col("children_in_stock") >= F.col("edges"), 1).otherwise(0)
                    .cast("int").alias("in_stock"),
                    F.coalesce(F.col("_oh"), F.lit(0.0)).alias("parent_on_hand")))


def bom_where_used(products: DataFrame, exploded: DataFrame) -> DataFrame:
    """Per active SKU: distinct BOMs and top BOMs using it as input, making it, or touching it."""
    roles = exploded.select(
        F.explode(F.array(
            F.struct(F.col("input").alias("code"), F.lit("in").alias("role"), "bomID", "topBomID"),
            F.struct(F.col("output").alias("code"), F.lit("out").alias("role"), "bomID", "topBomID"),
        )).alias("r")).select("r.*").filter(F.col("code").isNotNull()).distinct()
    counts = (roles.groupBy(F.col("code").alias("product_code"))
              .agg(F.countDistinct(F.when(F.col("role") == "in", F.col("bomID"))).alias("in_boms"),
                   F.countDistinct(F.when(F.col("role") == "in", F.col("topBomID"))).alias("in_top_boms"),
                   F.countDistinct(F.when(F.col("role") == "out", F.col("bomID"))).alias("out_boms"),
                   F.countDistinct(F.when(F.col("role") == "out", F.col("topBomID"))).alias("out_top_boms"),
                   F.countDistinct("topBomID").alias("any_top_boms")))
    active = products.filter(F.col("active")).select(F.col("code").alias("product_code"))
    cols = ["in_boms", "in_top_boms", "out_boms", "out_top_boms", "any_top_boms"]
    return (active.join(counts, "product_code", "left")
            .select("product_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


# Departments of the category tree ("Department > Family") whose products are not sold as merchandise.
NON_MERCHANDISE_DEPARTMENTS = ("Gift Cards", "Raw")


def product_vitals(products: DataFrame, exploded: DataFrame,
                   non_merchandise_departments=NON_MERCHANDISE_DEPARTMENTS) -> DataFrame:
    """Zero-one flags per active SKU, joined to its BOM where-used counts.

    non_merchandise: gift card, consumable, or of a department in ``non_merchandise_departments``;
    currently_salable: an active listing and not consumable;
    previously_salable: a failed, draft or disabled listing and no active one;
    purchasable: the product has a supplier, or is some supplier's item code;
    is_input / is_output: it appears in that role in the exploded BOM.
    """
    active = products.filter(F.col("active"))
    department = F.trim(F.split_part(F.col("category_name"), F.lit(">"), F.lit(1)))
    non_merch = (F.coalesce("is_gift_card", F.lit(False)) | F.coalesce("is_consumable", F.lit(False))
                 | F.coalesce(department.isin(*non_merchandise_departments), F.lit(False)))
    has_active = F.exists("listings", lambda l: l["state"] == "active")
    has_old = F.exists("listings", lambda l: l["state"].isin("failed", "draft", "disabled"))
    supplier_codes = (products.select(F.explode("suppliers").alias("s"))
                      .select(F.col("s.code").alias("code")).filter(F.col("code").isNotNull()).distinct()
                      .withColumn("_supplied", F.lit(True)))
    inputs = exploded.select(F.col("input").alias("code")).distinct().withColumn("_in", F.lit(1))
    outputs = exploded.select(F.col("output").alias("code")).distinct().withColumn("_out", F.lit(1))
    flags = (active.join(supplier_codes, "code", "left").join(inputs, "code", "left")
             .join(outputs, "code", "left")
             .select(F.col("code").alias("product_code"), "variant_name",
                     non_merch.cast("int").alias("non_merchandise"),
                     (has_active & ~F.coalesce(F.col("is_consumable"), F.lit(False))).cast("int")
                     .alias("currently_salable"),
                     (has_old & ~has_active).cast("int").alias("previously_salable"),
                     ((F.size("suppliers") > 0) | F.coalesce(F.col("_supplied"), F.lit(False))).cast("int")
                     .alias("purchasable"),
                     F.coalesce(F.col("_in"), F.lit(0)).alias("is_input"),
                     F.coalesce(F.col("_out"), F.lit(0)).alias("is_output")))
    return flags.join(bom_where_used(products, exploded), "product_code")
