"""Bill-of-materials reports over a folder of tables, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.uom import uom_case_sql
from kitledger.operators import bom as ops
from kitledger.operators import bom_graph
from kitledger.operators.inventory import current_stock
from kitledger.operators.orders import CURRENT_ORDERS_SQL, current_orders
from kitledger.sources.store import TableStore, refresh_if_stale, source_state
from kitledger.sources.tables import Tables


def build_exploded(spark: SparkSession, base: str, as_of="2024-06-30") -> DataFrame:
    """Compute the BOM explosion from the tables."""
    t = Tables(spark, base)
    return ops.explode_bom(ops.bom_edges(t.production_boms), t.products, as_of=as_of)


def exploded(spark: SparkSession, base: str, as_of="2024-06-30", store: TableStore | None = None,
             force: bool = False) -> DataFrame:
    """The exploded BOM table for ``as_of``, kept in the table store.

    It is built once a day, and again when the files of the BOM or product
    table have changed.
    """
    t = Tables(spark, base)
    stamp = f"{as_of} {source_state(t.production_boms, t.products)}"
    return refresh_if_stale(store or TableStore.default(spark, base), "exploded_bom",
                            lambda: build_exploded(spark, base, as_of), stamp, force)


def bom_edges(spark: SparkSession, base: str) -> DataFrame:
    """Active BOMs flattened to one row per input and output pair."""
    return ops.bom_edges(Tables(spark, base).production_boms)


def normalize_uom(spark: SparkSession, base: str) -> DataFrame:
    """BOM input quantities converted to each input product's default unit."""
    t = Tables(spark, base)
    return ops.normalize_uom(ops.bom_edges(t.production_boms), t.products)


def explode_bom(spark: SparkSession, base: str) -> DataFrame:
    """Multi-level BOM explosion to level 10 with top SKU, BOM and flags."""
    return build_exploded(spark, base)


def kit_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Every parent/child kit path to level 7 with a sub-level counter."""
    return ops.kit_hierarchy(ops.kit_edges(Tables(spark, base).production_boms))


def component_demand(spark: SparkSession, base: str) -> DataFrame:
    """Direct sales plus kit components consumed, per SKU and day (all default BOM rows)."""
    t = Tables(spark, base)
    sales = (ops.firm_sale_lines(current_orders(t.sales_orders))
             .select("product_code", "quantity", F.col("order_date").alias("day")))
    return ops.component_demand(sales, exploded(spark, base), t.products, mode="all")


def product_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per SKU over the 90 days to 2024-06-30 including kit components, with grade."""
    t = Tables(spark, base)
    recent = F.col("order_date") >= F.lit("2024-04-01").cast("date")
    return ops.product_velocity(current_orders(t.sales_orders, recent), exploded(spark, base), t.products)


def popularity_class(spark: SparkSession, base: str) -> DataFrame:
    """Every active product graded A-E by its daily sales over the last 90 days."""
    t = Tables(spark, base)
    recent = F.col("order_date") >= F.lit("2024-04-01").cast("date")
    return ops.popularity_class(current_orders(t.sales_orders, recent), t.products)


def buildable_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Units HQ stock can build per exploded BOM line, with minima per top BOM and per BOM."""
    t = Tables(spark, base)
    return ops.buildable_quantity(exploded(spark, base), t.inventory_snapshots, t.products)


def kit_availability(spark: SparkSession, base: str) -> DataFrame:
    """How many of each kit current component stock can make."""
    t = Tables(spark, base)
    return ops.kit_availability(t.production_boms, current_stock(t.inventory_snapshots))


def bom_where_used(spark: SparkSession, base: str) -> DataFrame:
    """Per active SKU, the BOMs and top BOMs that use or make it."""
    t = Tables(spark, base)
    return ops.bom_where_used(t.products, exploded(spark, base))


def bom_cycles(boms: DataFrame) -> DataFrame:
    """Products made from themselves according to a BOM table, with the BOMs to correct."""
    return bom_graph.bom_cycles(ops.bom_edges(boms))


def refresh_changed_boms(store: TableStore, boms: DataFrame, products: DataFrame, as_of="2024-06-30") -> DataFrame:
    """Bring the stored explosion up to date with ``boms``, exploding only the top BOMs that edits reach.

    The explosion is stored with the edges it was made from, and both are
    published together.  Without a stored explosion everything is exploded.
    """
    edges = ops.bom_edges(boms)
    stored, before = store.read("exploded_bom"), store.read("exploded_bom_edges")
    rows = (ops.explode_bom(edges, products, as_of=as_of) if stored is None or before is None
            else bom_graph.refreshed_explosion(stored, before, edges, products, as_of))
    store.publish({"exploded_bom": rows, "exploded_bom_edges": edges}, stamp=str(as_of))
    return store.read("exploded_bom")


# --- reference SQL -----------------------------------------------------------

BOM_EDGES_CTE = """
bom_edges AS (
  SELECT b.id AS bom_id, b.bom_name, b.is_built_on_the_fly AS botf,
         o.o.product_code AS output, o.o.output_uom_name AS ouom, o.o.quantity AS oqty,
         i.i.product_code AS input, i.i.quantity AS quantity, i.i.input_uom_name AS uom,
         i.i.quantity_buildable_source AS quantity_buildable_source
  FROM production_boms b
  LEFT JOIN LATERAL (SELECT unnest(b.outputs) AS o) o ON TRUE
  LEFT JOIN LATERAL (SELECT unnest(b.inputs) AS i) i ON TRUE
  WHERE b.active
)"""

BOM_EDGES_SQL = f"WITH {BOM_EDGES_CTE}\nSELECT * FROM bom_edges"

NORMALIZE_UOM_SQL = f"""
WITH {BOM_EDGES_CTE}
SELECT e.bom_id, e.input, e.quantity, e.uom, p.default_uom_name AS to_uom,
       {uom_case_sql('e.quantity', 'e.uom', 'p.default_uom_name')} AS converted
FROM bom_edges e LEFT JOIN products p ON p.code = e.input
"""

EXPLODED_CTE = BOM_EDGES_CTE + """,
edge_rows AS (
  SELECT bom_id AS bomID, bom_name, output, ouom, oqty, input, quantity, uom AS UoM,
         quantity_buildable_source, botf AS BotF FROM bom_edges
),
rpl AS (
  SELECT e.*, output AS topSku, BotF AS topSkuBotF, bom_name AS topBomName, bomID AS topBomID,
         CAST(0 AS BIGINT) AS level
  FROM edge_rows e
  UNION
  SELECT e.*, r.topSku, r.topSkuBotF, r.topBomName, r.topBomID, r.level + 1
  FROM rpl r JOIN edge_rows e ON e.output = r.input
  WHERE r.level + 1 <= 10
),
seqs AS (
  SELECT b.bom_id, min(b.sequence) AS s FROM (SELECT unnest(boms) AS b FROM products) GROUP BY b.bom_id
),
exploded AS (
  SELECT r.bomID, r.bom_name, r.output, r.ouom, r.oqty, r.level, r.input, r.quantity, r.UoM,
         r.quantity_buildable_source, r.BotF, r.topSku, r.topSkuBotF, r.topBomName, r.topBomID,
         CAST(coalesce(s.s, 10) AS BIGINT) AS sequence, DATE '2024-06-30' AS ts
  FROM rpl r LEFT JOIN seqs s ON s.bom_id = r.topBomID
)"""

EXPLODE_BOM_SQL = f"WITH RECURSIVE {EXPLODED_CTE}\nSELECT * FROM exploded"

KIT_HIERARCHY_SQL = f"""
WITH RECURSIVE {BOM_EDGES_CTE},
edges AS (SELECT output AS parent, input AS child, quantity AS qty FROM bom_edges
          WHERE output IS NOT NULL AND input IS NOT NULL),
paths AS (
  SELECT parent AS top_parent, parent, child, qty, CAST(0 AS BIGINT) AS level FROM edges
  UNION ALL
  SELECT p.top_parent, e.parent, e.child, e.qty, p.level + 1
  FROM paths p JOIN edges e ON e.parent = p.child WHERE p.level + 1 <= 7
),
grp AS (
  SELECT DISTINCT top_parent, level, parent FROM paths
),
chg AS (
  SELECT *, CASE WHEN lag(parent) OVER w IS NULL THEN 0
                 WHEN lag(parent) OVER w <> parent THEN 1 ELSE 0 END AS c
  FROM grp WINDOW w AS (PARTITION BY top_parent ORDER BY level, parent)
),
sub AS (
  SELECT top_parent, level, parent,
         sum(c) OVER (PARTITION BY top_parent ORDER BY level, parent ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sub_level
  FROM chg
)
SELECT p.top_parent, p.parent, p.child, p.qty, p.level, CAST(s.sub_level AS BIGINT) AS sub_level
FROM paths p JOIN sub s USING (top_parent, level, parent)
"""

FIRM_SALES_CTE = CURRENT_ORDERS_SQL + """,
firm_lines AS (
  SELECT order_id, order_date, company_id, customer_id, customer_code, unnest(lines) AS l FROM current_orders
  WHERE state IN ('processing', 'done') AND channel_name NOT LIKE '%Intercompany Transfer'
),
firm_sales AS (
  SELECT order_id, order_date, company_id, customer_id, customer_code,
         l.product_code AS product_code, l.quantity AS quantity
  FROM firm_lines WHERE l.line_type = 'sale' AND l.quantity > 0 AND l.product_code <> 'Shipping'
)"""


def component_sql(sales_cte: str, mode_filter: str, collapse: bool, grain="day") -> str:
    """Reference SQL for direct plus component demand.

    ``sales_cte`` defines ``sales`` (product_code, quantity, grain columns);
    the chain ends with CTEs ``comp`` (component rows) and ``demand``.
    """
    cols = [grain] if isinstance(grain, str) and grain else list(grain or [])
    bom_rows = (f"SELECT {'DISTINCT ' if collapse else ''}topSku, input, quantity, UoM "
                f"FROM exploded WHERE sequence = 10 AND {mode_filter}")
    g = "".join(f", {c}" for c in cols)
    dg = "".join(f", d.{c}" for c in cols)
    return f"""
WITH RECURSIVE {EXPLODED_CTE},
{FIRM_SALES_CTE},
{sales_cte},
direct AS (SELECT product_code{g}, sum(quantity) AS sold FROM sales WHERE product_code IS NOT NULL GROUP BY ALL),
bom_rows AS ({bom_rows}),
conv AS (
  SELECT r.topSku, r.input, {uom_case_sql('r.quantity', 'r.UoM', 'p.default_uom_name')} AS q
  FROM bom_rows r LEFT JOIN (SELECT * FROM products WHERE active) p ON p.code = r.input
),
comp AS (
  SELECT c.input AS product_code{dg}, d.sold * c.q AS cq
  FROM direct d JOIN conv c ON c.topSku = d.product_code WHERE c.input IS NOT NULL
),
both_ AS (
  SELECT product_code{g}, sold AS dq, CAST(0 AS DOUBLE) AS cq FROM direct
  UNION ALL SELECT product_code{g}, CAST(0 AS DOUBLE), cq FROM comp
),
demand AS (
  SELECT product_code{g}, sum(dq) AS direct_qty, sum(cq) AS component_qty, sum(dq) + sum(cq) AS quantity
  FROM both_ GROUP BY ALL HAVING sum(dq) + sum(cq) > 0
)"""


COMPONENT_DEMAND_SQL = component_sql(
    "sales AS (SELECT product_code, quantity, order_date AS day FROM firm_sales)", "TRUE", False
) + "\nSELECT product_code, day, direct_qty, component_qty, quantity FROM demand"

PRODUCT_VELOCITY_SQL = component_sql(
    "sales AS (SELECT product_code, quantity FROM firm_sales "
    "WHERE order_date BETWEEN DATE '2024-06-30' - INTERVAL 90 DAY AND DATE '2024-06-30')",
    "topSkuBotF IN (TRUE, FALSE)", True, grain="") + """
SELECT product_code, quantity AS velocity, round(round(quantity, 9) / 90, 3) AS daily_avg,
  CASE WHEN round(quantity, 9) / 90 >= 0.5 THEN 'A' WHEN round(quantity, 9) / 90 >= 0.2 THEN 'B'
       WHEN round(quantity, 9) / 90 >= 0.1 THEN 'C' WHEN round(quantity, 9) / 90 > 0 THEN 'D' ELSE 'E' END AS pop_code
FROM demand
"""

POPULARITY_CLASS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
lines AS (
  SELECT unnest(lines) AS l FROM current_orders
  WHERE state IN ('processing', 'done')
    AND order_date BETWEEN DATE '2024-06-30' - INTERVAL 90 DAY AND DATE '2024-06-30'
),
sold AS (SELECT l.product_code AS code, sum(l.quantity) AS q FROM lines
         WHERE l.line_type = 'sale' AND l.quantity > 0 GROUP BY 1)
SELECT p.code AS product_code, s.q / 90 AS rate,
  CASE WHEN s.q / 90 >= 0.5 THEN 'A' WHEN s.q / 90 >= 0.2 THEN 'B'
       WHEN s.q / 90 >= 0.1 THEN 'C' WHEN s.q / 90 > 0 THEN 'D' ELSE 'E' END AS grade
FROM products p LEFT JOIN sold s ON s.code = p.code WHERE p.active
"""

BUILDABLE_QUANTITY_SQL = f"""
WITH RECURSIVE {EXPLODED_CTE},
snap AS (SELECT DISTINCT * FROM inventory_snapshots WHERE warehouse_code IN ('HQ')),
stock AS (
  SELECT product AS code, sum(coalesce(qty_available, 0)) AS available FROM snap
  WHERE date_recorded = (SELECT max(date_recorded) FROM snap) GROUP BY 1
),
r AS (
  SELECT x.*,
    CASE WHEN {uom_case_sql('x.quantity', 'x.UoM', 'p.default_uom_name')} = 0 THEN NULL
         ELSE coalesce(si.available, 0) / {uom_case_sql('x.quantity', 'x.UoM', 'p.default_uom_name')} END AS qb,
    so.available AS out_avail
  FROM exploded x LEFT JOIN products p ON p.code = x.input
  LEFT JOIN stock si ON si.code = x.input LEFT JOIN stock so ON so.code = x.output
),
nx AS (SELECT topBomID, sequence, level - 1 AS level, min(qb) AS nxt FROM r GROUP BY ALL),
v AS (
  SELECT r.*, CAST(trunc(CASE
      WHEN quantity_buildable_source = 'quantity_available' THEN qb
      WHEN quantity_buildable_source = 'quantity_buildable' THEN nx.nxt
      WHEN quantity_buildable_source = 'quantity_available+buildable' THEN nx.nxt + coalesce(out_avail, 0)
      ELSE 0 END) AS BIGINT) AS line_qty
  FROM r LEFT JOIN nx USING (topBomID, sequence, level)
)
SELECT topBomID, sequence, topSku, bomID, level, input, qb, line_qty,
  min(coalesce(line_qty, 0)) OVER (PARTITION BY topBomID, sequence) AS min_top,
  min(coalesce(line_qty, 0)) OVER (PARTITION BY bomID) AS min_out
FROM v
"""

KIT_AVAILABILITY_SQL = """
WITH pairs_ AS (
  SELECT o.product_code AS parent, unnest(inputs) AS i
  FROM (SELECT unnest(outputs) AS o, inputs FROM production_boms WHERE active)
),
edges AS (SELECT parent, i.product_code AS child, i.quantity AS quantity FROM pairs_ WHERE parent IS NOT NULL),
today AS (
  SELECT product, warehouse_code, max(qty_on_hand) AS qty_on_hand, max(qty_available) AS qty_available
  FROM inventory_snapshots WHERE date_recorded = (SELECT max(date_recorded) FROM inventory_snapshots) GROUP BY ALL
),
pairs AS (SELECT e.*, t.qty_available AS available FROM edges e LEFT JOIN today t ON t.product = e.child),
agg AS (
  SELECT parent,
    min(coalesce(CASE WHEN quantity = 0 THEN NULL ELSE available / quantity END, 0)) AS least_,
    CAST(sum(CASE WHEN available >= quantity THEN 1 ELSE 0 END) AS BIGINT) AS children_in_stock
  FROM pairs GROUP BY parent
),
cnt AS (SELECT parent, count(*) AS edges FROM edges GROUP BY parent),
oh AS (SELECT product AS parent, qty_on_hand AS oh FROM today WHERE warehouse_code = 'HQ')
SELECT c.parent, c.edges, CAST(trunc(a.least_) AS BIGINT) AS qty_buildable, a.children_in_stock,
  CAST(CASE WHEN a.children_in_stock >= c.edges THEN 1 ELSE 0 END AS INTEGER) AS in_stock,
  coalesce(oh.oh, CAST(0 AS DOUBLE)) AS parent_on_hand
FROM cnt c JOIN agg a USING (parent) LEFT JOIN oh USING (parent)
"""

BOM_WHERE_USED_SQL = f"""
WITH RECURSIVE {EXPLODED_CTE},
roles AS (
  SELECT input AS code, 'in' AS role, bomID, topBomID FROM exploded WHERE input IS NOT NULL
  UNION ALL SELECT output, 'out', bomID, topBomID FROM exploded WHERE output IS NOT NULL
),
c AS (
  SELECT code,
    count(DISTINCT CASE WHEN role = 'in' THEN bomID END) AS in_boms,
    count(DISTINCT CASE WHEN role = 'in' THEN topBomID END) AS in_top_boms,
    count(DISTINCT CASE WHEN role = 'out' THEN bomID END) AS out_boms,
    count(DISTINCT CASE WHEN role = 'out' THEN topBomID END) AS out_top_boms,
    count(DISTINCT topBomID) AS any_top_boms
  FROM roles GROUP BY code
)
SELECT p.code AS product_code, coalesce(in_boms, 0) AS in_boms, coalesce(in_top_boms, 0) AS in_top_boms,
  coalesce(out_boms, 0) AS out_boms, coalesce(out_top_boms, 0) AS out_top_boms,
  coalesce(any_top_boms, 0) AS any_top_boms
FROM products p LEFT JOIN c ON c.code = p.code WHERE p.active
"""
