"""Planning reports: material requirements and how good the forecasts were, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.dates import lit_date
from kitledger.functions.uom import uom_case_sql
from kitledger.operators import demand as demand_ops
from kitledger.operators import requirements
from kitledger.operators.bom import component_demand, firm_sale_lines
from kitledger.operators.orders import current_orders
from kitledger.plans.bom import component_sql, exploded
from kitledger.plans.forecast import AS_OF, FORECAST_VELOCITY_SQL, forecast_velocity
from kitledger.sources.tables import Tables


def material_requirements(spark: SparkSession, base: str) -> DataFrame:
    """What the 13-week forecast needs of every product through all BOM levels, beside today's stock."""
    t = Tables(spark, base)
    return requirements.material_requirements(forecast_velocity(spark, base), t.production_boms, t.products, t.inventory_snapshots)


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error per upload and SKU over the weeks that have ended by 2024-06-30."""
    t = Tables(spark, base)
    # Sales of the weeks that any upload covers; the bounds reach the scan of the order table.
    first_week = F.date_trunc("week", t.forecast_uploads.agg(F.min("run_date")).scalar()).cast("date")
    in_weeks = (F.col("order_date") >= first_week) & (F.col("order_date") <= lit_date(AS_OF))
    sales = (firm_sale_lines(current_orders(t.sales_orders, in_weeks))
             .select("product_code", "quantity", F.col("order_date").alias("day")))
    demand = component_demand(sales, exploded(spark, base), t.products, mode="forecast")
    return demand_ops.forecast_accuracy(t.forecast_uploads, demand, AS_OF)


MATERIAL_REQUIREMENTS_SQL = f"""
WITH RECURSIVE forecast AS (
  SELECT upper(trim(product_code)) AS code, sum(coalesce(total, 0)) AS q FROM ({FORECAST_VELOCITY_SQL}) GROUP BY 1
),
seqs AS (SELECT b.bom_id AS id, min(b.sequence) AS s FROM (SELECT unnest(boms) AS b FROM products) GROUP BY 1),
bom AS (
  SELECT outputs[1].product_code AS made, coalesce(nullif(outputs[1].quantity, 0), 1) AS makes, inputs
  FROM production_boms LEFT JOIN seqs USING (id)
  WHERE active AND outputs[1].product_code IS NOT NULL AND coalesce(s, 10) = 10
  QUALIFY row_number() OVER (PARTITION BY outputs[1].product_code ORDER BY id) = 1
),
edge AS (
  SELECT made, i.product_code AS code, {uom_case_sql('coalesce(i.quantity, 0)', 'i.input_uom_name', 'p.default_uom_name')} / makes AS per_unit
  FROM (SELECT made, makes, unnest(inputs) AS i FROM bom) LEFT JOIN products p ON p.code = i.product_code
  WHERE i.product_code <> made
),
need AS (
  SELECT code, q, 0 AS level FROM forecast
  UNION ALL
  SELECT e.code, n.q * e.per_unit, n.level + 1 FROM need n JOIN edge e ON e.made = n.code WHERE n.level < 10
),
stock AS (
  SELECT product AS code, sum(a) AS available
  FROM (SELECT product, warehouse_code, max(qty_available) AS a FROM inventory_snapshots
        WHERE date_recorded = (SELECT max(date_recorded) FROM inventory_snapshots) GROUP BY ALL) GROUP BY product
)
SELECT code AS product_code, coalesce(sum(q) FILTER (WHERE level = 0), 0) AS forecast_qty,
  coalesce(sum(q) FILTER (WHERE level > 0), 0) AS component_qty, sum(q) AS gross, coalesce(any_value(available), 0) AS available,
  greatest(sum(q) - coalesce(any_value(available), 0), 0) AS shortage
FROM need LEFT JOIN stock USING (code) GROUP BY code HAVING sum(q) > 0
"""

FORECAST_ACCURACY_SQL = component_sql(
    "sales AS (SELECT product_code, quantity, order_date AS day FROM firm_sales)", "topSkuBotF AND BotF", False) + """,
actual AS (SELECT upper(trim(product_code)) AS code, isoyear(day) * 100 + week(day) AS week_period, sum(quantity) AS actual
           FROM demand GROUP BY ALL),
uploads AS (SELECT DISTINCT * REPLACE (upper(trim(sku)) AS sku) FROM forecast_uploads),
weekly AS (
  SELECT run_date, sku AS code, week_period, sum(mqty) AS forecast FROM uploads
  WHERE mqty IS NOT NULL AND week_period BETWEEN isoyear(run_date) * 100 + week(run_date)
    AND isoyear(DATE '2024-06-24') * 100 + week(DATE '2024-06-24')
  GROUP BY ALL
)
SELECT run_date, code AS product_code, count(*) AS weeks, sum(forecast) AS forecast, sum(coalesce(actual, 0)) AS actual,
  sum(abs(forecast - coalesce(actual, 0))) AS abs_error, sum(forecast) - sum(coalesce(actual, 0)) AS bias,
  sum(abs(forecast - coalesce(actual, 0))) / nullif(sum(coalesce(actual, 0)), 0) AS wape
FROM weekly LEFT JOIN actual USING (code, week_period) GROUP BY ALL
"""
