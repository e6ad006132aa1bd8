"""Costing, product master and finance reports, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitledger.functions.uom import uom_case_sql
from kitledger.operators import bom as bom_ops
from kitledger.operators import costing as ops
from kitledger.operators.inventory import product_owner_company
from kitledger.operators.orders import CURRENT_ORDERS_SQL, current_orders
from kitledger.plans.bom import component_demand, exploded
from kitledger.sources.store import TableStore
from kitledger.sources.tables import Tables


def system_product_cost(spark: SparkSession, base: str) -> DataFrame:
    """Stored system cost per SKU and company (sparse)."""
    return ops.system_product_cost(Tables(spark, base).products)


def average_purchase_cost(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean supplier invoice price per default unit, by company and SKU."""
    t = Tables(spark, base)
    return ops.average_purchase_cost(t.purchase_orders, t.account_invoices, t.products)


def bom_cost_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Single-level cost of each active BOM with orphan inputs and integrity."""
    t = Tables(spark, base)
    return ops.bom_cost_rollup(t.production_boms, t.products)


def assign_category_company(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Append new product categories to the category-to-company mapping; returns the whole mapping.

    The stored mapping starts as the given ``category_to_company`` table, whose
    rows stay as they are.  A rerun appends nothing new.
    """
    t = Tables(spark, base)
    store = store or TableStore.default(spark, base)
    if not store.exists("category_company"):
        store.publish({"category_company": t.category_to_company.select("category_name", "company_id", "company_name")})
    added = ops.assign_category_company(t.products, store.read("category_company"))
    if not added.isEmpty():
        store.append("category_company", added)
    return store.read("category_company")


def category_map(spark: SparkSession, base: str) -> DataFrame:
    """The category-to-company table, with categories that it lacks or leaves open assigned by rule."""
    t = Tables(spark, base)
    known = t.category_to_company.filter("company_id is not null").select("category_name", "company_id", "company_name")
    return known.unionByName(ops.assign_category_company(t.products, known))


def product_cost_waterfall(spark: SparkSession, base: str) -> DataFrame:
    """Best available unit cost per owner company, SKU and BOM."""
    t = Tables(spark, base)
    return ops.product_cost_waterfall(t.products, t.purchase_orders, t.account_invoices, t.production_boms,
                                      category_map(spark, base), t.standard_costs)


def monthly_cogs(spark: SparkSession, base: str) -> DataFrame:
    """Cost of goods sold per company and month from invoiced quantities times waterfall cost."""
    t = Tables(spark, base)
    return ops.monthly_cogs(t.account_invoices, product_cost_waterfall(spark, base))


def income_statement(spark: SparkSession, base: str) -> DataFrame:
    """Journal lines with booked cost of goods sold replaced by the computed one."""
    return ops.income_statement(Tables(spark, base).journal_entries, monthly_cogs(spark, base))


def order_profitability(spark: SparkSession, base: str) -> DataFrame:
    """Margin of every firm external order after product cost and its share of carrier cost."""
    t = Tables(spark, base)
    return ops.order_profitability(current_orders(t.sales_orders), t.shipments, product_cost_waterfall(spark, base))


def inventory_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Value of the stock of each product and warehouse at the end of June 2024, with idle stock marked."""
    t = Tables(spark, base)
    return ops.inventory_valuation(t.inventory_snapshots, product_owner_company(t.shipments, t.supplier_receipts),
                                   product_cost_waterfall(spark, base), ops.bom_cost_rollup(t.production_boms, t.products), t.products,
                                   component_demand(spark, base))


def product_vitals(spark: SparkSession, base: str) -> DataFrame:
    """Zero-one product flags and BOM where-used counts per active SKU."""
    return bom_ops.product_vitals(Tables(spark, base).products, exploded(spark, base))


SYSTEM_PRODUCT_COST_SQL = """
SELECT code AS product_code, c.company_id, min(c.cost) AS cost
FROM (SELECT code, unnest(costs) AS c FROM products) WHERE c.cost IS NOT NULL
GROUP BY code, c.company_id
"""

AVERAGE_PURCHASE_COST_SQL = f"""
WITH po AS (
  SELECT l.id AS pid, min(l.uom_name) AS unit FROM (SELECT unnest(lines) AS l FROM purchase_orders)
  WHERE l.line_type = 'purchase' GROUP BY l.id
),
il AS (
  SELECT company_id, l.product_code, l.unit_price, l.purchase_line_id AS pid
  FROM (SELECT company_id, unnest(lines) AS l FROM account_invoices WHERE invoice_type = 'in')
  WHERE l.type = 'sale'
),
x AS (
  SELECT il.company_id, il.product_code,
    CASE WHEN p.code IS NULL THEN NULL
         WHEN {uom_case_sql('1.0', 'po.unit', 'p.default_uom_name')} = 0 THEN NULL
         ELSE il.unit_price / {uom_case_sql('1.0', 'po.unit', 'p.default_uom_name')} END AS per_unit
  FROM il JOIN po USING (pid) LEFT JOIN products p ON p.code = il.product_code
)
SELECT company_id, product_code, avg(per_unit) AS avg_cost, count(per_unit) AS lines
FROM x GROUP BY company_id, product_code HAVING count(per_unit) > 0
"""

BOM_COST_ROLLUP_SQL = f"""
WITH sparse AS ({SYSTEM_PRODUCT_COST_SQL}),
unit_cost AS (SELECT product_code, arg_min(cost, company_id) AS cost FROM sparse GROUP BY product_code),
ins AS (
  SELECT id AS bom_id, outputs[1].product_code AS output, i.product_code AS code, i.quantity, i.input_uom_name AS uom
  FROM (SELECT id, outputs, unnest(inputs) AS i FROM production_boms WHERE active)
  WHERE i.product_code IS NOT NULL
),
r AS (
  SELECT ins.*, u.cost, {uom_case_sql('ins.quantity', 'ins.uom', 'p.default_uom_name')} AS converted
  FROM ins LEFT JOIN products p ON p.code = ins.code LEFT JOIN unit_cost u ON u.product_code = ins.code
)
SELECT bom_id, output,
  round(coalesce(sum(CASE WHEN cost > 0 THEN converted * cost END), 0), 2) AS cost,
  count(*) AS inputs,
  count(CASE WHEN cost IS NULL OR cost = 0 THEN 1 END) AS orphans,
  coalesce(array_to_string(list_sort(list(code) FILTER (WHERE cost IS NULL OR cost = 0)), ', '), '') AS orphan_codes,
  1 - count(CASE WHEN cost IS NULL OR cost = 0 THEN 1 END) / count(*) AS integrity
FROM r GROUP BY bom_id, output
"""

# Reads the cost waterfall as a table of its own.
ORDER_PROFITABILITY_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
firm AS (SELECT * FROM current_orders WHERE state IN ('processing', 'done') AND channel_name NOT LIKE '%Intercompany Transfer'),
line AS (SELECT order_id, company_id, unnest(lines) AS l FROM firm),
revenue AS (
  SELECT order_id, sum(CASE l.line_type WHEN 'sale' THEN coalesce(l.untaxed_amount_cpny_ccy_cache, 0)
                       WHEN 'refund' THEN -abs(coalesce(l.untaxed_amount_cpny_ccy_cache, 0)) ELSE 0 END) AS revenue
  FROM line GROUP BY order_id
),
cost AS (
  SELECT company_id, product_code, unit_cost FROM product_cost_waterfall
  QUALIFY row_number() OVER (PARTITION BY company_id, product_code ORDER BY sequence NULLS FIRST, bom_id NULLS FIRST) = 1
),
first_cost AS (SELECT * FROM cost QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY company_id) = 1),
product AS (
  SELECT order_id, sum(coalesce(l.quantity, 0) * coalesce(c.unit_cost, f.unit_cost)) AS product_cost,
    sum(CASE WHEN coalesce(c.unit_cost, f.unit_cost) IS NULL THEN l.quantity END) AS uncosted_qty
  FROM line LEFT JOIN cost c ON c.company_id = line.company_id AND c.product_code = l.product_code
  LEFT JOIN first_cost f ON f.product_code = l.product_code
  WHERE l.line_type = 'sale' AND coalesce(lower(trim(l.product_code)), '') NOT LIKE 'ship%' GROUP BY order_id
),
held AS (SELECT DISTINCT number, coalesce(shipment_cost, 0) AS cost, m.order_id
         FROM (SELECT *, unnest(moves) AS m FROM shipments WHERE state = 'done') WHERE m.order_id IS NOT NULL),
carrier AS (
  SELECT order_id, sum(share) AS carrier_cost
  FROM (SELECT order_id, cost / count(*) OVER (PARTITION BY number) AS share FROM held) GROUP BY order_id
)
SELECT order_id, company_id, order_date, channel_name, coalesce(revenue, 0) AS revenue, coalesce(product_cost, 0) AS product_cost,
  coalesce(uncosted_qty, 0) AS uncosted_qty, coalesce(carrier_cost, 0) AS carrier_cost,
  coalesce(revenue, 0) - coalesce(product_cost, 0) - coalesce(carrier_cost, 0) AS margin
FROM firm LEFT JOIN revenue USING (order_id) LEFT JOIN product USING (order_id) LEFT JOIN carrier USING (order_id)
"""
