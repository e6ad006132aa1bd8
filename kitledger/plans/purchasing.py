"""Purchasing reports with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitledger.functions.uom import uom_case_sql
from kitledger.operators import purchasing as ops
from kitledger.operators.inventory import blend_purchase_history
from kitledger.plans.inventory import AS_OF, BLEND_CTE, replace_day, safety_stock_report
from kitledger.sources.store import TableStore
from kitledger.sources.tables import Tables


def purchase_three_way_match(spark: SparkSession, base: str) -> DataFrame:
    """Every placed purchase line against its receipts and supplier invoices."""
    t = Tables(spark, base)
    return ops.three_way_match(blend_purchase_history(t.purchase_orders), t.supplier_receipts, t.account_invoices)


def replenishment_proposal(spark: SparkSession, base: str, store: TableStore | None = None, as_of=AS_OF) -> DataFrame:
    """The day's work list for buyers and production, stored under its date; a rerun replaces that day's list."""
    t = Tables(spark, base)
    ordered = ops.on_order(blend_purchase_history(t.purchase_orders), t.supplier_receipts, t.products)
    rows = ops.replenishment_proposal(safety_stock_report(spark, base), ordered, as_of)
    stored = replace_day(store or TableStore.default(spark, base), "replenishment_proposal", rows, "proposed_on", as_of)
    return stored.select(*rows.columns)


RECEIVED_CTE = f"""
received AS (
  SELECT b.line_id, b.uom_name, sum({uom_case_sql('m.quantity', 'm.uom_name', 'b.uom_name')}) AS received_qty
  FROM (SELECT DISTINCT line_id, uom_name FROM blend) b
  JOIN (SELECT unnest(moves) AS m FROM supplier_receipts) ON m.order_line_id = b.line_id
  WHERE m.state = 'done' GROUP BY ALL
)"""

PURCHASE_THREE_WAY_MATCH_SQL = f"""
WITH {BLEND_CTE}, {RECEIVED_CTE},
billed AS (
  SELECT l.purchase_line_id AS line_id, sum(l.quantity) AS q, sum(l.amount) AS a
  FROM (SELECT unnest(lines) AS l FROM account_invoices WHERE invoice_type = 'in' AND state IN ('paid', 'posted'))
  WHERE l.type = 'sale' GROUP BY 1
),
r AS (
  SELECT b.*, coalesce(received_qty, 0) AS received_qty, coalesce(q, 0) AS invoiced_qty, coalesce(a, 0) AS invoiced_amount
  FROM blend b LEFT JOIN received x ON x.line_id = b.line_id AND x.uom_name IS NOT DISTINCT FROM b.uom_name
  LEFT JOIN billed i ON i.line_id = b.line_id WHERE b.state NOT IN ('draft', 'cancel')
),
p AS (SELECT *, CASE WHEN invoiced_qty <> 0 THEN invoiced_amount / invoiced_qty END AS invoice_price FROM r)
SELECT number, line_id, company_id, supplier_name, product_code, quantity, unit_price, received_qty, invoiced_qty, invoiced_amount,
  invoice_price,
  CASE WHEN received_qty = 0 AND invoiced_qty = 0 THEN 'open' WHEN received_qty = 0 THEN 'not received'
       WHEN invoiced_qty = 0 THEN 'not invoiced' WHEN abs(received_qty - invoiced_qty) > 0.01 * quantity THEN 'quantity'
       WHEN abs(invoice_price - unit_price) > 0.05 * unit_price THEN 'price' ELSE 'matched' END AS status
FROM p
"""
