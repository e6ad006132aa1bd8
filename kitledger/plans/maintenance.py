"""Maintenance jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.company import COMPANY_NAMES
from kitledger.operators import maintenance as ops
from kitledger.operators.orders import current_orders
from kitledger.sources.store import TableStore
from kitledger.sources.tables import Tables


def patch_from_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite the stored company name of current orders from the company list (update only).

    Orders of companies missing from the list keep their stored name; no
    order is added.  The correction table has one row per company and is
    joined on the company id.
    """
    orders = current_orders(Tables(spark, base).sales_orders).select(
        "order_id", "order_number", "order_date", "company_id", "company_name", "state")
    fixes = spark.createDataFrame(list(COMPANY_NAMES.items()), "company_id long, company_name string")
    return ops.patch_from_corrections(orders, fixes, ["company_id"], ["company_name"])


def upsert_series(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Bring the stored index quotes up to date with the loads that came since; returns the whole stored table.

    Quotes are sent again when they are corrected, and the latest load always
    wins, also where it has no value.  The last stored load is read again, as
    it may have been incomplete; a rerun changes nothing.
    """
    store = store or TableStore.default(spark, base)
    loads = Tables(spark, base).daily_index
    stored = store.read("daily_index")
    if stored is None:
        stored = loads.limit(0)
    last = F.coalesce(stored.agg(F.max("load_date")).scalar(), F.lit("0001-01-01").cast("date"))
    staged = ops.latest_quotes(loads.filter(F.col("load_date") >= last))
    store.publish({"daily_index": ops.upsert_series(stored, staged, ["quote_date"])})
    return store.read("daily_index")


UPSERT_SERIES_SQL = """
SELECT * FROM daily_index QUALIFY row_number() OVER (PARTITION BY quote_date ORDER BY load_date DESC, id DESC) = 1
"""

PATCH_FROM_CORRECTIONS_SQL = """
WITH current_orders AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC, id DESC) = 1
),
fixes(company_id, company_name) AS (VALUES """ + ", ".join(
    f"({cid}, '{name}')" for cid, name in COMPANY_NAMES.items()) + """)
SELECT o.order_id, o.order_number, o.order_date, o.company_id,
  CASE WHEN f.company_id IS NOT NULL THEN f.company_name ELSE o.company_name END AS company_name, o.state
FROM current_orders o LEFT JOIN fixes f ON f.company_id = o.company_id
"""
