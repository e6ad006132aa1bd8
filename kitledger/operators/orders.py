"""Shared order logic: the current state of each order and the common predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order states that never count as demand.
INVALID_STATES = ("draft", "cancel", "failed", "ignored")
# States of a firm sale.
FIRM_STATES = ("processing", "done")
# Intercompany channels end with this text.
INTERCOMPANY_SUFFIX = "Intercompany Transfer"
# Spellings of shipping lines used by the basket report.
SHIPPING_CODES = ("Shipping", "SHIPPING", "Shipping Fee", "ship-expedited", "Shipping ", "Ship Charge")


def current_orders(orders: DataFrame, where: Column | None = None) -> DataFrame:
    """Latest export of each order: greatest ``write_date``, ties to the highest export ``id``.

    The order export re-sends an order with a new ``id`` when it changes and
    may repeat a row exactly.  The winning export id per order is found on
    three narrow columns with a ``max_by`` aggregate (combined map-side, so
    only one row per order and partition is shuffled).  The wide rows are
    then read once, filtered by ``where`` (a predicate on the order's own
    columns, pushed into the Parquet scan), and kept when they are the
    winner; exact copies of a winning row count once.
    """
    latest = (orders.select("order_id", "id", "write_date")
              .groupBy("order_id").agg(F.max_by("id", F.struct("write_date", "id")).alias("id")))
    rows = orders if where is None else orders.filter(where)
    return rows.join(latest, ["order_id", "id"], "left_semi").dropDuplicates(["order_id", "id"])


def is_valid(state: str = "state") -> Column:
    return ~F.col(state).isin(*INVALID_STATES)


def is_firm(state: str = "state") -> Column:
    return F.col(state).isin(*FIRM_STATES)


def is_external(channel: str = "channel_name") -> Column:
    """External channel; a NULL channel is not external."""
    return ~F.col(channel).endswith(INTERCOMPANY_SUFFIX)


def starts_with_ship(code: Column, trim: bool = True) -> Column:
    """Code starting with 'ship' in any case, after trimming unless ``trim`` is off."""
    return F.lower(F.trim(code) if trim else code).startswith("ship")


def order_lines(orders: DataFrame, header: list[str], outer: bool = False) -> DataFrame:
    """One row per line, header columns plus the line fields flattened."""
    explode = F.explode_outer if outer else F.explode
    return (orders.select(*header, explode("lines").alias("l"))
            .select(*header, "l.*"))


# DuckDB form of ``current_orders`` for reference queries.
CURRENT_ORDERS_SQL = """
current_orders AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC, id DESC) = 1
)"""


def running_number(rows: DataFrame, key: list[str], bucket: Column, order: list[Column],
                   name: str, total: str | None = None) -> DataFrame:
    """``row_number()`` per ``key`` in (``bucket``, *order*) order, without one task per key.

    A single key (a marketplace account, a wholesale buyer) can own a large
    share of all rows, and a window partitioned by that key alone would sort
    all of them in one task.  Rows are instead numbered inside (key, bucket)
    groups and shifted by the row count of the key's earlier buckets.  The
    shift is a window over one row per (key, bucket), so with a day bucket a
    key contributes at most one row per calendar day to it.  ``bucket`` must
    be non-null and must not decrease along ``order``.  ``total`` names a column
    for the key's number of rows.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum("_n").over(Window.partitionBy(*key)).alias(total)] if total else []
    offsets = counts.select(*key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), *totals)
    local = F.row_number().over(Window.partitionBy(*key, "_bucket").orderBy(*order))
    return (bucketed.withColumn("_local", local)
            .join(offsets, [*key, "_bucket"])
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_before"))
