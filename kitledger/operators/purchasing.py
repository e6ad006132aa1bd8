"""Purchasing: orders, receipts and supplier invoices held against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.functions.dates import lit_date
from kitledger.functions.uom import convert_uom


def received_by_line(receipts: DataFrame) -> DataFrame:
    """What was received for each purchase line, as a short array of (unit, quantity)."""
    return (receipts.select(F.explode("moves").alias("m"))
            .filter((F.col("m.state") == "done") & F.col("m.order_line_id").isNotNull())
            .groupBy(F.col("m.order_line_id").alias("line_id"), F.col("m.uom_name").alias("unit"))
            .agg(F.sum("m.quantity").alias("quantity"))
            .groupBy("line_id").agg(F.collect_list(F.struct("unit", "quantity")).alias("received")))


def with_received(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Purchase lines with ``received_qty`` in the line's own unit (0 if nothing came)."""
    total = F.aggregate("received", F.lit(0.0), lambda total, part: total + F.coalesce(
        convert_uom(part["quantity"], part["unit"], F.col("uom_name")), F.lit(0.0)))
    return (lines.join(received_by_line(receipts), "line_id", "left")
            .withColumn("received_qty", F.coalesce(total, F.lit(0.0))).drop("received"))


def three_way_match(po_lines: DataFrame, receipts: DataFrame, invoices: DataFrame,
                    qty_tolerance: float = 0.01, price_tolerance: float = 0.05) -> DataFrame:
    """Every placed purchase line with what was received and invoiced for it, and the first thing that is wrong.

    ``po_lines`` is ``blend_purchase_history`` output.  ``status`` is 'open'
    (nothing came, nothing was invoiced), 'not received', 'not invoiced',
    'quantity' (received and invoiced quantities differ by more than
    ``qty_tolerance`` of the ordered one), 'price' (the invoiced price is off by more
    than ``price_tolerance``) or 'matched'.  A price that is not known can't be off.
    Receipts and invoices are totalled per line before the joins.
    """
    invoiced = (invoices.filter((F.col("invoice_type") == "in") & F.col("state").isin("paid", "posted"))
                .select(F.explode("lines").alias("l"))
                .filter((F.col("l.type") == "sale") & F.col("l.purchase_line_id").isNotNull())
                .groupBy(F.col("l.purchase_line_id").alias("line_id"))
                .agg(F.sum("l.quantity").alias("invoiced_qty"), F.sum("l.amount").alias("invoiced_amount")))
    placed = po_lines.filter(~F.col("state").isin("draft", "cancel"))
    rows = (with_received(placed, receipts).join(invoiced, "line_id", "left")
            .withColumn("invoiced_qty", F.coalesce("invoiced_qty", F.lit(0.0)))
            .withColumn("invoiced_amount", F.coalesce("invoiced_amount", F.lit(0.0)))
            .withColumn("invoice_price", F.try_divide("invoiced_amount", "invoiced_qty")))
    received, billed = F.col("received_qty"), F.col("invoiced_qty")
    status = (F.when((received == 0) & (billed == 0), "open").when(received == 0, "not received")
              .when(billed == 0, "not invoiced")
              .when(F.abs(received - billed) > qty_tolerance * F.col("quantity"), "quantity")
              .when(F.abs(F.col("invoice_price") - F.col("unit_price")) > price_tolerance * F.col("unit_price"), "price")
              .otherwise("matched"))
    return rows.select("number", "line_id", "company_id", "supplier_name", "product_code", "quantity", "unit_price",
                       "received_qty", "invoiced_qty", "invoiced_amount", "invoice_price", status.alias("status"))


def on_order(po_lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """What confirmed purchase lines still lack, per product in its default unit; a line that got too much lacks nothing."""
    units = products.select(F.col("code").alias("product_code"), "default_uom_name")
    lacking = F.greatest(F.col("quantity") - F.col("received_qty"), F.lit(0.0))
    return (with_received(po_lines.filter(F.col("state").isin("confirmed", "processing")), receipts)
            .join(units, "product_code", "left")
            .groupBy("product_code")
            .agg(F.sum(convert_uom(lacking, F.col("uom_name"), F.col("default_uom_name"))).alias("on_order")))


def replenishment_proposal(safety: DataFrame, ordered: DataFrame, as_of="2024-06-30", cover_days: int = 30) -> DataFrame:
    """What to order or make now: every product whose stock, with what is on order, is below its reorder point.

    ``safety`` is the safety stock report and ``ordered`` the output of
    ``on_order``.  The quantity brings a product back to its reorder point
    and covers ``cover_days`` days of sales, in whole units.  Made products have no supplier.
    """
    rows = (safety.join(ordered, "product_code", "left").withColumn("on_order", F.coalesce("on_order", F.lit(0.0)))
            .withColumn("position", F.col("qty_available") + F.col("on_order")).filter(F.col("position") < F.col("reorder_point_mod")))
    made = F.col("sourcing") == "made"
    wanted = F.col("reorder_point_mod") + cover_days * F.col("nda") - F.col("position")
    return rows.select("product_code", F.when(made, "make").otherwise("buy").alias("action"), F.when(~made, F.col("supplier")).alias("supplier"),
                       F.col("qty_available").alias("available"), "on_order", F.col("reorder_point_mod").alias("reorder_point"),
                       F.ceil(F.round(wanted, 3)).cast("double").alias("order_qty"),
                       F.date_add(lit_date(as_of), F.ceil("lead_mean").cast("int")).alias("arrival_date"))
