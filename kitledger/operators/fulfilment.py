"""Fulfilment: business calendar, planned ship dates, shipping times, productivity and shipping cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitledger.functions.company import company_label
from kitledger.functions.dates import NEW_YORK, lit_date, shift_hours, utc_civil_to_zone, utc_date
from kitledger.operators.orders import is_external, is_valid, order_lines, starts_with_ship

# Non-working days: (name, date, date work resumes).
HOLIDAYS = (
    ("New Years", "2023-01-01", "2023-01-03"),
    ("Observed New Years", "2023-01-02", "2023-01-04"),
    ("Good Friday", "2023-04-07", "2023-04-10"),
    ("Memorial Day", "2023-05-29", "2023-05-31"),
    ("Independence Day", "2023-07-04", "2023-07-06"),
    ("Labor Day", "2023-09-04", "2023-09-06"),
    ("Thanksgiving", "2023-11-23", "2023-11-24"),
    ("Christmas Eve", "2023-12-24", "2023-12-26"),
    ("Christmas", "2023-12-25", "2023-12-27"),
    ("New Years", "2024-01-01", "2024-01-03"),
    ("Observed New Years", "2024-01-02", "2024-01-03"),
    ("Good Friday", "2024-03-29", "2024-04-01"),
    ("Memorial Day", "2024-05-27", "2024-05-28"),
    ("Independence Day", "2024-07-04", "2024-07-05"),
    ("Labor Day", "2024-09-02", "2024-09-03"),
    ("Thanksgiving", "2024-11-28", "2024-11-29"),
    ("Christmas Eve", "2024-12-24", "2024-12-26"),
    ("Christmas", "2024-12-25", "2024-12-27"),
    ("New Years", "2025-01-01", "2025-01-03"),
    ("Observed New Years", "2025-01-02", "2025-01-03"),
    ("Good Friday", "2025-04-18", "2025-04-21"),
    ("Memorial Day", "2025-05-26", "2025-05-28"),
    ("Independence Day", "2025-07-04", "2025-07-07"),
    ("Labor Day", "2025-09-01", "2025-09-03"),
    ("Thanksgiving", "2025-11-27", "2025-11-28"),
    ("Christmas Eve", "2025-12-24", "2025-12-29"),
    ("Christmas", "2025-12-25", "2025-12-30"),
)


def holidays(spark) -> DataFrame:
    """The holiday table as a small typed DataFrame."""
    return (spark.createDataFrame(list(HOLIDAYS), "name string, date string, resume string")
            .select(F.col("name").alias("holiday"), F.col("date").cast("date").alias("dates"),
                    F.col("resume").cast("date").alias("resume_date")))


def business_calendar(span: DataFrame, holiday_table: DataFrame) -> DataFrame:
    """One row per day between ``span.start`` and ``span.end`` (a one-row DataFrame).

    Weekends are restricted; holidays add their name and resume date and are
    restricted too.  The day list is generated with ``sequence``; the holiday
    table has one row per listed holiday and is broadcast.
    """
    days = span.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("dates"))
    cal = days.join(F.broadcast(holiday_table), "dates", "left")
    weekend = F.dayofweek("dates").isin(1, 7)
    return cal.select("dates", F.date_format("dates", "EEEE").alias("day"),
                      (weekend | F.col("holiday").isNotNull()).alias("restricted"),
                      "holiday", "resume_date",
                      F.date_format("resume_date", "EEEE").alias("resume_day"))


def planned_ship_date(orders: DataFrame, calendar: DataFrame, cutoff_hour: int = 14) -> DataFrame:
    """Planned ship date of each order after weekends, the New York cutoff and holidays.

    First matching rule: Saturday +3, Sunday +2, Friday past the cutoff +3,
    same UTC day past the cutoff +1, else the order date; a holiday then
    takes its resume date.  NULL when the date is outside the calendar.
    """
    d = F.col("order_date")
    t = F.col("confirmation_time")
    ny_hour = F.hour(utc_civil_to_zone(t, NEW_YORK))
    late = t.isNotNull() & (ny_hour >= cutoff_hour)
    dow = F.dayofweek(d)
    moved = (F.when(dow == 7, F.date_add(d, 3)).when(dow == 1, F.date_add(d, 2))
             .when((dow == 6) & late, F.date_add(d, 3))
             .when((d == F.to_date(t)) & late, F.date_add(d, 1))
             .otherwise(d))
    cal = F.broadcast(calendar.select(F.col("dates").alias("_moved"), "resume_date",
                                      F.lit(True).alias("_in_cal")))
    return (orders.select("order_id", "order_date", "confirmation_time", moved.alias("_moved"))
            .join(cal, "_moved", "left")
            .select("order_id", "order_date", "confirmation_time",
                    F.when(F.col("_in_cal"), F.coalesce(F.col("resume_date"), F.col("_moved")))
                    .alias("planned")))


def days_to_ship(orders: DataFrame, shipments: DataFrame, as_of="2024-06-30", days: int = 30) -> DataFrame:
    """Days from the cutoff-adjusted order date to each ship date, or to as-of when unshipped.

    ``order_time`` is the order date, plus one when the stored confirmation
    hour minus 5 is 15 or more (no wrap-around).  Shipped rows subtract two
    days when ``order_time`` falls Friday to Sunday.
    """
    a = lit_date(as_of)
    kept = orders.filter(is_valid() & (F.col("order_date") >= F.date_sub(a, days))
                         & F.exists("lines", lambda l: l["line_type"] == "sale"))
    order_time = F.when(F.coalesce(F.hour("confirmation_time") - 5 >= 15, F.lit(False)),
                        F.date_add("order_date", 1)).otherwise(F.col("order_date"))
    o = kept.select("order_id", "company_id", F.lower("company_name").alias("_company"),
                    order_time.alias("order_time"))
    shipped = (shipments.filter(F.col("shipped_date").isNotNull())
               .select(F.lower("company_name").alias("_company"), "shipped_date", F.explode("moves").alias("m"))
               .filter((F.col("m.move_type") == "outgoing") & (F.col("m.to_location_type") == "customer")
                       & F.col("m.order_id").isNotNull())
               .select(F.col("m.order_id").alias("order_id"), "_company", "shipped_date").distinct())
    dow = F.dayofweek("order_time")
    wkd = (F.when(dow == 7, F.date_sub("order_time", 1)).when(dow == 1, F.date_sub("order_time", 2))
           .otherwise(F.col("order_time")))
    diff = F.datediff("shipped_date", "order_time") - F.when(dow.isin(6, 7, 1), 2).otherwise(0)
    return (o.join(shipped, ["order_id", "_company"], "left")
            .select("order_id", "company_id", "order_time", wkd.alias("wkd_order_time"), "shipped_date",
                    F.when(F.col("shipped_date").isNotNull(), diff)
                    .otherwise(F.datediff(a, "order_time")).cast("int").alias("days"),
                    F.when(F.col("shipped_date").isNotNull(), "shipped").otherwise("notShipped").alias("status")))


def _hq_ship_line(l):
    return ((l["line_type"] == "sale") & (l["warehouse_name"] == "HQ Warehouse")
            & (l["fulfil_strategy"] == "ship"))


def orders_vs_shipments(orders: DataFrame, shipments: DataFrame, since="2024-01-01") -> DataFrame:
    """Per company, channel and local day: HQ ship orders against orders shipped from operated warehouses."""
    kept = orders.filter(is_valid() & is_external() & (F.col("order_date") >= lit_date(since))
                         & F.exists("lines", lambda l: _hq_ship_line(l) & (l["quantity"] > 0)
                                    & ~starts_with_ship(l["product_code"], trim=False)))
    day = F.coalesce(F.to_date(shift_hours(F.col("confirmation_time"), -5)), F.col("order_date"))
    o = kept.select("order_id", company_label(F.col("company_id")).alias("company_label"),
                    "channel_name", day.alias("day"))
    sent = (shipments.filter((F.col("state") == "done") & (F.col("warehouse_type") == "operated"))
            .select("number", F.explode("moves").alias("m"))
            .select(F.col("m.order_id").alias("order_id"), "number")
            .filter(F.col("order_id").isNotNull()).distinct())
    return (o.join(sent, "order_id", "left")
            .groupBy("company_label", "channel_name", "day")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.countDistinct(F.when(F.col("number").isNotNull(), F.col("order_id"))).alias("shipped_orders"),
                 F.countDistinct("number").alias("shipments")))


def ordered_not_shipped(shipments: DataFrame) -> DataFrame:
    """Order moves of open in-house shipments with per-shipment SKU list, order list and total.

    Everything per shipment is computed inside the shipment row from its
    moves array (sort, join, sum), so the report needs no shuffle.
    """
    open_ = shipments.filter((F.col("warehouse_type") != "3pl")
                             & ~F.col("state").isin("done", "draft", "cancel"))
    ms = F.filter("moves", lambda m: m["order_id"].isNotNull())
    keyed = F.transform(ms, lambda m: F.struct(m["product_code"].alias("k1"), m["order_id"].alias("k2"),
                                                m["quantity"].alias("k3"), m["unit_price"].alias("k4"),
                                                m.alias("m")))
    rows = open_.select(
        "number", "state", "warehouse_code",
        F.array_join(F.array_sort(F.transform(ms, lambda m: m["product_code"])), ", ").alias("skus"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["order_number"]))), ", ")
        .alias("orders"),
        F.aggregate(F.transform(ms, lambda m: m["quantity"] * m["unit_price"]), F.lit(None).cast("double"),
                    lambda acc, v: F.when(v.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + v))
        .alias("total"),
        F.posexplode(F.array_sort(keyed)).alias("pos", "e"))
    return rows.select("number", "state", "warehouse_code",
                       F.col("e.m.order_id").alias("order_id"), F.col("e.m.order_number").alias("order_number"),
                       F.col("e.m.product_code").alias("product_code"), F.col("e.m.quantity").alias("quantity"),
                       F.col("e.m.unit_price").alias("unit_price"),
                       (F.col("e.m.quantity") * F.col("e.m.unit_price")).alias("value"),
                       "skus", "orders", "total", (F.col("pos") + 1).cast("int").alias("row_no"))


def orders_done_by_date(orders: DataFrame) -> DataFrame:
    """Distinct done orders with an HQ ship sale line per UTC day of the last write.

    The last write moves with every later edit, so a day's count can fall
    when the table is read again; the report describes the table as read.
    """
    kept = orders.filter((F.col("state") == "done") & F.exists("lines", _hq_ship_line))
    return (kept.groupBy(utc_date(F.col("write_date")).alias("day"))
            .agg(F.countDistinct("order_id").alias("orders")))


def orders_done_detail(orders: DataFrame, detail_date="2023-03-25") -> DataFrame:
    """The shipped HQ lines of orders that are done and were last written on one UTC day."""
    day = utc_date(F.col("write_date"))
    kept = orders.filter((F.col("state") == "done") & (day == lit_date(detail_date)))
    return (kept.select(day.alias("day"), "order_id", "order_number", F.explode("lines").alias("l"))
            .filter((F.col("l.line_type") == "sale") & (F.col("l.fulfil_strategy") == "ship")
                    & F.col("l.warehouse_name").contains("HQ") & (F.col("l.product_name") != "Shipping"))
            .select("day", "order_id", "order_number", "l.product_code", "l.product_name", "l.line_type"))


def order_state_history(exports: DataFrame) -> DataFrame:
    """When each order entered and left each state, rebuilt from its repeated exports.

    Exports with the same write time count as one, the one with the highest
    id.  Consecutive exports in one state form a period; the last period is
    open.  Windows run over the exports of one order.
    """
    seen = (exports.groupBy("order_id", "write_date").agg(F.max_by("state", "id").alias("state")))
    by_time = Window.partitionBy("order_id").orderBy("write_date")
    starts = F.coalesce(~F.lag("state").over(by_time).eqNullSafe(F.col("state")) | F.lag("write_date").over(by_time).isNull(),
                        F.lit(True))
    periods = (seen.withColumn("_starts", starts.cast("int")).withColumn("_period", F.sum("_starts").over(by_time))
               .groupBy("order_id", "_period").agg(F.first("state").alias("state"), F.min("write_date").alias("valid_from"),
                                                   F.count(F.lit(1)).alias("exports")))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("_period"))
    return (periods.withColumn("valid_to", following)
            .select("order_id", "state", "valid_from", "valid_to", "exports", F.col("valid_to").isNull().alias("is_current")))


def pick_pack_ship_productivity(shipments: DataFrame, since="2024-01-01") -> DataFrame:
    """Shipments picked, packed and shipped per worker, day and operated warehouse."""
    worker = F.coalesce("picker", "packer", "shipper")
    s = (shipments.filter((F.col("warehouse_type") == "operated") & (F.col("shipped_date") >= lit_date(since)))
         .withColumn("worker", worker).filter(F.col("worker").isNotNull()))
    return (s.groupBy(F.col("shipped_date").alias("day"), "warehouse_code", "worker")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count(F.when(F.col("picker") == F.col("worker"), 1)).alias("picked"),
                 F.count(F.when(F.col("packer") == F.col("worker"), 1)).alias("packed"),
                 F.count(F.when(F.col("shipper") == F.col("worker"), 1)).alias("shipped"),
                 F.sum("line_items_count").alias("line_items")))


def even_share(amount, parts, position):
    """Part ``position`` (from 1) of an amount of money split evenly into ``parts``; the parts add up to the cent."""
    cents = F.round(amount * 100).cast("long")
    whole = F.floor(cents / parts)
    return (whole + F.when(position <= cents - whole * parts, 1).otherwise(0)) / 100


# What stands in for a product where a parcel's order has none to name.
CHARGES_ONLY = "(no product, charges only)"
NO_LINES = "(order without lines)"


def shipped_orders(shipments: DataFrame) -> DataFrame:
    """One row per order of each parcel that left a warehouse of our own, with the product codes moved for it."""
    return (shipments.filter((F.col("state") == "done") & (F.col("warehouse_type") != "3pl"))
            .select(F.col("number").alias("shipment_number"), "shipped_date", "carrier", "carrier_service", "tracking_number",
                    "packages_count", "shipment_region_name", F.coalesce("shipment_cost", F.lit(0.0)).alias("carrier_cost"),
                    F.explode("moves").alias("m"))
            .filter(F.col("m.order_number").isNotNull())
            .groupBy("shipment_number", F.col("m.order_number").alias("order_number"))
            .agg(*[F.first(c).alias(c) for c in ("shipped_date", "carrier", "carrier_service", "tracking_number", "packages_count",
                                                 "shipment_region_name", "carrier_cost")],
                 F.collect_set("m.product_code").alias("moved")))


def primary_product(lines, moved):
    """The line with the greatest amount among an order's products, those in the parcel before all others.

    ``lines`` is an array of (amount, code, name); NULL if it is empty.  Kits
    are shipped as their components, so the parcel may hold none of them.
    """
    ranked = F.transform(lines, lambda l: F.struct(F.array_contains(moved, l["code"]).alias("shipped"),
                                                   F.coalesce(l["amount"], F.lit(0.0)).alias("amount"), l["code"].alias("code"),
                                                   l["name"].alias("name")))
    return F.array_max(ranked)


def shipping_cost_analysis(shipments: DataFrame, orders: DataFrame, since="2022-11-01") -> DataFrame:
    """What shipping earned and cost, for every order in every parcel from our own warehouses.

    An order's shipping charge, less refunds of it, is spread evenly over its
    parcels, and a parcel's carrier cost over its orders; both add up to the
    cent.  ``shipping_margin`` is the difference.  A code that starts with
    "ship", in any spelling, is a charge and no product.  An order and a parcel
    both hold a bounded number of lines, so each stays one row.
    """
    kept = orders.filter(is_valid() & (F.col("order_date") >= lit_date(since)) & F.col("order_number").isNotNull())
    is_charge = lambda l: F.coalesce(starts_with_ship(l["product_code"]), F.lit(False))
    total = lambda lines: F.aggregate(lines, F.lit(0.0), lambda s, l: s + F.coalesce(l["amount"], F.lit(0.0)))
    sold = F.filter("lines", lambda l: l["line_type"] == "sale")
    charges = F.filter(sold, is_charge)
    refunds = F.filter("lines", lambda l: (l["line_type"] == "refund") & is_charge(l))
    products = F.transform(F.filter(sold, lambda l: l["product_code"].isNotNull() & ~is_charge(l)),
                           lambda l: F.struct(l["amount"].alias("amount"), l["product_code"].alias("code"),
                                              F.coalesce(l["product_variant_name"], l["product_code"]).alias("name")))
    order = kept.select("order_number", "order_id", "company_id", "channel_name", total(sold).alias("order_total"),
                        (total(charges) - F.abs(total(refunds))).alias("order_shipping_charge"), products.alias("products"),
                        (F.size("lines") > 0).alias("has_lines"))
    rows = shipped_orders(shipments).join(order, "order_number")
    parcels = Window.partitionBy("order_id")
    in_parcel = Window.partitionBy("shipment_number")
    best = primary_product(F.col("products"), F.col("moved"))
    return (rows.withColumn("parcels", F.count(F.lit(1)).over(parcels))
            .withColumn("parcel", F.row_number().over(parcels.orderBy("shipment_number")))
            .withColumn("orders_in_parcel", F.count(F.lit(1)).over(in_parcel))
            .withColumn("place", F.row_number().over(in_parcel.orderBy("order_id")))
            .withColumn("charged", even_share(F.col("order_shipping_charge"), F.col("parcels"), F.col("parcel")))
            .withColumn("cost", even_share(F.col("carrier_cost"), F.col("orders_in_parcel"), F.col("place")))
            .withColumn("best", best)
            .select(company_label(F.col("company_id")).alias("company_name"), "channel_name", "order_number", "order_id", "order_total",
                    "shipment_number", "shipped_date", "shipment_region_name", "carrier", "carrier_service", "tracking_number",
                    "packages_count", "parcels", "orders_in_parcel", "order_shipping_charge", "carrier_cost",
                    F.col("charged").alias("shipping_charged"), F.col("cost").alias("shipping_cost"),
                    F.round(F.col("charged") - F.col("cost"), 2).alias("shipping_margin"),
                    F.col("best.code").alias("primary_product"),
                    F.coalesce(F.col("best.name"), F.when(F.col("has_lines"), CHARGES_ONLY).otherwise(NO_LINES)).alias("primary_product_name"),
                    F.col("best.amount").alias("primary_product_amount")))


def order_primary_product(analysis: DataFrame) -> DataFrame:
    """What to call each parcel of an order: its most valuable product (from ``shipping_cost_analysis``)."""
    return analysis.select("order_number", "shipment_number", "primary_product", "primary_product_name", "primary_product_amount")
