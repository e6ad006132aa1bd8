"""Sales and customer reports over the current order table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitledger.functions.company import company_label
from kitledger.functions.dates import lit_date, shift_hours
from kitledger.operators.orders import (SHIPPING_CODES, is_external, is_firm, is_valid,
                                        order_lines, running_number, starts_with_ship)

# Channels renamed in demand reports (old name -> reported name).
DEFAULT_CHANNEL_ALIASES = {"Web Store (legacy)": "Web Store"}


def rename_values(col, mapping: dict) -> "F.Column":
    expr = None
    for old, new in mapping.items():
        cond = col == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return col if expr is None else expr.otherwise(col)


def label_companies(orders: DataFrame) -> DataFrame:
    """One row per order with the company named from its id (stored names drift)."""
    return orders.select("order_id", "company_id", "company_name",
                         company_label(F.col("company_id")).alias("company_label"))


def demand_sales(orders: DataFrame, since="2022-11-01",
                 channel_aliases: dict | None = None) -> DataFrame:
    """Base demand report: sale lines of valid external orders since ``since``.

    Lines with type 'sale' or NULL and quantity > 0 or NULL are kept; an order
    without lines keeps one row of NULL line fields.  The confirmation time
    (UTC civil time) is reported at fixed UTC-5 as date and hour.
    """
    aliases = DEFAULT_CHANNEL_ALIASES if channel_aliases is None else channel_aliases
    header = ["company_id", "order_id", "order_number", "order_reference", "order_date",
              "confirmation_time", "channel_name", "shipment_address_zip",
              "shipment_region_code", "currency"]
    kept = orders.filter(is_valid() & is_external() & (F.col("order_date") >= lit_date(since)))
    lines = order_lines(kept, header, outer=True)
    lines = lines.filter(((F.col("line_type") == "sale") | F.col("line_type").isNull())
                         & ((F.col("quantity") > 0) | F.col("quantity").isNull()))
    local = shift_hours(F.col("confirmation_time"), -5)
    return lines.select(
        company_label(F.col("company_id")).alias("company_label"),
        "order_id", "order_number", "order_reference", "order_date",
        F.to_date(local).alias("conf_date"),
        F.hour(local).cast("int").alias("conf_hour"),
        rename_values(F.col("channel_name"), aliases).alias("channel_name"),
        "shipment_address_zip", "shipment_region_code", "currency",
        "product_code", "product_variant_name", "quantity",
        F.col("amount").alias("amount_in_currency"),
        F.col("untaxed_amount_cpny_ccy_cache").alias("amount"),
        "warehouse_name")


def default_months(end_year: int = 2024, end_month: int = 6, count: int = 12) -> list[str]:
    """``count`` calendar months ending at (end_year, end_month), as 'yyyymm'."""
    months = []
    y, m = end_year, end_month
    for _ in range(count):
        months.append(f"{y:04d}{m:02d}")
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return sorted(months)


def monthly_demand_pivot(demand: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Quantity per company, channel and SKU with one ``DFyyyymm`` column per month.

    ``demand`` is the output of ``demand_sales``.  Months use the calendar
    year of the local confirmation date.  The pivot values are fixed, so Spark
    needs no extra pass to find them.
    """
    months = months or default_months()
    frames = [f"DF{m}" for m in months]
    rows = (demand.filter(F.col("product_code").isNotNull() & F.col("conf_date").isNotNull())
            .withColumn("frame", F.concat(F.lit("DF"), F.date_format("conf_date", "yyyyMM")))
            .filter(F.col("frame").isin(*frames)))
    return (rows.groupBy("company_label", "channel_name", "product_code")
            .pivot("frame", frames).agg(F.sum("quantity")))


def _sunday_week_py(d: dt.date) -> int:
    return int(d.strftime("%U"))


def _dow_py(d: dt.date) -> int:
    """Day of week with Sunday = 1."""
    return d.isoweekday() % 7 + 1


def _minus_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
    m += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(y, m, day)
        except ValueError:
            continue
    raise ValueError(d)


def comparison_dates(as_of, n: int = 1) -> dict[str, dt.date]:
    """The three dates compared: as-of, the same weekday last year, the same weekday n months back."""
    a = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    p = _minus_months(a, 12)

    def k(d):
        return 7 * _sunday_week_py(d) + _dow_py(d)

    last_year = p + dt.timedelta(days=k(a) - k(p))
    back = _minus_months(a, n)
    back_sunday = back - dt.timedelta(days=_dow_py(back) - 1)
    months_back = back_sunday + dt.timedelta(days=_dow_py(a) - 1)
    return {"today": a, "last_year": last_year, "months_back": months_back}


def booked_revenue_comparison(invoices: DataFrame, as_of="2024-06-30", n: int = 1) -> DataFrame:
    """Invoiced revenue per company on as-of, the matching weekday last year and n months back."""
    dates = comparison_dates(as_of, n)
    picked = invoices.filter((F.col("invoice_type") == "out")
                             & F.col("state").isin("paid", "posted")
                             & F.col("invoice_date").isin(*dates.values()))
    lines = (picked.select("company_id", "invoice_date", F.explode("lines").alias("l"))
             .filter(F.col("l.quantity") > 0))
    # A date can serve several labels (e.g. n = 12); emit one row per label.
    labelled = lines.select("company_id", "invoice_date", F.col("l.amount").alias("amount"),
                            F.explode(F.array(*[F.when(F.col("invoice_date") == F.lit(d), F.lit(lab))
                                                for lab, d in dates.items()])).alias("period"))
    labelled = labelled.filter(F.col("period").isNotNull())
    return (labelled.groupBy("company_id", "period")
            .agg(F.first("invoice_date").alias("day"), F.sum("amount").alias("revenue"))
            .select("company_id", "period", "day", "revenue"))


def customer_lines(orders: DataFrame, header: list[str], since="2022-01-01", marketplace_customer: int = 1) -> DataFrame:
    """Product lines that known customers bought: valid external orders without the marketplace account."""
    kept = orders.filter(is_valid() & is_external() & (F.col("order_date") >= lit_date(since))
                         & (F.col("customer_id") != marketplace_customer))
    return (order_lines(kept, header)
            .filter((F.col("line_type") == "sale") & (F.col("quantity") > 0)
                    & ~starts_with_ship(F.col("product_code"))))


def customer_nth_order(orders: DataFrame, since="2022-01-01", marketplace_customer: int = 1) -> DataFrame:
    """Number each customer's orders by confirmation time and tag each line.

    Ranks are computed on one row per order (not per line) and joined back,
    split by confirmation day so one large customer is spread over many
    tasks; the customer's total comes from the same per-day counts.
    """
    header = ["customer_id", "order_id", "order_number", "confirmation_time"]
    lines = (customer_lines(orders, header, since, marketplace_customer)
             .select(*header, "product_code", "quantity", "amount"))
    # The order key ends with the order id, so ranks have no ties and equal
    # row numbers; they are computed per confirmation day to split customers
    # with very many orders (unconfirmed orders come last).
    last_day = F.lit(dt.date(9999, 12, 31))
    ranked_orders = running_number(
        lines.select(*header).distinct(), ["customer_id"],
        F.coalesce(F.to_date("confirmation_time"), last_day),
        [F.col("confirmation_time").asc_nulls_last(), F.col("order_number").asc_nulls_last(),
         F.col("order_id").asc()], "nth_order", total="order_count")
    ranked = ranked_orders.select("order_id", "nth_order", "order_count")
    return (lines.join(ranked, "order_id")
            .select(*header, "product_code", "quantity", "amount", "nth_order", "order_count",
                    F.when(F.col("order_count") > 1, F.lit("multipleOrders"))
                    .otherwise(F.lit("onlyOrder")).alias("repeat_flag")))


def nth_order_distribution(nth_orders: DataFrame) -> DataFrame:
    """Repeat-purchase funnel: orders at each ordinal."""
    return (nth_orders.select("nth_order", "customer_id", "order_id").distinct()
            .groupBy("nth_order").agg(F.count(F.lit(1)).alias("orders")))


def market_basket(orders: DataFrame, start="2022-01-01", end="2024-06-30",
                  min_together: int = 5) -> DataFrame:
    """SKU pairs bought together per company with line-pair counts and frequency.

    Lines are first counted per (order, SKU); the self-join on the order then
    multiplies those counts, so a pair's weight is the number of line pairs.
    An order holds a bounded number of distinct SKUs, so the pairs per order
    are bounded too.
    """
    kept = orders.filter(is_valid() & (F.col("order_date") >= lit_date(start))
                         & (F.col("order_date") <= lit_date(end)))
    lines = (order_lines(kept, ["order_id", "company_id"])
             .filter((F.col("line_type") == "sale") & F.col("product_code").isNotNull()
                     & ~F.col("product_code").isin(*SHIPPING_CODES)))
    per_order = lines.groupBy("order_id", "company_id", "product_code").agg(F.count(F.lit(1)).alias("n"))
    totals = lines.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines"))
    a = per_order.alias("a")
    b = per_order.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                    & (F.col("a.company_id") == F.col("b.company_id"))
                    & (F.col("a.product_code") < F.col("b.product_code")))
             .groupBy(F.col("a.company_id").alias("company_id"),
                      F.col("a.product_code").alias("sku_a"), F.col("b.product_code").alias("sku_b"))
             .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("together"))
             .filter(F.col("together") >= min_together))
    ta = totals.select(F.col("product_code").alias("sku_a"), F.col("lines").alias("lines_a"))
    tb = totals.select(F.col("product_code").alias("sku_b"), F.col("lines").alias("lines_b"))
    return (pairs.join(ta, "sku_a").join(tb, "sku_b")
            .select("company_id", "sku_a", "sku_b",
                    F.concat_ws(" + ", "sku_a", "sku_b").alias("label"),
                    F.col("together").cast("long").alias("together"), "lines_a", "lines_b",
                    F.round(F.col("together") / (F.col("lines_a") + F.col("lines_b")), 3).alias("freq")))


def failed_orders(orders: DataFrame, as_of="2024-06-30", days: int = 10,
                  url_template: str = "https://erp.example/sale/") -> DataFrame:
    """Recently failed orders with their age and a follow-up link."""
    a = lit_date(as_of)
    return (orders.filter((F.col("state") == "failed") & (F.col("order_date") >= F.date_sub(a, days)))
            .select(company_label(F.col("company_id")).alias("company_label"),
                    "order_id", "order_number", "order_reference", "order_date", "channel_name",
                    F.datediff(a, F.col("order_date")).alias("days_past"),
                    F.concat(F.lit(url_template), F.col("order_id").cast("string")).alias("link")))


def order_exceptions(orders: DataFrame, as_of="2024-06-30",
                     url_template: str = "https://shop.example/orders/") -> DataFrame:
    """Draft orders with lines, a date and a reference but no order number."""
    a = lit_date(as_of)
    amounts = F.filter(F.transform("lines", lambda l: l["amount"]), lambda x: x.isNotNull())
    total = F.aggregate(amounts, F.lit(None).cast("double"),
                        lambda acc, x: F.coalesce(acc, F.lit(0.0)) + x)
    ref = F.regexp_replace(F.col("order_reference"), "^#", "")
    return (orders.filter((F.col("state") == "draft") & F.col("order_number").isNull()
                          & (F.size("lines") > 0) & F.col("order_date").isNotNull()
                          & F.col("order_reference").isNotNull())
            .select(company_label(F.col("company_id")).alias("company_label"),
                    "order_id", "order_reference", "order_date", total.alias("total"),
                    F.datediff(a, F.col("order_date")).alias("age_days"),
                    F.lit("Exception").alias("status"),
                    F.concat(F.lit('<a href="'), F.lit(url_template), ref, F.lit('">'),
                             F.col("order_reference"), F.lit("</a>")).alias("link")))


def revenue_vs_daily_index(demand: DataFrame, index: DataFrame, company_label_name: str) -> DataFrame:
    """Daily revenue of one company beside a daily index's open, high, low and close.

    ``demand`` is ``demand_sales`` output; ``index`` has ``index_date`` and
    ``open/high/low/close``.  Revenue is totalled per day before the join;
    days without a quote drop out (inner join).
    """
    daily = (demand.filter(F.col("company_label") == company_label_name)
             .groupBy("company_label", "order_date").agg(F.sum("amount").alias("amount")))
    return (daily.join(index.withColumnRenamed("index_date", "order_date"), "order_date")
            .select(F.col("company_label").alias("company_name"), "order_date", "amount",
                    "open", "high", "low", "close"))


def revenue_vs_monthly_index(demand: DataFrame, index: DataFrame, company_label_name: str) -> DataFrame:
    """Monthly revenue stacked with a monthly index as (name, year, month, value, dt).

    ``index`` has ``location``, ``time`` ('YYYY-MM') and ``value``.
    """
    monthly = (demand.filter(F.col("company_label") == company_label_name)
               .groupBy(F.col("company_label").alias("name"), F.year("order_date").alias("year"),
                        F.month("order_date").alias("month"))
               .agg(F.sum("amount").alias("value")))
    idx = index.select(F.col("location").alias("name"),
                       F.split_part(F.col("time"), F.lit("-"), F.lit(1)).cast("int").alias("year"),
                       F.split_part(F.col("time"), F.lit("-"), F.lit(2)).cast("int").alias("month"),
                       F.col("value").cast("double").alias("value"))
    return (monthly.unionByName(idx)
            .withColumn("dt", F.make_date(F.col("year"), F.col("month"), F.lit(1))))


def _code_pairs(rows: DataFrame, header: list[str], codes: Column) -> DataFrame:
    """Every pair of different codes in a row's array, as sku_a < sku_b; made inside the row, so nothing is shuffled."""
    return (rows.select(*header, F.array_sort(F.array_distinct(F.array_compact(codes))).alias("codes"))
            .select(*header, "codes", F.posexplode("codes").alias("at", "sku_a"))
            .select(*header, "sku_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("sku_b")))


def order_bundles(orders: DataFrame, boms: DataFrame, stock: DataFrame, start="2023-07-01", end="2024-06-30",
                  min_orders: int = 5, min_lift: float = 1.5, warehouse: str = "HQ") -> DataFrame:
    """SKU pairs that would make a new kit, with how many kits the stock allows.

    ``lift`` says how many times as often a company's external orders hold both SKUs as
    if customers chose each by itself; pairs of bestsellers alone have about 1.
    Pairs that an active BOM already puts together are left out.
    ``stock`` is ``current_stock`` output; ``kits_possible`` is NULL if it doesn't know one of the SKUs.
    """
    sold = orders.filter(is_firm() & is_external() & (F.col("order_date") >= lit_date(start)) & (F.col("order_date") <= lit_date(end)))
    is_product = lambda l: (l["line_type"] == "sale") & (l["quantity"] > 0) & ~starts_with_ship(l["product_code"])
    codes = F.transform(F.filter("lines", is_product), lambda l: l["product_code"])
    together = (_code_pairs(sold, ["company_id"], codes).groupBy("company_id", "sku_a", "sku_b")
                .agg(F.count(F.lit(1)).alias("orders_together")).filter(F.col("orders_together") >= min_orders))
    single = (sold.select("company_id", F.explode(F.array_distinct(codes)).alias("sku"))
              .groupBy("company_id", "sku").agg(F.count(F.lit(1)).alias("orders")))
    every = sold.groupBy("company_id").agg(F.count(F.lit(1)).alias("all_orders"))
    kits = _code_pairs(boms.filter("active"), [], F.col("inputs.product_code")).distinct()
    held = stock.filter(F.col("warehouse_code") == warehouse).select("product", "qty_available")
    rows = together.join(kits, ["sku_a", "sku_b"], "left_anti").join(every, "company_id")
    for side in ("a", "b"):
        rows = (rows.join(single.toDF("company_id", f"sku_{side}", f"orders_{side}"), ["company_id", f"sku_{side}"])
                .join(held.toDF(f"sku_{side}", f"stock_{side}"), f"sku_{side}", "left"))
    lift = F.col("orders_together") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    possible = F.when(F.col("stock_a").isNotNull() & F.col("stock_b").isNotNull(), F.floor(F.least("stock_a", "stock_b")))
    return (rows.withColumn("lift", lift).filter(F.col("lift") >= min_lift)
            .select("company_id", "sku_a", "sku_b", "orders_together", "orders_a", "orders_b", "lift",
                    F.when(possible < 0, 0).otherwise(possible).cast("long").alias("kits_possible")))
