"""Fulfilment reports over a folder of tables, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.functions.company import company_label_sql
from kitledger.operators import fulfilment as ops
from kitledger.operators.orders import CURRENT_ORDERS_SQL, current_orders
from kitledger.sources.tables import Tables


def _calendar(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Calendar over whole years, from the first order year to the year after the last."""
    span = orders.agg(F.make_date(F.year(F.min("order_date")), F.lit(1), F.lit(1)).alias("start"),
                      F.make_date(F.year(F.max("order_date")) + 1, F.lit(12), F.lit(31)).alias("end"))
    return ops.business_calendar(span, ops.holidays(spark))


def business_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Working-day calendar covering the order history, with weekends and holidays restricted."""
    return _calendar(spark, Tables(spark, base).sales_orders)


def planned_ship_date(spark: SparkSession, base: str) -> DataFrame:
    """Planned ship date of each current order."""
    t = Tables(spark, base)
    return ops.planned_ship_date(current_orders(t.sales_orders), _calendar(spark, t.sales_orders))


def days_to_ship(spark: SparkSession, base: str) -> DataFrame:
    """Days to ship for orders of the 30 days to 2024-06-30."""
    t = Tables(spark, base)
    recent = F.col("order_date") >= F.lit("2024-05-31").cast("date")
    return ops.days_to_ship(current_orders(t.sales_orders, recent), t.shipments)


def orders_vs_shipments(spark: SparkSession, base: str) -> DataFrame:
    """HQ ship orders since 2024 against orders shipped from operated warehouses."""
    t = Tables(spark, base)
    since = F.col("order_date") >= F.lit("2024-01-01").cast("date")
    return ops.orders_vs_shipments(current_orders(t.sales_orders, since), t.shipments)


def ordered_not_shipped(spark: SparkSession, base: str) -> DataFrame:
    """Order moves of open in-house shipments."""
    return ops.ordered_not_shipped(Tables(spark, base).shipments)


def orders_done_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Done HQ ship orders per day of last write (a withdrawn report; see the operator)."""
    return ops.orders_done_by_date(current_orders(Tables(spark, base).sales_orders))


def orders_done_detail(spark: SparkSession, base: str) -> DataFrame:
    """The order lines behind the count of done orders of 2023-03-25."""
    return ops.orders_done_detail(current_orders(Tables(spark, base).sales_orders))


def order_state_history(spark: SparkSession, base: str) -> DataFrame:
    """When each order entered and left each state."""
    return ops.order_state_history(Tables(spark, base).sales_orders)


def pick_pack_ship_productivity(spark: SparkSession, base: str) -> DataFrame:
    """Shipments picked, packed and shipped per worker and day since 2024."""
    return ops.pick_pack_ship_productivity(Tables(spark, base).shipments)


def shipping_cost_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Shipping charged and carrier cost per order and done in-house shipment."""
    t = Tables(spark, base)
    return ops.shipping_cost_analysis(t.shipments, current_orders(t.sales_orders))


def order_primary_product(spark: SparkSession, base: str) -> DataFrame:
    """Primary product of each shipment row of an order."""
    return ops.order_primary_product(shipping_cost_analysis(spark, base))


_HOLIDAY_VALUES = ",\n  ".join(f"('{n}', DATE '{d}', DATE '{r}')" for n, d, r in ops.HOLIDAYS)

CALENDAR_CTE = f"""
hol(holiday, dates, resume_date) AS (VALUES
  {_HOLIDAY_VALUES}
),
span AS (SELECT make_date(year(min(order_date)), 1, 1) AS s, make_date(year(max(order_date)) + 1, 12, 31) AS e
         FROM sales_orders),
cal AS (
  SELECT CAST(g.d AS DATE) AS dates, dayname(g.d) AS day,
    dayofweek(g.d) IN (0, 6) OR h.holiday IS NOT NULL AS restricted,
    h.holiday, h.resume_date, dayname(h.resume_date) AS resume_day
  FROM span, generate_series(span.s, span.e, INTERVAL 1 DAY) AS g(d)
  LEFT JOIN hol h ON h.dates = CAST(g.d AS DATE)
)"""

BUSINESS_CALENDAR_SQL = f"WITH {CALENDAR_CTE}\nSELECT * FROM cal"

PLANNED_SHIP_DATE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}, {CALENDAR_CTE},
o AS (
  SELECT order_id, order_date, confirmation_time,
    hour(timezone('America/New_York', timezone('UTC', confirmation_time))) AS nyh
  FROM current_orders
),
m AS (
  SELECT *, CASE
    WHEN dayofweek(order_date) = 6 THEN order_date + 3
    WHEN dayofweek(order_date) = 0 THEN order_date + 2
    WHEN dayofweek(order_date) = 5 AND nyh >= 14 THEN order_date + 3
    WHEN order_date = CAST(confirmation_time AS DATE) AND nyh >= 14 THEN order_date + 1
    ELSE order_date END AS moved
  FROM o
)
SELECT m.order_id, m.order_date, m.confirmation_time,
  CASE WHEN c.dates IS NOT NULL THEN coalesce(c.resume_date, m.moved) END AS planned
FROM m LEFT JOIN cal c ON c.dates = m.moved
"""

DAYS_TO_SHIP_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
o AS (
  SELECT order_id, company_id, lower(company_name) AS cn,
    CASE WHEN coalesce(hour(confirmation_time) - 5 >= 15, FALSE) THEN order_date + 1 ELSE order_date END AS order_time
  FROM current_orders
  WHERE state NOT IN ('draft','cancel','failed','ignored') AND order_date >= DATE '2024-06-30' - INTERVAL 30 DAY
    AND len(list_filter(lines, lambda l: l.line_type = 'sale')) > 0
),
s AS (
  SELECT DISTINCT m.order_id, lower(company_name) AS cn, shipped_date
  FROM (SELECT company_name, shipped_date, unnest(moves) AS m FROM shipments WHERE shipped_date IS NOT NULL)
  WHERE m.move_type = 'outgoing' AND m.to_location_type = 'customer' AND m.order_id IS NOT NULL
)
SELECT o.order_id, o.company_id, o.order_time,
  CASE WHEN dayofweek(o.order_time) = 6 THEN o.order_time - 1
       WHEN dayofweek(o.order_time) = 0 THEN o.order_time - 2 ELSE o.order_time END AS wkd_order_time,
  s.shipped_date,
  CAST(CASE WHEN s.shipped_date IS NOT NULL THEN
         (s.shipped_date - o.order_time) - CASE WHEN dayofweek(o.order_time) IN (5, 6, 0) THEN 2 ELSE 0 END
       ELSE DATE '2024-06-30' - o.order_time END AS INTEGER) AS days,
  CASE WHEN s.shipped_date IS NOT NULL THEN 'shipped' ELSE 'notShipped' END AS status
FROM o LEFT JOIN s ON s.order_id = o.order_id AND s.cn = o.cn
"""

ORDERS_VS_SHIPMENTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
o AS (
  SELECT order_id, {company_label_sql('company_id')} AS company_label, channel_name,
    coalesce(CAST(confirmation_time - INTERVAL 5 HOUR AS DATE), order_date) AS day
  FROM current_orders
  WHERE state NOT IN ('draft','cancel','failed','ignored') AND channel_name NOT LIKE '%Intercompany Transfer'
    AND order_date >= DATE '2024-01-01'
    AND len(list_filter(lines, lambda l: l.line_type = 'sale' AND l.quantity > 0 AND l.warehouse_name = 'HQ Warehouse'
        AND l.fulfil_strategy = 'ship' AND lower(l.product_code) NOT LIKE 'ship%')) > 0
),
s AS (
  SELECT DISTINCT m.order_id, number FROM (SELECT number, unnest(moves) AS m FROM shipments
    WHERE state = 'done' AND warehouse_type = 'operated') WHERE m.order_id IS NOT NULL
)
SELECT company_label, channel_name, day, count(DISTINCT o.order_id) AS orders,
  count(DISTINCT CASE WHEN s.number IS NOT NULL THEN o.order_id END) AS shipped_orders,
  count(DISTINCT s.number) AS shipments
FROM o LEFT JOIN s ON s.order_id = o.order_id
GROUP BY company_label, channel_name, day
"""

ORDERED_NOT_SHIPPED_SQL = """
WITH sh AS (
  SELECT number, state, warehouse_code, list_filter(moves, lambda m: m.order_id IS NOT NULL) AS ms
  FROM shipments WHERE warehouse_type <> '3pl' AND state NOT IN ('done', 'draft', 'cancel')
),
mv AS (
  SELECT number, state, warehouse_code, m.order_id, m.order_number, m.product_code, m.quantity, m.unit_price,
    m.quantity * m.unit_price AS value,
    row_number() OVER (PARTITION BY number ORDER BY m.product_code NULLS FIRST, m.order_id NULLS FIRST,
                       m.quantity NULLS FIRST, m.unit_price NULLS FIRST) AS row_no
  FROM (SELECT number, state, warehouse_code, unnest(ms) AS m FROM sh)
),
agg AS (
  SELECT number, coalesce(string_agg(product_code, ', ' ORDER BY product_code), '') AS skus,
    coalesce(string_agg(DISTINCT order_number, ', ' ORDER BY order_number), '') AS orders,
    sum(value) AS total
  FROM mv GROUP BY number
)
SELECT mv.number, state, warehouse_code, order_id, order_number, product_code, quantity, unit_price, value,
  skus, orders, total, CAST(row_no AS INTEGER) AS row_no
FROM mv JOIN agg USING (number)
"""

ORDERS_DONE_BY_DATE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT CAST(timezone('UTC', write_date) AS DATE) AS day, count(DISTINCT order_id) AS orders
FROM current_orders
WHERE state = 'done' AND len(list_filter(lines, lambda l: l.line_type = 'sale'
  AND l.warehouse_name = 'HQ Warehouse' AND l.fulfil_strategy = 'ship')) > 0
GROUP BY 1
"""

PICK_PACK_SHIP_PRODUCTIVITY_SQL = """
WITH s AS (
  SELECT *, coalesce(picker, packer, shipper) AS worker FROM shipments
  WHERE warehouse_type = 'operated' AND shipped_date >= DATE '2024-01-01'
)
SELECT shipped_date AS day, warehouse_code, worker, count(*) AS shipments,
  count(CASE WHEN picker = worker THEN 1 END) AS picked,
  count(CASE WHEN packer = worker THEN 1 END) AS packed,
  count(CASE WHEN shipper = worker THEN 1 END) AS shipped,
  sum(line_items_count) AS line_items
FROM s WHERE worker IS NOT NULL GROUP BY ALL
"""

ORDERS_DONE_DETAIL_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT day, order_id, order_number, l.product_code, l.product_name, l.line_type
FROM (SELECT CAST(write_date AT TIME ZONE 'UTC' AS DATE) AS day, order_id, order_number, unnest(lines) AS l
      FROM current_orders WHERE state = 'done')
WHERE day = DATE '2023-03-25' AND l.line_type = 'sale' AND l.fulfil_strategy = 'ship'
  AND l.warehouse_name LIKE '%HQ%' AND l.product_name <> 'Shipping'
"""

ORDER_STATE_HISTORY_SQL = """
WITH seen AS (
  SELECT order_id, write_date, state FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, write_date ORDER BY id DESC) = 1
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date)
          - row_number() OVER (PARTITION BY order_id, state ORDER BY write_date) AS run FROM seen
),
periods AS (
  SELECT order_id, state, min(write_date) AS valid_from, count(*) AS exports FROM marked GROUP BY order_id, state, run
)
SELECT order_id, state, valid_from, lead(valid_from) OVER w AS valid_to, exports, lead(valid_from) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
"""
