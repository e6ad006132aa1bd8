"""Fulfilment reports against reference SQL and worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kitledger.operators import fulfilment as ops
from kitledger.plans import fulfilment as plans

CASES = [
    (plans.business_calendar, plans.BUSINESS_CALENDAR_SQL),
    (plans.planned_ship_date, plans.PLANNED_SHIP_DATE_SQL),
    (plans.days_to_ship, plans.DAYS_TO_SHIP_SQL),
    (plans.orders_vs_shipments, plans.ORDERS_VS_SHIPMENTS_SQL),
    (plans.ordered_not_shipped, plans.ORDERED_NOT_SHIPPED_SQL),
    (plans.orders_done_by_date, plans.ORDERS_DONE_BY_DATE_SQL),
    (plans.orders_done_detail, plans.ORDERS_DONE_DETAIL_SQL),
    (plans.order_state_history, plans.ORDER_STATE_HISTORY_SQL),
    (plans.pick_pack_ship_productivity, plans.PICK_PACK_SHIP_PRODUCTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, matches_sql, query, sql):
    matches_sql(query(spark, sf), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, matches_sql, query, sql):
    matches_sql(query(spark, odd), duck_odd, sql, nonempty=False)


def test_planned_ship_date_worked_examples(spark):
    span = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2023, 12, 31))], "start date, end date")
    cal = ops.business_calendar(span, ops.holidays(spark))
    # Confirmation times are UTC civil times; 18:00 UTC is 14:00 in New York in June.
    orders = spark.createDataFrame([
        (1, dt.date(2023, 6, 10), None),
        (2, dt.date(2023, 6, 9), dt.datetime(2023, 6, 9, 18, 0)),
        (3, dt.date(2023, 6, 7), dt.datetime(2023, 6, 7, 18, 0)),
        (4, dt.date(2023, 7, 1), None),
    ], "order_id long, order_date date, confirmation_time timestamp_ntz")
    got = {r.order_id: r.planned for r in ops.planned_ship_date(orders, cal).collect()}
    assert got == {1: dt.date(2023, 6, 13), 2: dt.date(2023, 6, 12), 3: dt.date(2023, 6, 8),
                   4: dt.date(2023, 7, 6)}


def test_days_to_ship_worked_example(spark):
    lines = [("sale",)]
    orders = spark.createDataFrame([
        (1, 1, "Alder Home Co", "done", dt.date(2023, 6, 9), dt.datetime(2023, 6, 9, 12, 0), lines),
    ], "order_id long, company_id long, company_name string, state string, order_date date, "
       "confirmation_time timestamp_ntz, lines array<struct<line_type:string>>")
    ships = spark.createDataFrame([
        ("ALDER HOME CO", dt.date(2023, 6, 12), [(1, "outgoing", "customer")]),
        ("Alder Home Co", dt.date(2023, 6, 9), [(1, "outgoing", "customer")]),
    ], "company_name string, shipped_date date, moves array<struct<order_id:long, move_type:string, "
       "to_location_type:string>>")
    got = sorted(r.days for r in ops.days_to_ship(orders, ships, as_of="2023-06-30").collect())
    assert got == [-2, 1]


def test_shipping_shares_add_up_to_the_cent(spark, sf):
    rows = plans.shipping_cost_analysis(spark, sf).collect()
    assert rows and len({(r.order_id, r.shipment_number) for r in rows}) == len(rows)
    charged, cost = {}, {}
    for r in rows:
        charged.setdefault((r.order_id, r.order_shipping_charge), []).append(r.shipping_charged)
        cost.setdefault((r.shipment_number, r.carrier_cost), []).append(r.shipping_cost)
    for (_, total), shares in [*charged.items(), *cost.items()]:
        assert abs(sum(shares) - round(total, 2)) < 1e-6
        assert max(shares) - min(shares) < 0.010001


def test_shipping_worked_example(spark):
    line = "struct<line_type:string, product_code:string, product_variant_name:string, amount:double>"
    orders = spark.createDataFrame(
        [(1, "S1", 1, "done", dt.date(2024, 1, 1), "Web", [("sale", "A", "Lamp", 50.0), ("sale", "B", None, 30.0), ("sale", " SHIPPING", None, 10.0),
                                                           ("refund", "Shipping", None, 2.0)]),
         (2, "S2", 1, "done", dt.date(2024, 1, 1), "Web", [("sale", "Shipping", None, 5.0)]),
         (3, "S3", 1, "done", dt.date(2024, 1, 1), None, [])],
        f"order_id long, order_number string, company_id long, state string, order_date date, channel_name string, lines array<{line}>")
    parcel = lambda number, cost, moves: (number, "done", "operated", dt.date(2024, 1, 2), cost, "Post", None, None, 1, "TX", moves)
    shipments = spark.createDataFrame(
        [parcel("P1", 10.0, [("S1", "B"), ("S1", "B"), ("S2", "X"), ("S3", None)]), parcel("P2", None, [("S1", "part of A")]),
         parcel("P3", 4.0, [(None, "A")])],
        "number string, state string, warehouse_type string, shipped_date date, shipment_cost double, carrier string, carrier_service string, "
        "tracking_number string, packages_count long, shipment_region_name string, moves array<struct<order_number:string, product_code:string>>")
    got = ops.shipping_cost_analysis(shipments, orders).orderBy("order_id", "shipment_number")
    assert [tuple(r) for r in got.select("order_number", "shipment_number", "shipping_charged", "shipping_cost", "shipping_margin",
                                         "primary_product_name").collect()] == [
        ("S1", "P1", 4.0, 3.34, 0.66, "B"), ("S1", "P2", 4.0, 0.0, 4.0, "Lamp"),
        ("S2", "P1", 5.0, 3.33, 1.67, ops.CHARGES_ONLY), ("S3", "P1", 0.0, 3.33, -3.33, ops.NO_LINES)]


def test_order_state_history_worked_example(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    exports = spark.createDataFrame(
        [(1, 7, "draft", at(1)), (2, 7, "done", at(3)), (3, 7, "draft", at(3)), (4, 7, "draft", at(5)), (5, 7, "done", at(9)),
         (5, 7, "done", at(9)), (6, 7, "draft", at(11)), (7, 8, None, at(2))], "id long, order_id long, state string, write_date timestamp")
    got = [tuple(r) for r in ops.order_state_history(exports).orderBy("order_id", "valid_from").collect()]
    assert got == [(7, "draft", at(1), at(9), 3, False), (7, "done", at(9), at(11), 1, False), (7, "draft", at(11), None, 1, True),
                   (8, None, at(2), None, 1, True)]
