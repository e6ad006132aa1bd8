"""Purchasing reports against reference SQL and worked examples."""

import datetime as dt

import pytest

from kitledger.operators import purchasing as ops
from kitledger.plans import purchasing as plans
from kitledger.sources.store import TableStore

CASES = [(plans.purchase_three_way_match, plans.PURCHASE_THREE_WAY_MATCH_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, matches_sql, query, sql):
    matches_sql(query(spark, sf), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, matches_sql, query, sql):
    matches_sql(query(spark, odd), duck_odd, sql, nonempty=False)


def test_every_status_of_a_purchase_line(spark):
    line = lambda line_id, state="done", price=2.0: ("P", line_id, 1, "S", "A", 10.0, price, "Pound", state)
    lines = spark.createDataFrame(
        [*map(line, range(1, 9)), line(9, "draft"), line(10, "cancel"), line(8), line(11, price=None), line(None)],
        "number string, line_id long, company_id long, supplier_name string, product_code string, quantity double, unit_price double, "
        "uom_name string, state string")
    move = lambda line_id, quantity, unit="Pound", state="done": (line_id, quantity, unit, state)
    receipts = spark.createDataFrame(
        [([move(3, 10.0), move(4, 160.0, "Ounce"), move(5, 10.0), move(6, 4.0), move(6, 96.0, "Ounce"), move(6, None), move(7, 10.0, None)],),
         ([move(2, 10.0, state="cancel"), move(8, 10.0), move(11, 10.0), move(None, 5.0)],)],
        "moves array<struct<order_line_id:long, quantity:double, uom_name:string, state:string>>")
    bill = lambda line_id, quantity, amount, kind="sale": (line_id, quantity, amount, kind)
    invoices = spark.createDataFrame(
        [("in", "paid", [bill(2, 10.0, 20.0), bill(4, 9.0, 18.0), bill(5, 10.0, 21.2), bill(6, 10.0, 20.9), bill(7, 10.1, 20.2)]),
         ("in", "posted", [bill(8, 5.0, 10.0), bill(8, 5.0, 10.0), bill(8, 5.0, 10.0, "comment"), bill(11, 10.0, 99.0), bill(None, 1.0, 1.0)]),
         ("in", "draft", [bill(3, 10.0, 20.0)]), ("out", "paid", [bill(3, 10.0, 20.0)])],
        "invoice_type string, state string, lines array<struct<purchase_line_id:long, quantity:double, amount:double, type:string>>")
    rows = ops.three_way_match(lines, receipts, invoices).collect()
    assert sorted((r.line_id or 0, r.status) for r in rows) == [
        (0, "open"), (1, "open"), (2, "not received"), (3, "not invoiced"), (4, "quantity"), (5, "price"), (6, "matched"), (7, "matched"),
        (8, "matched"), (8, "matched"), (11, "matched")]
    six = next(r for r in rows if r.line_id == 6)
    assert (six.received_qty, six.invoiced_qty, six.invoiced_amount, six.invoice_price) == (10.0, 10.0, 20.9, pytest.approx(2.09))


def test_proposal_worked_example(spark):
    line = lambda line_id, quantity, state="confirmed", unit="Pound", code="A": (line_id, code, quantity, unit, state)
    lines = spark.createDataFrame([line(1, 10.0), line(2, 5.0, "processing"), line(3, 99.0, "done"), line(4, 16.0, unit="Ounce"), line(5, 1.0, code="X")],
                                  "line_id long, product_code string, quantity double, uom_name string, state string")
    receipts = spark.createDataFrame([([(1, 64.0, "Ounce", "done"), (2, 7.0, "Pound", "done")],)],
                                     "moves array<struct<order_line_id:long, quantity:double, uom_name:string, state:string>>")
    products = spark.createDataFrame([("A", "Pound")], "code string, default_uom_name string")
    ordered = ops.on_order(lines, receipts, products)
    assert sorted(map(tuple, ordered.collect())) == [("A", 7.0), ("X", 1.0)]
    safety = spark.createDataFrame(
        [("A", "purchased", "S", 3.0, 20.0, 0.5, 10.2), ("B", "made", "of an input", 3.0, 4.0, 0.1, 7.0), ("C", "purchased", None, 4.0, 4.0, 1.0, 7.0),
         ("D", "purchased", None, 0.0, 1.0, 0.0, 1.0)],
        "product_code string, sourcing string, supplier string, qty_available double, reorder_point_mod double, nda double, lead_mean double")

    got = sorted(map(tuple, ops.replenishment_proposal(safety, ordered).collect()))
    assert got == [("A", "buy", "S", 3.0, 7.0, 20.0, 25.0, dt.date(2024, 7, 11)), ("B", "make", None, 3.0, 0.0, 4.0, 4.0, dt.date(2024, 7, 7)),
                   ("D", "buy", None, 0.0, 0.0, 1.0, 1.0, dt.date(2024, 7, 1))]


def test_proposal_is_stored_once_a_day(spark, sf, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = sorted(map(repr, plans.replenishment_proposal(spark, sf, store).collect()))
    plans.replenishment_proposal(spark, sf, store, "2024-07-01")
    assert first == sorted(map(repr, plans.replenishment_proposal(spark, sf, store).collect())) != []
    assert spark.read.parquet(f"{store.root}/replenishment_proposal").count() == 2 * len(first)
