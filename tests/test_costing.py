"""Costing operators against reference SQL and worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kitledger.operators import costing as ops
from kitledger.plans import costing as plans
from kitledger.sources.store import TableStore

CASES = [
    (plans.system_product_cost, plans.SYSTEM_PRODUCT_COST_SQL),
    (plans.average_purchase_cost, plans.AVERAGE_PURCHASE_COST_SQL),
    (plans.bom_cost_rollup, plans.BOM_COST_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, matches_sql, query, sql):
    matches_sql(query(spark, sf), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, matches_sql, query, sql):
    matches_sql(query(spark, odd), duck_odd, sql, nonempty=False)


def test_dense_system_cost_fills_zero(spark, sf):
    dense = ops.system_product_cost(plans.Tables(spark, sf).products, fill_zero=True)
    products = plans.Tables(spark, sf).products.count()
    assert dense.count() == products * 6
    assert dense.filter(F.col("cost").isNull()).count() == 0


def test_bom_cost_worked_example(spark):
    boms = spark.createDataFrame(
        [(1, True, [("X", 2.0, "Unit"), ("Y", 1.0, "Unit")], [("K",)])],
        "id long, active boolean, inputs array<struct<product_code:string, quantity:double, input_uom_name:string>>, "
        "outputs array<struct<product_code:string>>")
    products = spark.createDataFrame(
        [("X", "Unit", [(1, 3.0)]), ("Y", "Unit", [])],
        "code string, default_uom_name string, costs array<struct<company_id:long, cost:double>>")
    r = ops.bom_cost_rollup(boms, products).collect()[0]
    assert (r.cost, r.orphans, r.orphan_codes, r.integrity) == (6.0, 1, "Y", 0.5)


@pytest.fixture
def priced(spark):
    """Made-up products: A has a free BOM and a bought price, B only a standard cost, C none; A is inactive."""
    products = spark.createDataFrame(
        [("A", False, "Home > Bath", [(1, 1)], [], "Unit"), ("B", True, "Home > Bath", [], [], "Unit"),
         ("C", True, "Home > Bath", [], [], "Unit"), ("D", True, "Home > Bath", [], [(2, 7.0)], "Unit")],
        "code string, active boolean, category_name string, boms array<struct<bom_id:long, sequence:int>>, "
        "costs array<struct<company_id:long, cost:double>>, default_uom_name string")
    boms = spark.createDataFrame([(1, True, [("A",)], [("C", 2.0, "Unit")])],
                                 "id long, active boolean, outputs array<struct<product_code:string>>, "
                                 "inputs array<struct<product_code:string, quantity:double, input_uom_name:string>>")
    day = dt.date(2024, 5, 3)
    invoices = spark.createDataFrame(
        [(1, "in", day, [("sale", "A", 10.0, 4.0, 9)]),
         (1, "out", day, [("sale", "A", 3.0, 8.0, None), ("sale", "B", 2.0, 8.0, None), ("sale", "C", 5.0, 8.0, None),
                          ("sale", " shipping", 1.0, 8.0, None), ("sale", None, 1.0, 8.0, None)])],
        "company_id long, invoice_type string, invoice_date date, lines array<struct<type:string, product_code:string, "
        "quantity:double, unit_price:double, purchase_line_id:long>>")
    orders = spark.createDataFrame([([("purchase", 9, "Unit")],)], "lines array<struct<line_type:string, id:long, uom_name:string>>")
    mapping = spark.createDataFrame([("Home > Bath", 2)], "category_name string, company_id long")
    standard = spark.createDataFrame([(1, "b", 1, 3.0, day), (2, "B", 1, 2.5, dt.date(2024, 6, 1)), (3, "C", 1, 0.0, day)],
                                     "id long, product_code string, company_id long, standard_cost double, entered_date date")
    return invoices, ops.product_cost_waterfall(products, orders, invoices, boms, mapping, standard)


def test_waterfall_takes_the_first_positive_cost(priced):
    got = {(r.company_id, r.product_code): (r.unit_cost, r.cost_source) for r in priced[1].collect()}
    assert got == {(1, "A"): (4.0, "purchase"), (1, "B"): (2.5, "standard"), (2, "D"): (7.0, "system")}


def test_cogs_reports_what_has_no_cost(priced):
    (row,) = ops.monthly_cogs(*priced).collect()
    assert (row.company_id, row.period_name, row.debit, row.costed_qty, row.uncosted_qty) == (1, "2024-05", 17.0, 5.0, 6.0)


def test_income_statement_keeps_lines_with_null_accounts(spark, priced):
    line = "struct<account_code:string, account_name:string, account_type:string, debit:double, credit:double, description:string, contact_name:string>"
    cogs = ("500100", "Cost of Goods Sold", None, 9.0, 0.0, "booked", None)
    journal = spark.createDataFrame(
        [(1, "J1", "2024-05", None, [cogs, (None, "Cost of Goods Sold", None, 1.0, 0.0, "booked", None),
                                     (None, None, None, None, 2.0, "other", None)]),
         (1, "J2", None, dt.date(2024, 4, 2), [cogs])],
        f"company_id long, number string, period_name string, entry_date date, lines array<{line}>")
    got = ops.income_statement(journal, ops.monthly_cogs(*priced), least_costed=0.4).collect()
    assert sorted((r.period_name, r.description, r.net) for r in got) == [
        ("2024-04", "booked", -9.0), ("2024-05", "computed cost of goods sold", -17.0), ("2024-05", "other", 2.0)]


def test_costed_and_uncosted_units_are_all_units(spark, sf):
    cogs = plans.monthly_cogs(spark, sf).agg(F.sum(F.col("costed_qty") + F.col("uncosted_qty"))).first()[0]
    lines = (plans.Tables(spark, sf).account_invoices.filter("invoice_type = 'out'").select(F.explode("lines").alias("l"))
             .filter("l.type = 'sale' and not coalesce(lower(trim(l.product_code)) like 'ship%', false)"))
    assert abs(cogs - lines.agg(F.sum("l.quantity")).first()[0]) < 1e-6
    assert plans.income_statement(spark, sf).filter("description = 'computed cost of goods sold'").count() > 0


def test_booked_cost_stays_where_few_units_have_a_cost(spark):
    line = "struct<account_code:string, account_name:string, account_type:string, debit:double, credit:double, description:string, contact_name:string>"
    booked = ("500100", "Cost of Goods Sold", None, 9.0, 0.0, "booked", None)
    journal = spark.createDataFrame([(1, "J1", month, None, [booked]) for month in ("2024-04", "2024-05")],
                                    f"company_id long, number string, period_name string, entry_date date, lines array<{line}>")
    month = lambda name, costed, uncosted: (1, "Alder", name, "500100", "Cost of Goods Sold", 5.0, 0.0, -5.0, costed, uncosted)
    cogs = spark.createDataFrame(
        [month("2024-04", 4.0, 6.0), month("2024-05", 6.0, 4.0), month("2024-06", 4.0, 6.0)],
        "company_id long, company_name string, period_name string, account_code string, account_name string, debit double, credit double, "
        "net double, costed_qty double, uncosted_qty double")
    got = ops.income_statement(journal, cogs).orderBy("period_name").collect()
    assert [(r.period_name, r.net, r.uncosted_qty) for r in got] == [("2024-04", -9.0, None), ("2024-05", -5.0, 4.0), ("2024-06", -5.0, 6.0)]


def test_category_mapping_keeps_and_extends_the_given_one(spark, sf, tmp_path):
    store, tables = TableStore(spark, str(tmp_path / "store")), plans.Tables(spark, sf)
    first = sorted(map(repr, plans.assign_category_company(spark, sf, store).collect()))
    assert first == sorted(map(repr, plans.assign_category_company(spark, sf, store).collect()))
    given = list(map(repr, tables.category_to_company.select("category_name", "company_id", "company_name").collect()))
    assert set(given) <= set(first) and len(first) > len(given)
    missing = tables.products.select("category_name").distinct().join(store.read("category_company"), "category_name", "left_anti")
    assert [r.category_name for r in missing.collect()] == [None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_profitability_equals_sql(spark, sf, odd, duck, duck_odd, matches_sql, folder):
    base, con = (odd, duck_odd) if folder == "odd" else (sf, duck)
    con.register("product_cost_waterfall", plans.product_cost_waterfall(spark, base).toPandas())
    matches_sql(plans.order_profitability(spark, base), con, plans.ORDER_PROFITABILITY_SQL)


def test_order_profitability_worked_example(spark):
    day = dt.date(2024, 1, 1)
    line = "struct<line_type:string, product_code:string, quantity:double, untaxed_amount_cpny_ccy_cache:double>"
    orders = spark.createDataFrame(
        [(1, 2, day, "Web", "done", [("sale", "A", 2.0, 30.0), ("sale", "B", 1.0, None), ("sale", " Ship", 1.0, 5.0), ("refund", "A", 1.0, -10.0),
                                     ("sale", None, 3.0, 1.0), ("comment", "A", 9.0, 9.0), ("sale", "A", -1.0, 0.0)]),
         (2, 9, day, "Web", "processing", [("sale", "A", 1.0, 8.0)]), (3, 1, day, "Web", "done", []), (4, 1, day, None, "done", []),
         (5, 1, day, "Web", "draft", [])],
        f"order_id long, company_id long, order_date date, channel_name string, state string, lines array<{line}>")
    waterfall = spark.createDataFrame([(2, "A", 4, 20, 9.0), (2, "A", 5, 10, 3.0), (2, "A", 6, 10, 8.0), (1, "A", None, 10, 2.0)],
                                      "company_id long, product_code string, bom_id long, sequence long, unit_cost double")
    shipments = spark.createDataFrame([("done", 10.0, [(1,), (1,), (2,), (77,), (None,)]), ("done", 1.0, [(1,)]), ("done", None, [(1,)]),
                                       ("done", 5.0, [(None,)]), ("draft", 50.0, [(1,)])],
                                      "state string, shipment_cost double, moves array<struct<order_id:long>>")
    got = {r.order_id: tuple(r)[4:] for r in ops.order_profitability(orders, shipments, waterfall).collect()}
    third = 10.0 / 3
    assert got == {1: (26.0, 3.0, 4.0, third + 1, 26.0 - 3.0 - (third + 1)), 2: (8.0, 2.0, 0.0, third, 8.0 - 2.0 - third), 3: (0.0,) * 5}


def test_valuation_worked_example(spark):
    day = lambda text: dt.date.fromisoformat(text)
    snapshots = spark.createDataFrame(
        [(day("2024-06-29"), "A", "HQ", 5.0), (day("2024-06-29"), "A", "HQ", 6.0), (day("2024-06-29"), "A", "W3P", -2.0), (day("2024-06-28"), "A", "EST", 9.0),
         (day("2024-07-01"), "A", "HQ", 9.0), (day("2024-06-29"), "B", "HQ", 3.0), (day("2024-06-29"), "C", "HQ", 3.0), (day("2024-06-29"), "D", "HQ", 1.0)],
        "date_recorded date, product string, warehouse_code string, qty_on_hand double")
    owners = spark.createDataFrame([("A", 2), ("D", 3)], "product_code string, owner_company_id long")
    waterfall = spark.createDataFrame([(2, "A", 4, 20, 9.0), (2, "A", 5, 10, 3.0), (1, "A", 5, 10, 1.0), (1, "B", None, 10, 7.0), (1, "D", None, 10, 7.0)],
                                      "company_id long, product_code string, bom_id long, sequence long, unit_cost double")
    rollup = spark.createDataFrame([(7, 0.0), (8, 4.0), (9, 5.0)], "bom_id long, cost double")
    products = spark.createDataFrame([("B", [(7, 10), (9, 30), (8, 20)]), ("C", [])], "code string, boms array<struct<bom_id:long, sequence:long>>")
    demand = spark.createDataFrame([("A", day("2024-01-02")), ("A", day("2024-07-01")), ("B", day("2024-01-01"))], "product_code string, day date")
    got = sorted(map(tuple, ops.inventory_valuation(snapshots, owners, waterfall, rollup, products, demand).collect()))
    assert got == [("A", "HQ", 6.0, 3.0, 18.0, day("2024-01-02"), False), ("A", "W3P", -2.0, 3.0, -6.0, day("2024-01-02"), False),
                   ("B", "HQ", 3.0, 4.0, 12.0, day("2024-01-01"), True), ("C", "HQ", 3.0, None, None, None, True), ("D", "HQ", 1.0, None, None, None, True)]


def test_product_vitals_flags(spark, sf):
    rows = plans.product_vitals(spark, sf).collect()
    active = plans.Tables(spark, sf).products.filter("active").count()
    assert len(rows) == active
    for r in rows:
        for c in ("non_merchandise", "currently_salable", "previously_salable", "purchasable",
                  "is_input", "is_output"):
            assert getattr(r, c) in (0, 1)
        assert not (r.currently_salable and r.previously_salable)
