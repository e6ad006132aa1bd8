"""Material requirements and forecast accuracy against reference SQL and worked examples."""

import datetime as dt

import pytest

from kitledger.operators import requirements
from kitledger.plans import planning as plans

CASES = [
    (plans.material_requirements, plans.MATERIAL_REQUIREMENTS_SQL),
    (plans.forecast_accuracy, plans.FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, matches_sql, query, sql):
    matches_sql(query(spark, sf), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, matches_sql, query, sql):
    matches_sql(query(spark, odd), duck_odd, sql, nonempty=False)


BOMS = ("id long, active boolean, inputs array<struct<product_code:string, quantity:double, input_uom_name:string>>, "
        "outputs array<struct<product_code:string, quantity:double>>")
PRODUCTS = "code string, default_uom_name string, boms array<struct<bom_id:long, sequence:long>>"
STOCK = "date_recorded string, product string, warehouse_code string, qty_available double"


def recursive_needs(demand_of, boms, products, depth=10):
    """Plain recursion: every path down from every forecast product, one call per input."""
    units = {code: unit for code, unit, _ in products}
    sequence = {}
    for _, _, listed in products:
        for bom, place in listed:
            sequence[bom] = min(place, sequence.get(bom, place))
    factor = {("Kilogram", "Gram"): 1000.0, ("Pound", "Ounce"): 16.0}
    gross = {}

    def need(code, quantity, left):
        gross[code] = gross.get(code, 0.0) + quantity
        made_by = [b for b in sorted(boms) if b[1] and b[3] and b[3][0][0] == code and sequence.get(b[0], 10) == 10]
        if not made_by or left == 0:
            return
        _, _, inputs, outputs = made_by[0]
        for part, amount, unit in inputs:
            if part is not None and part != code:
                need(part, quantity * (amount or 0.0) * factor.get((unit, units.get(part)), 1.0) / (outputs[0][1] or 1.0), left - 1)

    for code, quantity in demand_of:
        need(code, quantity, depth)
    return {code: quantity for code, quantity in gross.items() if quantity > 0}


def test_requirements_equal_a_recursive_version(spark):
    boms = [
        (1, True, [("B", 2.0, "Unit"), ("FLOUR", 0.5, "Kilogram"), (None, 9.0, "Unit"), ("A", 5.0, "Unit")], [("A", 4.0)]),
        (2, True, [("C", 3.0, "Unit"), ("C", 1.0, None)], [("B", None), ("other", 1.0)]),
        (3, True, [("B", 0.25, "Unit"), ("D", None, "Unit")], [("C", 0.0)]),  # B and C need each other
        (4, True, [("X", 100.0, "Unit")], [("A", 1.0)]),   # not the lowest id
        (0, True, [("X", 100.0, "Unit")], [("B", 1.0)]),   # an alternate
        (-1, False, [("X", 100.0, "Unit")], [("A", 1.0)]),
        (5, True, [("X", 1.0, "Unit")], []),
    ]
    products = [("A", "Unit", [(1, 10), (4, 10)]), ("B", "Unit", [(0, 20)]), ("FLOUR", "Gram", []), ("C", "Unit", [])]
    velocity = [(" a", 10.0), ("A", 2.0), ("C", None), ("Z", 1.0), ("ZERO", 0.0)]
    stock = [("2024-06-30", "A", "HQ", 5.0), ("2024-06-30", "A", "HQ", 4.0), ("2024-06-30", "A", "W3P", 1.0), ("2024-06-29", "Z", "HQ", 9.0),
             ("2024-06-30", "FLOUR", "HQ", None)]
    rows = requirements.material_requirements(
        spark.createDataFrame(velocity, "product_code string, total double"), spark.createDataFrame(boms, BOMS),
        spark.createDataFrame(products, PRODUCTS), spark.createDataFrame(stock, STOCK)).collect()
    want = recursive_needs([("A", 12.0), ("C", 0.0), ("Z", 1.0)], boms, products)
    assert {r.product_code: pytest.approx(r.gross) for r in rows} == want and "X" not in want and len(rows) == len(want)
    by_code = {r.product_code: r for r in rows}
    assert tuple(by_code["A"])[1:] == (12.0, 0.0, 12.0, 6.0, 6.0) and by_code["FLOUR"].component_qty == pytest.approx(1500.0)
    assert by_code["Z"].shortage == 1.0


def test_requirements_of_nothing(spark):
    got = requirements.material_requirements(
        spark.createDataFrame([], "product_code string, total double"), spark.createDataFrame([], BOMS), spark.createDataFrame([], PRODUCTS),
        spark.createDataFrame([], STOCK))
    assert got.columns == ["product_code", "forecast_qty", "component_qty", "gross", "available", "shortage"] and got.isEmpty()
