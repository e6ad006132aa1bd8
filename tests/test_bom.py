"""Bill-of-materials operators against reference SQL and worked examples."""

import pytest
from pyspark.sql import functions as F

from kitledger.functions.flags import flag_of, texts_to_flags
from kitledger.operators import bom as ops
from kitledger.plans import bom as plans

CASES = [
    (plans.bom_edges, plans.BOM_EDGES_SQL),
    (plans.normalize_uom, plans.NORMALIZE_UOM_SQL),
    (plans.explode_bom, plans.EXPLODE_BOM_SQL),
    (plans.kit_hierarchy, plans.KIT_HIERARCHY_SQL),
    (plans.component_demand, plans.COMPONENT_DEMAND_SQL),
    (plans.product_velocity, plans.PRODUCT_VELOCITY_SQL),
    (plans.popularity_class, plans.POPULARITY_CLASS_SQL),
    (plans.buildable_quantity, plans.BUILDABLE_QUANTITY_SQL),
    (plans.kit_availability, plans.KIT_AVAILABILITY_SQL),
    (plans.bom_where_used, plans.BOM_WHERE_USED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, matches_sql, query, sql):
    matches_sql(query(spark, sf), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, matches_sql, query, sql):
    matches_sql(query(spark, odd), duck_odd, sql, nonempty=False)


BOM_SCHEMA = ("id long, bom_name string, active boolean, is_built_on_the_fly boolean, "
              "inputs array<struct<product_code:string, quantity:double, input_uom_name:string, "
              "quantity_buildable_source:string>>, "
              "outputs array<struct<product_code:string, quantity:double, output_uom_name:string>>")
PRODUCT_SCHEMA = ("code string, active boolean, default_uom_name string, "
                  "boms array<struct<bom_id:long, sequence:long>>")


def _boms(spark, rows):
    return spark.createDataFrame(rows, BOM_SCHEMA)


def test_explode_quantity_is_per_edge(spark):
    boms = _boms(spark, [
        (1, "A", True, True, [("B", 2.0, "Unit", "quantity_buildable")], [("A", 1.0, "Unit")]),
        (2, "B", True, True, [("C", 3.0, "Unit", "quantity_available")], [("B", 1.0, "Unit")]),
    ])
    products = spark.createDataFrame([("A", True, "Unit", [(1, 10)])], PRODUCT_SCHEMA)
    out = ops.explode_bom(ops.bom_edges(boms), products)
    got = sorted((r.topSku, r.level, r.input, r.quantity) for r in out.collect())
    assert got == [("A", 0, "B", 2.0), ("A", 1, "C", 3.0), ("B", 0, "C", 3.0)]


def test_self_cycle_runs_to_cap(spark):
    boms = _boms(spark, [(1, "A", True, True, [("A", 1.0, "Unit", None)], [("A", 1.0, "Unit")])])
    products = spark.createDataFrame([], PRODUCT_SCHEMA)
    assert ops.explode_bom(ops.bom_edges(boms), products).count() == 11
    assert ops.kit_hierarchy(ops.kit_edges(boms)).count() == 8


def test_kit_hierarchy_keeps_each_path(spark):
    # Diamond: A -> B, A -> C, B -> D, C -> D, plus a repeated A -> B element.
    boms = _boms(spark, [
        (1, "A", True, False, [("B", 1.0, "Unit", None), ("C", 1.0, "Unit", None),
                               ("B", 1.0, "Unit", None)], [("A", 1.0, "Unit")]),
        (2, "B", True, False, [("D", 2.0, "Unit", None)], [("B", 1.0, "Unit")]),
        (3, "C", True, False, [("D", 3.0, "Unit", None)], [("C", 1.0, "Unit")]),
    ])
    rows = ops.kit_hierarchy(ops.kit_edges(boms)).filter(F.col("top_parent") == "A").collect()
    got = sorted((r.level, r.parent, r.child, r.sub_level) for r in rows)
    assert got == [(0, "A", "B", 0), (0, "A", "B", 0), (0, "A", "C", 0),
                   (1, "B", "D", 1), (1, "B", "D", 1), (1, "C", "D", 2)]


def test_velocity_and_buildable_worked_example(spark):
    boms = _boms(spark, [
        (1, "A", True, True, [("B", 2.0, "Unit", "quantity_buildable")], [("A", 1.0, "Unit")]),
        (2, "B", True, True, [("C", 3.0, "Unit", "quantity_available")], [("B", 1.0, "Unit")]),
    ])
    products = spark.createDataFrame(
        [("A", True, "Unit", [(1, 10)]), ("B", True, "Unit", [(2, 10)]), ("C", True, "Unit", [])],
        PRODUCT_SCHEMA)
    exploded = ops.explode_bom(ops.bom_edges(boms), products)
    sales = spark.createDataFrame([("A", 10.0)], "product_code string, quantity double")
    demand = ops.component_demand(sales, exploded, products, mode="flags", flags=(True, False),
                                  collapse=True, grain=())
    got = {r.product_code: r.quantity for r in demand.collect()}
    assert got == {"A": 10.0, "B": 20.0, "C": 30.0}
    grades = {c: g for c, g in [("A", 0.1), ("B", 0.2), ("C", 0.3)]}
    rate = spark.createDataFrame([(k, v) for k, v in grades.items()], "k string, r double")
    assert [r.g for r in rate.select(ops.popularity_grade(F.col("r")).alias("g")).orderBy("k").collect()] == ["C", "B", "B"]
    snaps = spark.createDataFrame(
        [("2024-06-30", "C", "HQ", 0.0, 10.0)],
        "date_recorded string, product string, warehouse_code string, qty_on_hand double, qty_available double",
    ).withColumn("date_recorded", F.col("date_recorded").cast("date"))
    out = ops.buildable_quantity(exploded, snaps, products).filter(F.col("topSku") == "A").collect()
    assert sorted(r.line_qty for r in out) == [3, 3]
    assert {r.min_top for r in out} == {3}


def test_kit_availability_worked_example(spark):
    unit = lambda code, quantity: (code, quantity, "Unit", None)
    boms = _boms(spark, [(1, "A", True, True, [unit("B", 2.0), unit(None, 1.0)], [("A", 1.0, "Unit")]),
                         (2, "none", True, True, [], [("E", 1.0, "Unit")]), (3, "old", False, True, [unit("B", 1.0)], [("O", 1.0, "Unit")]),
                         (4, "C", True, True, [unit("B", 2.0)], [("C", 1.0, "Unit")]), (5, "no product", True, True, [unit("B", 2.0)], [])])
    stock = spark.createDataFrame([("B", "HQ", 9.0, 5.0), ("C", "HQ", 3.0, 3.0), ("C", "W3P", 8.0, 8.0)],
                                  "product string, warehouse_code string, qty_on_hand double, qty_available double")
    assert sorted(map(tuple, ops.kit_availability(boms, stock).collect())) == [("A", 2, 0, 1, 0, 0.0), ("C", 1, 2, 1, 1, 3.0)]


def test_popularity_grades(spark):
    df = spark.createDataFrame([(0.5,), (0.2,), (0.1,), (0.01,), (0.0,), (None,)], "r double")
    got = [r.g for r in df.select(ops.popularity_grade(F.col("r")).alias("g")).collect()]
    assert got == ["A", "B", "C", "D", "E", "E"]


def test_flags_given_as_text(spark):
    rows = spark.createDataFrame([(1, ["TRUE", None, "false"]), (2, []), (3, None)], "id int, texts array<string>")
    assert [r[0] for r in rows.orderBy("id").select(texts_to_flags(F.col("texts"))).collect()] == [[True, None, False], [], None]
    with pytest.raises(Exception, match="not a flag"):
        spark.createDataFrame([(["yes"],)], "texts array<string>").select(texts_to_flags(F.col("texts"))).collect()
    assert [flag_of(x) for x in ("True", "FALSE", True)] == [True, False, True]
