"""BOM cycles and partial explosions against plain versions and full rebuilds."""

import random

from pyspark.sql import functions as F

from kitledger.operators import bom as bom_ops
from kitledger.operators import bom_graph as ops
from kitledger.plans import bom as plans
from kitledger.sources.store import TableStore

EDGE = ("bom_id long, bom_name string, botf boolean, output string, ouom string, oqty double, input string, quantity double, uom string, "
        "quantity_buildable_source string")


def _edges(spark, rows):
    return spark.createDataFrame([(bom, f"B{bom}", True, out, None, 1.0, used, 1.0, None, None) for bom, out, used in rows], EDGE)


def _cycles_by_search(rows):
    """For every product all products it is made from, by a search from each; groups are those that reach each other."""
    uses = {}
    for _, out, used in rows:
        if None not in (out, used):
            uses.setdefault(out, set()).add(used)

    def below(code):
        seen, todo = set(), [code]
        while todo:
            for part in uses.get(todo.pop(), ()):
                if part not in seen:
                    seen.add(part)
                    todo.append(part)
        return seen

    reach = {code: below(code) for code in uses}
    want = {}
    for code in uses:
        if code in reach[code]:
            group = {other for other in reach[code] if code in reach.get(other, ())}
            boms = sorted({bom for bom, out, used in rows if out == code and used in group})
            want[code] = (min(group), len(group), boms)
    return want


def test_cycles_equal_a_search_from_every_product(spark):
    rng = random.Random(3)
    chain = [(900 + i, f"Q{i}", f"Q{i + 1}") for i in range(6)]
    fixed = [(1, "é", "z"), (2, "z", "é"), (3, "S", "S"), (4, "S", "z"), (5, None, "S"), (6, "S", None), (7, "é", "z"), *chain]
    # Several random graphs side by side, with codes of their own: sparse ones and dense ones.
    rows = fixed + [(1000 * g + i, f"{g}-{rng.randrange(12)}", f"{g}-{rng.randrange(12)}") for g in range(1, 7) for i in range(6 + 3 * g)]
    got = {r.product_code: (r.cycle, r.products, r.bom_ids) for r in ops.bom_cycles(_edges(spark, rows)).collect()}
    assert got == _cycles_by_search(rows) and got["S"] == ("S", 1, [3]) and got["é"] == ("z", 2, [1, 7])


def test_long_cycle_takes_few_jobs(spark):
    """A cycle over 60 BOMs: each job leaves some data in the driver, so their number must stay far below the length."""
    rows = [(i, f"R{i}", f"R{(i + 1) % 60}") for i in range(60)]
    edges = _edges(spark, rows).checkpoint()
    spark.sparkContext.setJobGroup("long cycle", "long cycle")
    try:
        got = {r.product_code: (r.cycle, r.products, r.bom_ids) for r in ops.bom_cycles(edges).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("long cycle"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {f"R{i}": ("R0", 60, [i]) for i in range(60)}
    assert jobs < 250


def test_no_cycle_is_left_without_the_listed_boms(spark, sf):
    edges = bom_ops.bom_edges(plans.Tables(spark, sf).production_boms)
    back = edges.filter("bom_id % 7 = 0").withColumns({"bom_id": -F.col("bom_id"), "output": F.col("input"), "input": F.col("output")})
    found = ops.bom_cycles(edges.unionByName(back))
    listed = found.select(F.explode("bom_ids").alias("bom_id")).distinct()
    assert found.count() > 10
    assert ops.bom_cycles(edges.unionByName(back).join(listed, "bom_id", "left_anti").select(*edges.columns)).isEmpty()


def test_partial_refresh_equals_a_full_one_after_random_edits(spark, tmp_path):
    rng = random.Random(11)
    schema = ("id long, bom_name string, active boolean, is_built_on_the_fly boolean, "
              "inputs array<struct<product_code:string, quantity:double, input_uom_name:string, quantity_buildable_source:string>>, "
              "outputs array<struct<product_code:string, quantity:double, output_uom_name:string>>")
    products = spark.createDataFrame([("P1", [(1, 20)])], "code string, boms array<struct<bom_id:long, sequence:long>>")
    part = lambda: (f"P{rng.randrange(40)}", float(rng.randrange(3)), "Unit", None)
    boms = {i: (i, f"B{i}", rng.random() < 0.9, True, [part() for _ in range(rng.randrange(3))], [(f"P{i}", 1.0, "Unit")]) for i in range(40)}
    store, day = TableStore(spark, str(tmp_path / "store")), 0
    before = {}
    for edits in (0, 2, 0):
        for i in rng.sample(sorted(boms), edits):
            boms[i] = (i, f"B{i}", True, True, [part()], boms[i][5])
        if edits:
            del boms[rng.choice(sorted(boms))]
        day += 1
        table = spark.createDataFrame(list(boms.values()), schema)
        got = plans.refresh_changed_boms(store, table, products, f"2024-01-0{day}")
        full = bom_ops.explode_bom(bom_ops.bom_edges(table), products)
        columns = [c for c in full.columns if c != "ts"]
        assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, full.select(columns).collect()))
        stamps = {r.topBomID: str(r.ts) for r in got.select("topBomID", "ts").distinct().collect()}
        if edits:
            assert {"2024-01-01", "2024-01-02"} == set(stamps.values())
        else:
            assert stamps == before or not before
        before = stamps
