"""Material requirements: what the forecast needs of every product, down through all BOM levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.functions.uom import convert_uom
from kitledger.operators.bom import bom_sequences
from kitledger.operators.inventory import latest_snapshot
from kitledger.session import scratch_root


def clean_code(code) -> "F.Column":
    """A product code as uploads are matched: without outer blanks, in upper case."""
    return F.upper(F.trim(code))


def unit_needs(boms: DataFrame, products: DataFrame) -> DataFrame:
    """How much of each input one unit of a product takes: (``made``, ``product_code``, ``per_unit``).

    A product is made by its default BOM (sequence 10), the one with the
    lowest id if there are several.  Quantities are in the input's default
    unit.  An output without a quantity counts as one unit, an input without
    one as none.  A product that is an input of its own BOM is passed over.
    """
    alternates = (bom_sequences(products).filter(F.col("listed_sequence") != 10)
                  .select(F.col("topBomID").alias("id")))
    made = F.get("outputs", 0)
    chosen = (boms.filter(F.col("active") & made["product_code"].isNotNull()).join(alternates, "id", "left_anti")
              .groupBy(made["product_code"].alias("made"))
              .agg(F.min_by(F.struct(made["quantity"].alias("makes"), F.col("inputs")), "id").alias("bom")))
    units = products.select(F.col("code").alias("product_code"), "default_uom_name")
    makes = F.when(F.col("makes") != 0, F.col("makes")).otherwise(1.0)
    return (chosen.select("made", "bom.makes", F.explode("bom.inputs").alias("i"))
            .select("made", "makes", "i.product_code", F.coalesce("i.quantity", F.lit(0.0)).alias("quantity"), "i.input_uom_name")
            .filter(F.col("product_code").isNotNull() & (F.col("product_code") != F.col("made")))
            .join(units, "product_code", "left")
            .groupBy("made", "product_code")
            .agg(F.sum(convert_uom(F.col("quantity"), F.col("input_uom_name"), F.col("default_uom_name")) / makes).alias("per_unit")))


def component_needs(demand: DataFrame, needs: DataFrame, max_level: int = 10) -> DataFrame:
    """Quantity of every product that ``demand`` (product_code, quantity) takes at each level below it.

    Needs are added up per product before they pass to the next level, so a
    part that many kits share is one row, whatever the number of paths to it.
    Each level is checkpointed; the loop ends when nothing is left to make,
    and cycles end at ``max_level``.
    """
    spark = demand.sparkSession
    scratch_root(spark)
    current, levels = demand, []
    for level in range(1, max_level + 1):
        current = (current.select(F.col("product_code").alias("made"), F.col("quantity").alias("wanted")).join(needs, "made")
                   .groupBy("product_code").agg(F.sum(F.col("wanted") * F.col("per_unit")).alias("quantity"))
                   .withColumn("level", F.lit(level)).checkpoint())
        if current.isEmpty():
            break
        levels.append(current)
    rows = levels[0] if levels else current
    for more in levels[1:]:
        rows = rows.unionByName(more)
    return rows


def material_requirements(velocity: DataFrame, boms: DataFrame, products: DataFrame, snapshots: DataFrame,
                          max_level: int = 10) -> DataFrame:
    """Forecast and component needs of every product beside its stock, and what is short.

    ``velocity`` has the forecast ``total`` per ``product_code``.  Stock is not
    netted between levels, so ``gross`` is what the plan needs in all.  A day's
    stock that was loaded twice counts once.
    """
    scratch_root(velocity.sparkSession)
    forecast = (velocity.groupBy(clean_code("product_code").alias("product_code"))
                .agg(F.sum(F.coalesce("total", F.lit(0.0))).alias("quantity")).checkpoint())
    components = component_needs(forecast, unit_needs(boms, products).checkpoint(), max_level)
    zero = F.lit(0.0)
    gross = (forecast.select("product_code", F.col("quantity").alias("forecast_qty"), zero.alias("component_qty"))
             .unionByName(components.select("product_code", zero.alias("forecast_qty"), F.col("quantity").alias("component_qty")))
             .groupBy("product_code").agg(F.sum("forecast_qty").alias("forecast_qty"), F.sum("component_qty").alias("component_qty"))
             .withColumn("gross", F.col("forecast_qty") + F.col("component_qty")).filter("gross > 0"))
    stock = (latest_snapshot(snapshots).groupBy(F.col("product").alias("product_code"), "warehouse_code")
             .agg(F.max("qty_available").alias("available")).groupBy("product_code").agg(F.sum("available").alias("available")))
    available = F.coalesce("available", zero)
    return (gross.join(stock, "product_code", "left")
            .select("product_code", "forecast_qty", "component_qty", "gross", available.alias("available"),
                    F.greatest(F.col("gross") - available, zero).alias("shortage")))
