"""Unit-of-measure conversion as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directed conversion factors (from unit, to unit, factor) of the ERP's unit
# table.  They are not exact reciprocals of each other; pairs not listed,
# and 'Unit', convert with no change.
UOM_FACTORS = (
    ("Ounce", "Gram", 28.35),
    ("Ounce", "Pound", 0.0625),
    ("Ounce", "Kilogram", 0.0283495),
    ("Kilogram", "Pound", 2.20462),
    ("Kilogram", "Ounce", 35.274),
    ("Kilogram", "Gram", 1000.0),
    ("Gram", "Pound", 0.00220462),
    ("Gram", "Ounce", 0.035274),
    ("Gram", "Kilogram", 0.001),
    ("Pound", "Gram", 453.592),
    ("Pound", "Ounce", 16.0),
    ("Pound", "Kilogram", 0.453592),
    ("Yard", "Meter", 0.9144),
    ("Meter", "Yard", 1.09361),
    ("Cup", "Gallon", 0.0625),
    ("Gallon", "Cup", 16.0),
)


def uom_factor(from_unit: Column, to_unit: Column) -> Column:
    """Factor for a known (from, to) pair, else NULL."""
    expr = None
    for src, dst, factor in UOM_FACTORS:
        cond = (from_unit == F.lit(src)) & (to_unit == F.lit(dst))
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def convert_uom(value: Column, from_unit: Column, to_unit: Column) -> Column:
    """``value`` converted from ``from_unit`` to ``to_unit``.

    Unchanged when either unit is NULL, the units match, the source is 'Unit'
    or the pair has no factor.
    """
    return F.coalesce(value * uom_factor(from_unit, to_unit), value)


def uom_case_sql(value: str, from_unit: str, to_unit: str) -> str:
    """The same conversion as a SQL expression (for reference queries)."""
    whens = " ".join(
        f"WHEN {from_unit} = '{s}' AND {to_unit} = '{d}' THEN {value} * {f!r}"
        for s, d, f in UOM_FACTORS)
    return f"(CASE {whens} ELSE {value} END)"
