"""Company naming by id.

Stored company names are editable (case and spelling drift), so reports name
companies from their id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company ids and the names reports use for them.
COMPANY_NAMES = {
    1: "Alder Home Co",
    2: "Birch Outdoor LLC",
    3: "Cedar Kitchen Inc",
    4: "Dune Pet Supply",
    5: "Elm Crafts Ltd",
    6: "Fjord Wholesale",
}


def company_label(company_id: Column, names: dict[int, str] | None = None) -> Column:
    """Company name for the id; any other id (NULL too) gets an error label with the id."""
    names = names or COMPANY_NAMES
    expr = None
    for cid, name in names.items():
        cond = company_id == F.lit(cid)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    error = F.concat(F.lit("ERR:[action=break][type=OOB][note:company_id{"),
                     F.coalesce(company_id.cast("string"), F.lit("")),
                     F.lit("}undefined]"))
    return expr.otherwise(error)


def company_label_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = {cid} THEN '{name}'" for cid, name in COMPANY_NAMES.items())
    return (f"(CASE {whens} ELSE 'ERR:[action=break][type=OOB][note:company_id{{' || "
            f"coalesce(CAST({col} AS VARCHAR), '') || '}}undefined]' END)")
