"""True and false given as text, as dashboards pass their multi-select filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_of(value: bool | str) -> bool:
    """A flag that may come as text; any other text than true or false is an error."""
    if isinstance(value, bool):
        return value
    if value.lower() not in ("true", "false"):
        raise ValueError(f"not a flag: {value!r}")
    return value.lower() == "true"


def texts_to_flags(texts: Column) -> Column:
    """An array of texts as an array of booleans; NULL elements and NULL arrays stay NULL.

    Any other text than true or false, in any case, stops the query.
    """
    return F.transform(texts, lambda t: F.when(F.lower(t) == "true", True).when(F.lower(t) == "false", False)
                       .when(t.isNotNull(), F.raise_error(F.concat(F.lit("not a flag: "), t)).cast("boolean")))
