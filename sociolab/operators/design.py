"""Model terms from the columns of a table: numbers as they are, text columns as one indicator per level."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A text column with more distinct values than this is no factor but an id or free text.
MAX_LEVELS = 1000


def factor_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a factor in text order, nulls left out."""
    found = [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().limit(MAX_LEVELS + 1).collect()]
    if len(found) > MAX_LEVELS:
        raise ValueError(f"{column} has more than {MAX_LEVELS} levels")
    return sorted(found)


def design(df: DataFrame, terms: list[str]) -> dict[str, Column]:
    """Predictors of a model with an intercept, by name.

    A term names a column, or several joined by ``:`` for their interaction.  A text column
    gives one 0/1 indicator ``column=level`` per level except the first in text order, and
    an interaction one product for each combination of its columns' predictors.  A null
    value makes all predictors of its column null.
    """
    parts: dict[str, dict[str, Column]] = {}
    for name in dict.fromkeys(c for term in terms for c in term.split(":")):
        if isinstance(df.schema[name].dataType, T.StringType):
            parts[name] = {f"{name}={level}": (F.col(name) == level).cast("double") for level in factor_levels(df, name)[1:]}
        else:
            parts[name] = {name: F.col(name).cast("double")}
    out = {"intercept": F.lit(1.0)}
    for term in terms:
        for combination in product(*[parts[name].items() for name in term.split(":")]):
            value = combination[0][1]
            for _, other in combination[1:]:
                value = value * other
            out[":".join(name for name, _ in combination)] = value
    return out
