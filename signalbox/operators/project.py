"""Projections and row filters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions.

    Catalyst inlines a projected expression into every filter on its result, so a line would be
    parsed once per predicate. A single-row generator blocks that predicate pushdown without
    changing the result. Filters on other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(computed_struct)))


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``. Empty strings are kept."""
    return rows.dropna(subset=list(columns))


def drop_blank(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or empty string in any of ``columns``."""
    return rows.where(" AND ".join(f"`{name}` != ''" for name in columns))
