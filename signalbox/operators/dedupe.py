"""Deduplicate rows by key.

Uses aggregates rather than ranking windows: partial aggregation reduces each task's input to one
row per key before the shuffle, so heavily duplicated keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_seen(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with ``measures`` aggregated per key."""
    return _deduplicate_by_key(rows, key, order, "min_by", measures)


def last_seen(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    wide: bool = False,
    **measures: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, with ``measures`` aggregated per key.

    Aggregating columns separately shuffles a copy of the ordering column for each. ``wide`` packs
    them into one struct, which is cheaper for rows with strings and many columns, if all are needed.
    """
    return _deduplicate_by_key(rows, key, order, "max_by", measures, wide)


def new_runs(rows: DataFrame, seen: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``seen``. Deduplicate ``rows`` by key first."""
    return rows.join(seen.select(*key), list(key), "left_anti")


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    measures: dict[str, Column],
    wide: bool = False,
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in key and name not in measures
    ]
    measure_aggs = [value.alias(name) for name, value in measures.items()]
    grouped = rows.groupBy(*key)
    if len(order) == 1 and wide:
        (order_col,) = order
        struct_fields = ", ".join(name for name in value_cols if name != order_col)
        struct_agg = F.expr(
            f"{agg_func}(struct({struct_fields}), {order_col}) AS picked"
        )
        deduped = grouped.agg(
            struct_agg,
            F.expr(f"{agg_func}({order_col}, {order_col}) AS {order_col}"),
            *measure_aggs,
        )
        return deduped.select("*", "picked.*").select(*key, *value_cols, *measures)
    if len(order) == 1:
        # Numeric columns outside a struct allow hash aggregation instead of sort aggregation.
        column_aggs = [
            F.expr(f"{agg_func}({name}, {order[0]}) AS {name}") for name in value_cols
        ]
        return grouped.agg(*column_aggs, *measure_aggs)
    struct_agg = F.expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS picked"
    )
    return grouped.agg(struct_agg, *measure_aggs).select(*key, "picked.*", *measures)
