"""Running totals and maxima over groups too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_id_levels(df: DataFrame, id_col: str) -> tuple[DataFrame, list[str]]:
    """Add sort levels for a unique 64-bit id and return the DataFrame with the level names.

    Each block has at most 65,536 entries, regardless of the id distribution.
    """
    sort_levels = {
        f"{id_col}_above_{bits}": F.shiftright(id_col, bits) for bits in (48, 32, 16)
    }
    return df.withColumns(sort_levels), [*sort_levels, id_col]


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    sort_levels: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over preceding rows with the same key, or 0.

    ``sort_levels`` order each key's rows from coarse to fine, such as day, hour and timestamp.
    Together with ``keys`` they must be non-null and uniquely identify a row. Each task processes
    one block of the next finer level at a time, then adds the totals of the preceding blocks.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return _scan(
        df, keys, sort_levels, value_col, output_col, F.sum, null_safe_add
    ).fillna({output_col: 0})


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    sort_levels: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum preceding ``value_col``, or null on a key's first row. See ``sum_before``."""
    return _scan(df, keys, sort_levels, value_col, output_col, F.max, F.greatest)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    sort_levels: Sequence[str],
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    *parent_levels, order_col = sort_levels
    block_keys = [*keys, *parent_levels]
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = df.withColumn(output_col, aggregate(value_col).over(window))
    if not parent_levels:
        return local_scan
    block_totals = df.groupBy(*block_keys).agg(aggregate(value_col).alias(value_col))
    block_scan = _scan(
        block_totals, keys, parent_levels, value_col, output_col, aggregate, combine
    )
    joined = local_scan.join(
        block_scan.select(*block_keys, F.col(output_col).alias("_carried")),
        block_keys,
        "left",
    )
    return joined.select(
        *df.columns, combine(F.col(output_col), F.col("_carried")).alias(output_col)
    )
