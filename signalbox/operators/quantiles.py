"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.operators.lookup import Lookup
from signalbox.operators.running import sum_before
from signalbox.workspace import materialise

CROWDED_BAND = 1_000_000

_NUM_SLICES = 4096
_BUCKETS_PER_DOUBLING = 256
_MIN_EXPONENT = -1075


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, int],
    weight: str = "1L",
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group, with one column per entry in ``percentiles``.

    A quantile is the smallest value with at least that percentage of the group at or below it.
    Each row counts ``weight`` times. Null values are ignored, so all-null groups are omitted. Keys
    must not be null.

    Spark's ``percentile`` holds a group's distinct values in one task. To avoid that, a first pass
    builds a fine-grained histogram, and a second ranks only the bucket containing each quantile.
    Buckets that are still too large are ranked in slices.
    """
    non_null = rows.where(F.col(value).isNotNull()).selectExpr(
        *keys, value, f"{weight} AS count"
    )
    bucketed = non_null.withColumn("band", _log_bucket(value))
    target_buckets = materialise(
        _find_quantile_buckets(bucketed, keys, value, set(percentiles.values()))
    )
    position_in_bucket = f"coalesce(try_divide({value} - lowest, highest - lowest), 0)"
    candidates = (
        Lookup.measure(target_buckets)
        .join(bucketed, [*keys, "band"], "inner")
        .withColumn("slice", F.expr(f"floor({position_in_bucket} * {_NUM_SLICES})"))
        .groupBy(*keys, "percent", "rank_in_band", "slice", value)
        .agg(F.sum("count").alias("count"))
    )
    if target_buckets.where(F.col("band_size") > CROWDED_BAND).isEmpty():
        sort_levels = [value]
    else:
        candidates = materialise(candidates)
        sort_levels = ["slice", value]
    quantiles = [
        F.min(F.when(F.col("percent") == percentile, F.col(value))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        sum_before(candidates, [*keys, "percent"], sort_levels, "count", "below")
        .where("below + count >= rank_in_band")
        .groupBy(*keys)
        .agg(*quantiles)
    )


def _log_bucket(value: str) -> Column:
    """Return a log-scale bucket id, non-decreasing in ``value``. Buckets are about 0.3% wide."""
    magnitude = F.floor((F.log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING)
    return F.coalesce(F.signum(value).cast("bigint") * magnitude, F.lit(0))


def _find_quantile_buckets(
    bucketed: DataFrame, keys: Sequence[str], value: str, percentiles: set[int]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "band").agg(
        F.sum("count").alias("band_size"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    return (
        histogram.withColumn("total", F.sum("band_size").over(window))
        .withColumn(
            "below",
            F.sum("band_size").over(window.orderBy("band")) - F.col("band_size"),
        )
        .withColumn("percent", F.explode(F.lit(sorted(percentiles))))
        .withColumn(
            "rank_in_band",
            F.expr("greatest((total * percent + 99) div 100, 1) - below"),
        )
        .where("rank_in_band BETWEEN 1 AND band_size")
        .drop("total", "below")
    )
