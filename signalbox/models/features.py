"""Shared training utilities: feature vectors, exact sums and deterministic train/test splits."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 1234
TEST_FRACTION = 0.2
_SPLIT_BUCKETS = 1_000_000


class EmptyTrainingDataError(ValueError):
    """The input contains no usable training rows."""

    def __init__(self) -> None:
        super().__init__("there is no usable row to fit on")


class IncompatibleModelError(ValueError):
    """A saved model is not of the expected type."""


def assemble_features(
    df: DataFrame, columns: Sequence[str], skip_invalid: bool = False
) -> DataFrame:
    """Add the ``features`` vector. Rows with null or NaN fail, or are dropped if ``skip_invalid``."""
    return VectorAssembler(
        inputCols=list(columns),
        outputCol="features",
        handleInvalid="skip" if skip_invalid else "error",
    ).transform(df)


def exact_sum_sql(factors: Sequence[str]) -> str:
    """Build SQL that sums a product of up to two 32-bit integers without rounding or overflow."""
    return f"sum(CAST(1L * {' * '.join(factors)} AS decimal(28, 0)))"


def is_held_out(
    key: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return whether a row is in the test set, based only on a hash of its key and the seed.

    Unlike ``randomSplit``, the result is stable when the input files or the partitioning change.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed), *key), _SPLIT_BUCKETS)
        < fraction * _SPLIT_BUCKETS
    )
