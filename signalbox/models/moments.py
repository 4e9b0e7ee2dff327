"""Sufficient statistics for fitting many delay models from one pass over the data.

Cross-validation, backtests and live refits fit the same model on overlapping datasets. A linear
model needs only the sums of pairwise products of its variables, and these sums are additive across
datasets. Spark computes them per fold, month or day; each fit is then a 5 x 5 problem. The
variables are integers, so the sums are exact and do not depend on the partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from signalbox.models.dictionaries import (
    Dictionaries,
    fit_label_dictionaries,
    index_labels_keep_unseen,
)
from signalbox.models.features import EmptyTrainingDataError, exact_sum_sql
from signalbox.models.linear import FEATURES, Penalty
from signalbox.operators.history import LABEL_FIELDS, NUMERIC_FIELDS
from signalbox.workspace import materialise

_VARIABLES = ("1", *FEATURES, "arr_delay")
_PAIRS = list(combinations_with_replacement(range(len(_VARIABLES)), 2))
_MAX_SWEEPS = 10_000
_TOLERANCE = 1e-12


def aggregate_by_labels(df: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate typed rows by ``keys`` and label fields, before any dictionary is fitted.

    Each group has its ``row_count`` and the sums of the numeric fields and their pairwise products.
    """
    products = [(name,) for name in NUMERIC_FIELDS]
    products += combinations_with_replacement(NUMERIC_FIELDS, 2)
    sums = [
        F.expr(f"{exact_sum_sql(cols)} AS {_sum_column_name(cols)}")
        for cols in products
    ]
    return df.groupBy(*keys, *LABEL_FIELDS).agg(F.count("*").alias("row_count"), *sums)


def fit_dictionaries_and_moments(
    df: DataFrame, *keys: str
) -> tuple[DataFrame, Dictionaries]:
    """Fit label dictionaries and aggregate ``moments`` by ``keys`` in one scan of typed rows."""
    label_sums = materialise(aggregate_by_labels(df, *keys))
    dictionaries = fit_label_dictionaries(label_sums, LABEL_FIELDS, weight="row_count")
    return aggregate_moments(label_sums, dictionaries, *keys), dictionaries


def aggregate_moments(
    label_sums: DataFrame, dictionaries: Dictionaries, *keys: str
) -> DataFrame:
    """Roll up ``aggregate_by_labels`` output by ``keys`` into ``moments``; see ``Moments.of``."""
    sums = []
    for pair in _PAIRS:
        variables = [_VARIABLES[i] for i in pair]
        numeric_cols = [name for name in variables if name in NUMERIC_FIELDS]
        indices = [name for name in variables if name not in NUMERIC_FIELDS]
        factors = [
            f"CAST({_sum_column_name(numeric_cols)} AS decimal(38, 0))",
            *indices,
        ]
        sums.append(f"sum({' * '.join(factors)})")
    moments = F.expr(f"array({', '.join(sums)}) AS moments")
    return (
        index_labels_keep_unseen(label_sums, dictionaries, LABEL_FIELDS)
        .groupBy(*keys)
        .agg(moments)
    )


def row_moments_agg() -> Column:
    """Return an aggregate that computes ``moments`` directly from label-indexed rows."""
    sums = [exact_sum_sql([_VARIABLES[i] for i in pair]) for pair in _PAIRS]
    return F.expr(f"array({', '.join(sums)}) AS moments")


def _sum_column_name(numeric_cols: Sequence[str]) -> str:
    return "sum_" + "_by_".join(numeric_cols) if numeric_cols else "row_count"


@dataclass(frozen=True, eq=False)
class Moments:
    """A dataset's Gram matrix: sums of pairwise products of 1, the features and the target."""

    sums: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "Moments":
        """Build from the ``moments`` column of a collected row."""
        sums = np.zeros((len(_VARIABLES), len(_VARIABLES)), dtype=object)
        for (i, j), total in zip(_PAIRS, row["moments"], strict=True):
            sums[i, j] = sums[j, i] = int(total or 0)
        return cls(sums)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.sums + other.sums)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.sums - other.sums)

    @property
    def row_count(self) -> int:
        """The number of rows in the dataset."""
        return self.sums[0, 0]

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix of the features followed by the target."""
        count, totals = self.row_count, self.sums[0, 1:]
        if not count:
            raise EmptyTrainingDataError
        return (
            (self.sums[1:, 1:] * count - np.outer(totals, totals)) / count**2
        ).astype(float)

    def correlation(self, i: int, j: int) -> float | None:
        """Return the correlation of two variables by ``covariance`` index, or None if undefined."""
        if not self.row_count:
            return None
        covariance = self.covariance()
        std_product = (covariance[i, i] * covariance[j, j]) ** 0.5
        return float(covariance[i, j] / std_product) if std_product else None

    def rmse(self, intercept: float, weights: Sequence[float]) -> float:
        """Return the root mean squared error of a linear model on the dataset."""
        coefs = np.array(
            [Fraction(value) for value in (intercept, *weights, -1)], dtype=object
        )
        return float(coefs @ self.sums @ coefs / self.row_count) ** 0.5

    def fit(self, penalty: Penalty) -> tuple[float, tuple[float, ...]]:
        """Solve for the intercept and weights that ``fit_delay_model`` would fit on the dataset.

        Uses coordinate descent on standardised features, as in Friedman, Hastie and Tibshirani,
        "Regularization Paths for Generalized Linear Models via Coordinate Descent" (2010).
        """
        covariance = self.covariance()
        means = (self.sums[0, 1:] / self.row_count).astype(float)
        *feature_stds, target_std = np.sqrt(covariance.diagonal())
        scales = np.array([1 / std if std else 0.0 for std in feature_stds])
        correlation = covariance[:-1, :-1] * np.outer(scales, scales)
        np.fill_diagonal(correlation, 0)
        target_cov = covariance[:-1, -1] * scales
        l1_penalty = penalty.strength * penalty.l1_ratio
        l2_penalty = penalty.strength * (1 - penalty.l1_ratio) / (target_std or 1)

        coefs = np.zeros(len(FEATURES))
        for _ in range(_MAX_SWEEPS):
            previous_coefs = coefs.copy()
            for j in range(len(coefs)):
                residual_cov = target_cov[j] - correlation[j] @ coefs
                coefs[j] = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - l1_penalty, 0)
                    / (1 + l2_penalty)
                )
            if np.allclose(coefs, previous_coefs, rtol=_TOLERANCE, atol=_TOLERANCE):
                break
        weights = np.where(coefs == 0, 0.0, coefs * scales)
        return float(means[-1] - weights @ means[:-1]), tuple(weights.tolist())
