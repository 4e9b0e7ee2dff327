"""The serving model: an elastic-net linear regression of the arrival delay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName, as_column
from signalbox.models.dictionaries import (
    Dictionaries,
    fit_label_dictionaries,
    index_column,
    index_labels_keep_unseen,
    index_labels_strict,
)
from signalbox.models.features import assemble_features
from signalbox.operators.history import LABEL_FIELDS

# Model terms and their feature columns. Label indices are treated as numeric features.
TERMS = ("train_number", "dep_delay", *LABEL_FIELDS)
FEATURES = ("train_number", "dep_delay", *map(index_column, LABEL_FIELDS))


@dataclass(frozen=True)
class Penalty:
    """Elastic-net regularisation strength and L1 ratio."""

    strength: float = 0.1
    l1_ratio: float = 0.5


DEFAULT_PENALTY = Penalty()


@dataclass(frozen=True)
class DelayModel:
    """An intercept, one weight per term, and the label dictionaries used in training."""

    intercept: float
    weights: tuple[float, ...]
    dictionaries: Dictionaries
    model_id: int | None = None


def linear_prediction(
    intercept: float | Column,
    weights: Sequence[float | Column],
    features: Sequence[ColumnOrName] = FEATURES,
) -> Column:
    """Return the intercept plus the weighted sum of the features."""
    terms = (
        as_column(feature) * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))


def encode_for_training(df: DataFrame) -> tuple[DataFrame, Dictionaries]:
    """Fit the three label dictionaries on typed rows and add their index columns."""
    dictionaries = fit_label_dictionaries(df, LABEL_FIELDS)
    return index_labels_strict(df, dictionaries, LABEL_FIELDS), dictionaries


def fit_delay_model(
    encoded: DataFrame, dictionaries: Dictionaries, penalty: Penalty = DEFAULT_PENALTY
) -> DelayModel:
    """Fit the model on a DataFrame with the feature columns and ``arr_delay``.

    The normal-equation solver scans the data once and iterates on a 5 x 5 system, so a tight
    tolerance needs no extra passes.
    """
    dictionaries.require_labels()
    lr_model = LinearRegression(
        labelCol="arr_delay",
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_ratio,
        solver="normal",
        tol=1e-10,
    ).fit(assemble_features(encoded.select(*FEATURES, "arr_delay"), FEATURES))
    return DelayModel(
        lr_model.intercept, tuple(map(float, lr_model.coefficients)), dictionaries
    )


def predict_delay(runs: DataFrame, model: DelayModel) -> DataFrame:
    """Add an unrounded, unclamped ``prediction`` to batch or streaming typed runs."""
    encoded = index_labels_keep_unseen(runs, model.dictionaries, LABEL_FIELDS)
    return encoded.withColumn(
        "prediction", linear_prediction(model.intercept, model.weights)
    )
