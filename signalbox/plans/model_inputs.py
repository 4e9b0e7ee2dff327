"""Delay model inputs: label dictionaries, features, train/test split and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.times import feed_day
from signalbox.models.dictionaries import fit_label_dictionaries
from signalbox.models.features import is_held_out
from signalbox.models.linear import FEATURES, TERMS, encode_for_training
from signalbox.models.moments import Moments, fit_dictionaries_and_moments
from signalbox.operators.history import LABEL_FIELDS, get_training_rows
from signalbox.sources.tables import read_table, create_small_table, overwrite_table
from signalbox.workspace import get_output_dir


def build_feature_table(history: DataFrame) -> DataFrame:
    """Return the five features and the label of every usable history row, cast to double."""
    encoded, _ = encode_for_training(get_training_rows(history))
    double_cols = [F.col(name).cast("double") for name in (*FEATURES, "arr_delay")]
    return encoded.select("row_id", *double_cols)


def split_by_run(history: DataFrame) -> DataFrame:
    """Flag 20% of usable rows as ``is_test``, keeping duplicates of a run in the same split."""
    df = get_training_rows(history).select(
        "row_id", "train_number", feed_day("dep_time").alias("service_day")
    )
    return df.withColumn("is_test", is_held_out(["train_number", "service_day"]))


def correlations(history: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of features and label; null if either is constant."""
    totals, _ = fit_dictionaries_and_moments(get_training_rows(history))
    moments = Moments.of(totals.first())
    indices = {name: index for index, name in enumerate((*TERMS, "arr_delay"))}
    rows = [
        (
            col_a,
            col_b,
            moments.correlation(indices[col_a], indices[col_b]),
            moments.row_count,
        )
        for col_a, col_b in combinations(sorted(indices), 2)
    ]
    schema = (
        "variable_a string, variable_b string, correlation double, row_count bigint"
    )
    return create_small_table(history.sparkSession, rows, schema)


@query
def label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the delay model's label encodings for stations and categories.

    One row per field and label, stored so that ``Dictionaries.load`` can read them.
    """
    df = get_training_rows(read_table(spark, data_dir, "run_history"))
    return fit_label_dictionaries(df, LABEL_FIELDS).save(
        get_output_dir(spark, "dictionaries")
    )


@query
def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay model's feature table and store it for experiments.

    One row per usable history row, with the five features and the label.
    """
    features = build_feature_table(read_table(spark, data_dir, "run_history"))
    return overwrite_table(features, get_output_dir(spark, "features"))


@query
def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic train/test split.

    One row per usable history row. Duplicates of a run stay in one split to prevent data leakage.
    """
    return split_by_run(read_table(spark, data_dir, "run_history"))


@query
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations showing which features predict arrival delay and which are redundant.

    One row per pair of variables.
    """
    return correlations(read_table(spark, data_dir, "run_history"))
