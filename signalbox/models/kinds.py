"""Models that target-encode stations, categories, hours and weekdays as categorical features.

Each value is replaced by its effect: the difference between its target mean and the global mean,
shrunk toward 0 for rare values (Micci-Barreca, 2001). Unlike one-hot encoding, this takes one pass
to fit and keeps the feature count small regardless of the number of stations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import parse_feed_time
from signalbox.models.dictionaries import unpivot_labels
from signalbox.models.features import EmptyTrainingDataError
from signalbox.operators.history import LABEL_FIELDS
from signalbox.operators.lookup import Lookup
from signalbox.operators.project import evaluate_once
from signalbox.sources.tables import overwrite_table, table_path
from signalbox.workspace import materialise

# A slot is a combination of route and departure hour.
CATEGORICAL_FEATURES = (*LABEL_FIELDS, "dep_hour", "weekday", "slot")
EFFECT_COLUMNS = tuple(f"{feature}_effect" for feature in CATEGORICAL_FEATURES)

# Smoothing strength: a value with this many rows keeps half of its observed effect.
PRIOR_ROWS = 20

_EFFECT_SCHEMA = "field_name string, label_text string, effect double"


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add service day, local hour, weekday and slot, dropping rows with an invalid ``dep_time``."""
    parsed = evaluate_once(df, dep_clock=parse_feed_time("dep_time"))
    return parsed.where("dep_clock IS NOT NULL").selectExpr(
        *df.columns,
        "CAST(dep_clock AS date) AS service_day",
        "CAST(hour(dep_clock) AS string) AS dep_hour",
        "CAST(weekday(CAST(dep_clock AS date)) AS string) AS weekday",
        "hex(xxhash64(dep_station, arr_station, hour(dep_clock))) AS slot",
    )


def fit_effects(df: DataFrame, target: Column) -> Lookup:
    """Compute the smoothed effect of each categorical value on ``target``."""
    totals = materialise(
        unpivot_labels(df.withColumn("target", target), CATEGORICAL_FEATURES, "target")
        .groupBy("field_name", "label_text")
        .agg(F.sum("target").alias("total"), F.count("*").alias("row_count"))
    )
    global_mean = totals.selectExpr("sum(total) / sum(row_count)").first()[0]
    if global_mean is None:
        raise EmptyTrainingDataError
    residual_sum = F.col("total") - F.col("row_count") * global_mean
    effect = (residual_sum / (F.col("row_count") + PRIOR_ROWS)).alias("effect")
    return Lookup.measure(totals.select("field_name", "label_text", effect))


def add_effects(df: DataFrame, effects: Lookup) -> DataFrame:
    """Add an effect column for each categorical feature, defaulting to 0 for unseen values."""
    for feature, name in zip(CATEGORICAL_FEATURES, EFFECT_COLUMNS, strict=True):
        entries = effects.table.where(f"field_name = '{feature}'")
        lookup = Lookup(
            entries.selectExpr(f"label_text AS {feature}", f"effect AS {name}"),
            effects.size,
        )
        df = lookup.join(df, [feature])
    return df.fillna(0.0, list(EFFECT_COLUMNS))


@dataclass(frozen=True)
class KindModel:
    """An MLlib pipeline together with the target encodings of its categorical features."""

    effects: Lookup
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        target: Column,
        estimator: Estimator,
    ) -> "KindModel":
        """Fit ``estimator`` on ``numeric_cols`` and categorical features encoded by ``target``."""
        effects = fit_effects(df, target)
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *EFFECT_COLUMNS], outputCol="features"
        )
        return cls(
            effects,
            Pipeline(stages=[assembler, estimator]).fit(add_effects(df, effects)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KindModel":
        """Load a model written by ``save``."""
        effects = spark.read.schema(_EFFECT_SCHEMA).parquet(
            table_path(folder, "effects")
        )
        return cls(Lookup.measure(effects), PipelineModel.load(f"{folder}/pipeline"))

    def save(self, folder: str) -> None:
        """Save the effects and the pipeline, overwriting existing ones."""
        overwrite_table(self.effects.table, table_path(folder, "effects"))
        self.pipeline.write().overwrite().save(f"{folder}/pipeline")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns."""
        return self.pipeline.transform(add_effects(df, self.effects))
