"""Delay model storage: a folder with the ``delay_models`` and ``model_labels`` tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.models.dictionaries import LABEL_COLUMNS, LABEL_SCHEMA, Dictionaries
from signalbox.models.features import IncompatibleModelError
from signalbox.models.linear import TERMS, DelayModel
from signalbox.operators.history import LABEL_FIELDS
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.files import Folder
from signalbox.sources.tables import (
    collect_small,
    isolated_attempt_options,
    read_table,
    create_small_table,
    table_path,
)
from signalbox.workspace import materialise

WEIGHT_COLUMNS = tuple(f"w_{term}" for term in TERMS)


class ModelNotFoundError(LookupError):
    """The requested model is not in the store."""


@dataclass(frozen=True)
class ModelStore:
    """A versioned model store. The highest ``model_id`` is the latest and is used for serving.

    A version's row in ``delay_models`` is written after its labels, so readers never see a
    partially written version. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def weights(self) -> DataFrame:
        """Return the weights table, with one row per saved model."""
        return self._read("delay_models")

    def labels(self) -> DataFrame:
        """Return the label dictionaries of all models."""
        return self._read("model_labels")

    def load(self, model_id: int | None = None) -> DelayModel:
        """Load a model by id, or the latest. The result does not re-read the store's files."""
        weights = self.weights()
        if model_id is not None:
            weights = weights.where(F.col("model_id") == model_id)
        models = self._load(weights.orderBy(F.desc("model_id")).limit(1))
        if not models:
            raise ModelNotFoundError(f"no such model in {self.folder}")
        return models[0]

    def load_all(self) -> list[DelayModel]:
        """Load all models, oldest first."""
        return self._load(self.weights())

    def publish(self, model: DelayModel) -> int:
        """Append a model as the latest version and return its id. Safe with concurrent readers."""
        model_id = (
            max(self._ids("delay_models") | self._ids("model_labels"), default=0) + 1
        )
        version = replace(model, model_id=model_id)
        self._write(_get_model_labels(version), "model_labels", "append")
        self._write_weights({datetime.now(UTC): version}, "append")
        return model_id

    def publish_missing(self, versions: Mapping[datetime, DelayModel]) -> None:
        """Idempotently append missing models with their own ids and the given save times."""
        published_ids = self._ids("delay_models")
        missing = {
            ts: model
            for ts, model in versions.items()
            if model.model_id not in published_ids
        }
        if missing:
            labels = reduce(DataFrame.union, map(_get_model_labels, missing.values()))
            self._write(labels.subtract(self.labels()), "model_labels", "append")
            self._write_weights(missing, "append")

    def replace(self, model: DelayModel) -> None:
        """Replace all stored models with ``model``. If interrupted, existing models still serve."""
        version = replace(model, model_id=1) if model.model_id is None else model
        with Folder(self.spark, self.folder).new_edition() as folder:
            staged_store = ModelStore(self.spark, folder)
            staged_store._write(_get_model_labels(version), "model_labels", "overwrite")
            staged_store._write_weights({datetime.now(UTC): version}, "overwrite")

    def _tables(self) -> str:
        return Folder(self.spark, self.folder).current_edition()

    def _path(self, name: str) -> str:
        return table_path(self._tables(), name)

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self._path(name)).exists()

    def _empty(self, name: str) -> DataFrame:
        return create_small_table(self.spark, [], TABLE_SCHEMAS[name])

    def _read(self, name: str) -> DataFrame:
        if not self._has(name):
            return self._empty(name)
        return read_table(self.spark, self._tables(), name)

    def _ids(self, name: str) -> set[int]:
        if not self._has(name):
            return set()
        ids = self._read(name).select("model_id").distinct()
        return {model_id for (model_id,) in collect_small(ids, "models")}

    def _load(self, weights: DataFrame) -> list[DelayModel]:
        rows = collect_small(
            weights.select("model_id", "intercept", *WEIGHT_COLUMNS), "models"
        )
        labels = self.labels().where(
            F.col("model_id").isin([row.model_id for row in rows])
        )
        dictionaries = Dictionaries.of(materialise(labels), version="model_id")
        return [
            DelayModel(intercept, tuple(coefs), dictionaries.pick(model_id), model_id)
            for model_id, intercept, *coefs in sorted(rows)
        ]

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        path = self._path(name)
        if mode == "overwrite":
            Folder(self.spark, path).require_replaceable()
        df.write.options(**isolated_attempt_options()).parquet(path, mode=mode)

    def _write_weights(
        self, versions: Mapping[datetime, DelayModel], mode: str
    ) -> None:
        rows = [
            (m.model_id, saved_at, m.intercept, *m.weights)
            for saved_at, m in versions.items()
        ]
        weights = create_small_table(self.spark, rows, TABLE_SCHEMAS["delay_models"])
        self._write(weights, "delay_models", mode)


def _get_model_labels(model: DelayModel) -> DataFrame:
    return model.dictionaries.table.selectExpr(
        f"{model.model_id}L AS model_id", *LABEL_COLUMNS
    )


def import_mllib_model(
    spark: SparkSession, model_path: str, indexer_paths: Sequence[str]
) -> DelayModel:
    """Load a saved MLlib regression with its origin, destination and category indexers."""
    lr_model = LinearRegressionModel.load(model_path)
    if lr_model.numFeatures != len(TERMS):
        raise IncompatibleModelError(f"expected a regression on {', '.join(TERMS)}")
    labels = [
        (field, label, index)
        for field, path in zip(LABEL_FIELDS, indexer_paths, strict=True)
        for index, label in enumerate(StringIndexerModel.load(path).labelsArray[0])
    ]
    dictionaries = Dictionaries.of(create_small_table(spark, labels, LABEL_SCHEMA))
    return DelayModel(
        lr_model.intercept, tuple(map(float, lr_model.coefficients)), dictionaries
    )
