"""Label dictionaries that encode stations and categories as integer indices.

A dictionary indexes a field's labels from 0 by descending frequency, with ties in code point order.
This matches MLlib's ``StringIndexer``, which collects every label in one process. Misspelt names
make the cardinality unbounded, so these dictionaries are DataFrames that Spark ranks and joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.models.features import EmptyTrainingDataError
from signalbox.operators.lookup import Lookup, estimate_size_bytes
from signalbox.operators.running import sum_before
from signalbox.sources.tables import collect_small, overwrite_table
from signalbox.workspace import materialise

LABEL_SCHEMA = "field_name string, label_text string, label_index int"
LABEL_COLUMNS = ("field_name", "label_text", "label_index")


def index_column(field: str) -> str:
    """Return the name of a field's label index column."""
    return f"{field}_index"


def unpivot_labels(df: DataFrame, fields: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and ``label_text``, keeping ``id_columns``."""
    pairs = ", ".join(f"'{field}', {field}" for field in fields)
    return df.selectExpr(
        *id_columns, f"stack({len(fields)}, {pairs}) AS (field_name, label_text)"
    )


@dataclass(frozen=True)
class Dictionaries:
    """Label dictionaries for a set of fields, optionally in multiple versions.

    With a ``version`` column, such as a model id, each row is looked up in its own version.
    """

    labels: Lookup
    sizes: dict[tuple[object, str], int]
    version: str | None = None

    @classmethod
    def of(cls, labels: DataFrame, version: str | None = None) -> "Dictionaries":
        """Build from a label table, counting labels per dictionary and estimating total bytes."""
        stats = labels.groupBy(
            F.col(version) if version else F.lit(None), "field_name"
        ).agg(F.count("*"), estimate_size_bytes(labels))
        rows = collect_small(stats, "dictionaries")
        sizes = {(key, field): count for key, field, count, _ in rows}
        return cls(Lookup(labels, sum(size for *_, size in rows)), sizes, version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionaries":
        """Load and materialise saved dictionaries, so later overwrites do not affect the result."""
        return cls.of(materialise(spark.read.schema(LABEL_SCHEMA).parquet(path)))

    def save(self, path: str) -> DataFrame:
        """Overwrite the labels at ``path`` and return the stored table."""
        return overwrite_table(self.table, path)

    def require_labels(self) -> None:
        """Raise if there are no labels, so a fit on empty data cannot overwrite a saved model."""
        if not self.sizes:
            raise EmptyTrainingDataError

    @property
    def table(self) -> DataFrame:
        """The label table, with one row per label."""
        return self.labels.table

    def pick(self, key: object) -> "Dictionaries":
        """Return the dictionaries for version ``key``."""
        labels = self.labels.narrow(
            lambda df: df.where(df[self.version] == key).drop(self.version)
        )
        sizes = {
            (None, field): size
            for (ver, field), size in self.sizes.items()
            if ver == key
        }
        return Dictionaries(labels, sizes)

    def unseen_index(self, field: str) -> Column:
        """Return the index for unseen labels, which is the size of the field's dictionary."""
        sizes = {key: size for (key, name), size in self.sizes.items() if name == field}
        if not self.version or not sizes:
            return F.lit(sizes.get(None, 0))
        by_version = F.map_from_arrays(
            F.lit([str(key) for key in sizes]), F.lit([*sizes.values()])
        )
        size = F.try_element_at(by_version, F.col(self.version).cast("string"))
        return F.coalesce(size, F.lit(0))

    def look_up(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add each field's index column, which is null for an unseen label."""
        version_cols = [self.version] if self.version else []
        for field in fields:
            entries = self.table.where(f"field_name = '{field}'").selectExpr(
                *version_cols,
                f"label_text AS {field}",
                f"label_index AS {index_column(field)}",
            )
            df = Lookup(entries, self.labels.size).join(df, [*version_cols, field])
        return df


def fit_label_dictionaries(
    df: DataFrame,
    fields: Sequence[str],
    weight: str | None = None,
    version: str | None = None,
) -> Dictionaries:
    """Fit a dictionary per field in one pass. The table also holds each label's ``frequency``."""
    version_cols = [version] if version else []
    counts = materialise(
        unpivot_labels(df, fields, *version_cols, f"{weight or '1L'} AS weight")
        .groupBy(*version_cols, "field_name", "label_text")
        .agg(F.sum("weight").alias("frequency"))
    )
    unranked = Dictionaries.of(counts.withColumn("label_index", F.lit(0)), version)
    if unranked.labels.is_small:
        ranked = _rank_labels(
            counts, version_cols, place=F.expr("struct(-frequency, label_text)")
        )
    else:
        block = F.expr("struct(-frequency, left(label_text, 3))")
        ranked = materialise(
            _rank_labels(counts, version_cols, block=block, place=F.col("label_text"))
        )
    return Dictionaries(Lookup(ranked, unranked.labels.size), unranked.sizes, version)


def _rank_labels(
    counts: DataFrame, version_cols: list[str], **sort_keys: Column
) -> DataFrame:
    keyed = counts.withColumns({**sort_keys, "one": F.lit(1)})
    ranked = sum_before(
        keyed, [*version_cols, "field_name"], list(sort_keys), "one", "label_index"
    )
    index = F.col("label_index").cast("int")
    return ranked.select(*version_cols, "field_name", "label_text", index, "frequency")


def index_labels_keep_unseen(
    df: DataFrame, dictionaries: Dictionaries, fields: Sequence[str]
) -> DataFrame:
    """Add index columns and ``unseen_count``, mapping unseen labels to the dictionary size."""
    fallbacks = {
        index_column(field): dictionaries.unseen_index(field) for field in fields
    }
    unseen_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in fallbacks))
    indices = {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
    return dictionaries.look_up(df, fields).withColumns(
        {**indices, "unseen_count": unseen_count}
    )


def index_labels_strict(
    df: DataFrame, dictionaries: Dictionaries, fields: Sequence[str]
) -> DataFrame:
    """Add each field's index column, failing the job on an unseen label."""

    def index_or_raise(field: str) -> Column:
        error_message = F.format_string(f"unseen {field} label: %s", field)
        return F.coalesce(index_column(field), F.raise_error(error_message))

    return dictionaries.look_up(df, fields).withColumns(
        {index_column(field): index_or_raise(field) for field in fields}
    )
