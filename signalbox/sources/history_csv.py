"""Read and write run history as CSV files with the wire keys as headers.

Files may start with a ``row_id`` column. Without one, rows are numbered in file order, so that a
correction appended later still counts as the newer row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from signalbox.schemas import RUN_FIELDS, WIRE_KEYS
from signalbox.sources.files import Folder
from signalbox.sources.positions import number_rows, with_file_split

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FIELD_NAMES = {key: name for name, key in WIRE_KEYS.items()}

_NUMERIC_KEYS = {WIRE_KEYS[name] for name in ("train_id", "dep_delay", "arr_delay")}


def read_history(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read history with the declared schema, failing on any file with a mismatched header.

    Fields are read as strings and cast later, so a malformed value does not affect other fields.
    Set ``multiline`` if values contain line breaks; files then cannot be split across tasks.
    """
    reader = _csv_reader(spark, multiline)
    return _read(reader, path, reader.csv(path).columns, {})


def read_history_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read history with schema inference, which requires an extra pass.

    Only integer types inferred for the train number and delays are accepted. Any other inferred
    type would alter the data: a station named ``007`` would become 7 and ``1e2`` would become 100.
    """
    inferred_df = _csv_reader(spark, multiline).csv(path, inferSchema=True)
    integer_types = {
        key: dtype for key, dtype in inferred_df.dtypes if dtype in ("int", "bigint")
    }
    column_types = {
        key: dtype for key, dtype in integer_types.items() if key in _NUMERIC_KEYS
    }
    return _read(_csv_reader(spark, multiline), path, inferred_df.columns, column_types)


def write_history(runs: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write runs as CSV with the wire keys as headers.

    If ``folders`` lists partition columns, only the partitions present in ``runs`` are overwritten.
    """
    Folder(runs.sparkSession, path).require_replaceable()
    writer = runs.withColumnsRenamed(WIRE_KEYS).write.partitionBy(*folders)
    writer.options(**CSV_DIALECT, emptyValue="", partitionOverwriteMode="dynamic").csv(
        path, mode="overwrite"
    )


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **CSV_DIALECT, multiLine=multiline, recursiveFileLookup=True
    )


def _read(
    reader: DataFrameReader, path: str, header: list[str], column_types: dict[str, str]
) -> DataFrame:
    has_row_id = header[:1] == ["row_id"]
    columns = [f"{key} {column_types.get(key, 'string')}" for key in FIELD_NAMES]
    schema = ", ".join(["row_id bigint", *columns] if has_row_id else columns)
    df = reader.csv(path, schema=schema, enforceSchema=False)
    if not has_row_id:
        df = number_rows(with_file_split(df), "row_id")
    return df.withColumnsRenamed(FIELD_NAMES).select("row_id", *RUN_FIELDS)
