"""Typed views of the history table, whose raw fields are all strings."""

from pyspark.sql import Column, DataFrame

from signalbox.functions.numbers import lenient_int, strict_int
from signalbox.functions.times import feed_day
from signalbox.operators.dedupe import last_seen
from signalbox.operators.feed import RUN_KEY
from signalbox.operators.project import drop_blank, drop_incomplete, evaluate_once

ROUTE_KEY = ("dep_station", "arr_station")
LABEL_FIELDS = (*ROUTE_KEY, "category")
NUMERIC_FIELDS = ("train_number", "dep_delay", "arr_delay")


def with_strict_numbers(history: DataFrame) -> DataFrame:
    """Add ``train_number`` and parse both delays; anything but a plain integer becomes null."""
    return evaluate_once(
        history,
        train_number=strict_int("train_id"),
        dep_delay=strict_int("dep_delay"),
        arr_delay=strict_int("arr_delay"),
    )


def get_scorable_rows(history: DataFrame) -> DataFrame:
    """Return typed rows with all delay model features. The arrival delay may be null."""
    typed = with_strict_numbers(drop_blank(history, LABEL_FIELDS))
    return drop_incomplete(typed, ["train_number", "dep_delay"])


def get_training_rows(history: DataFrame) -> DataFrame:
    """Return typed rows with all delay model features and the target. Duplicates are kept."""
    return drop_incomplete(get_scorable_rows(history), ["arr_delay"])


def get_clustering_rows(runs: DataFrame) -> DataFrame:
    """Return typed rows with both stations, a train number and both delays, truncating decimals."""
    typed = evaluate_once(
        drop_blank(runs, ROUTE_KEY),
        train_number=lenient_int("train_id"),
        dep_delay=lenient_int("dep_delay"),
        arr_delay=lenient_int("arr_delay"),
    )
    return drop_incomplete(typed, NUMERIC_FIELDS)


def get_rows_with_service_day(history: DataFrame) -> DataFrame:
    """Return rows with a parseable departure time, adding its date as ``service_day``."""
    return evaluate_once(history, service_day=feed_day("dep_time")).where(
        "service_day IS NOT NULL"
    )


def get_rows_with_arr_delay(history: DataFrame) -> DataFrame:
    """Return rows with a parseable arrival delay, truncated to whole minutes."""
    return evaluate_once(history, arr_delay=lenient_int("arr_delay")).where(
        "arr_delay IS NOT NULL"
    )


def get_latest_runs(
    history: DataFrame, wide: bool = False, **columns: Column
) -> DataFrame:
    """Return ``columns`` of the latest row per train and service day, so corrections take priority.

    For ``wide``, see ``last_seen``.
    """
    projected = get_rows_with_service_day(drop_blank(history, ["train_id"])).select(
        *RUN_KEY, "row_id", *(value.alias(name) for name, value in columns.items())
    )
    return last_seen(projected, RUN_KEY, ["row_id"], wide).drop("row_id")
