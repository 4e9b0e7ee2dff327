"""Transform topic messages into train runs. All steps are stateless and support streaming."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.numbers import lenient_double, lenient_int
from signalbox.functions.times import DAY, HOUR, to_micros, parse_iso_time
from signalbox.functions.wire import decode_event, payload_to_text
from signalbox.operators.project import drop_incomplete, evaluate_once
from signalbox.schemas import CORE_FIELDS

MAX_EVENT_TIME_SKEW = DAY


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the payload into string columns and add a ``malformed`` flag."""
    decoded = evaluate_once(messages, event=decode_event(payload_to_text("payload")))
    return decoded.selectExpr(
        *messages.columns, "event IS NULL AS malformed", "event.*"
    )


def get_scorable_runs(messages: DataFrame) -> DataFrame:
    """Decode messages and return the runs that can be scored, with numeric fields parsed."""
    return prepare_for_scoring(decode_messages(messages))


def prepare_for_scoring(events: DataFrame) -> DataFrame:
    """Keep events that have all core fields and a parseable train number and departure delay.

    Both values are truncated to whole numbers. Nulls are dropped before parsing, so an arrival
    delay that is present but unparseable becomes null and its run is still scored.
    """
    typed = evaluate_once(
        drop_incomplete(events, CORE_FIELDS),
        train_number=lenient_int("train_id").cast("double"),
        dep_delay=lenient_int("dep_delay").cast("double"),
        arr_delay=lenient_double("arr_delay"),
    )
    return drop_incomplete(typed, ["train_number", "dep_delay"])


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages rejected by ``get_scorable_runs``, with ``reason`` and ``missing_fields``."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in sorted(CORE_FIELDS)
    )
    decoded = decode_messages(messages).withColumn(
        "missing_fields",
        F.expr(f"if(malformed, NULL, nullif(concat_ws(',', {null_checks}), ''))"),
    )
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("missing_fields").isNotNull(), "missing_field")
        .when(lenient_int("train_id").isNull(), "bad_train_id")
        .when(lenient_int("dep_delay").isNull(), "bad_dep_delay")
    )
    checked = decoded.select(
        *messages.columns, reason.alias("reason"), "missing_fields"
    )
    return checked.where("reason IS NOT NULL")


def filter_by_event_time_skew(
    messages: DataFrame, max_skew: timedelta = MAX_EVENT_TIME_SKEW
) -> DataFrame:
    """Decode messages and keep those whose ``dep_time`` is within ``max_skew`` of ``logged_at``.

    This prevents an outlier departure time from advancing the watermark far into the future.
    ``dep_time`` is returned as a timestamp.
    """
    parsed = evaluate_once(
        decode_messages(messages), dep_time=parse_iso_time("dep_time")
    )
    return parsed.where(
        f"abs(unix_micros(dep_time) - unix_micros(logged_at)) <= {to_micros(max_skew)}"
    )


def with_departure_watermark(
    runs: DataFrame, max_skew: timedelta = MAX_EVENT_TIME_SKEW
) -> DataFrame:
    """Set the tightest ``dep_time`` watermark that retains all runs within the allowed skew.

    Assumes runs are read in topic order. The latest departure seen is at most ``max_skew`` ahead of
    the log time, and the next is at most that far behind. An extra hour makes both bounds inclusive.
    """
    return runs.withWatermark(
        "dep_time", f"{(2 * max_skew + HOUR).total_seconds():.0f} seconds"
    )
