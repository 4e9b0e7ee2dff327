"""Parse and validate polled feed lines, and convert them to messages for publishing.

A snapshot is all lines with the same ``polled_at``; snapshots are cumulative within a day. A line
is valid if it has at least the ten run fields and both of its timestamps can be parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import (
    FEED_ZONE,
    feed_day,
    format_iso,
    parse_feed_time,
    to_utc,
)
from signalbox.functions.wire import split_csv_line, encode_event, unquote
from signalbox.operators.dedupe import first_seen
from signalbox.operators.lookup import Lookup
from signalbox.operators.project import evaluate_once
from signalbox.operators.regions import add_region
from signalbox.schemas import MESSAGE_KEYS, RUN_FIELDS, UNKNOWN_REGION
from signalbox.workspace import materialise

FEED_ORDER = ("polled_at", "line_id")
TRAIN_KEY = ("train_id",)
RUN_KEY = ("train_id", "service_day")

VALID_LINE_SCHEMA = (
    "polled_at timestamp, line_id bigint, service_day date, "
    + ", ".join(f"{name} string" for name in RUN_FIELDS)
)
REJECT_SCHEMA = "line_id bigint, polled_at timestamp, line string, reason string"


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the first ten CSV fields as columns. An empty field is ``''``."""
    fields = [
        unquote(F.get("cells", i)).alias(name) for i, name in enumerate(RUN_FIELDS)
    ]
    split = evaluate_once(lines, cells=split_csv_line("line"))
    return split.select(*lines.columns, F.size("cells").alias("field_count"), *fields)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields, ``service_day`` and a rejection ``reason`` (null for valid lines)."""
    parsed = evaluate_once(
        parse_fields(lines),
        service_day=feed_day("dep_time"),
        arr_day=feed_day("arr_time"),
    )
    return parsed.selectExpr(
        *lines.columns,
        *RUN_FIELDS,
        "service_day",
        f"""CASE WHEN field_count < {len(RUN_FIELDS)} THEN 'too_few_fields'
                 WHEN service_day IS NULL THEN 'bad_dep_time'
                 WHEN arr_day IS NULL THEN 'bad_arr_time' END AS reason""",
    )


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated lines into valid lines with parsed fields and rejects with a reason."""
    valid = validated.where("reason IS NULL").select(
        *FEED_ORDER, "service_day", *RUN_FIELDS
    )
    rejects = validated.where("reason IS NOT NULL").select(
        "line_id", "polled_at", "line", "reason"
    )
    return valid, rejects


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid feed lines with their parsed fields and ``service_day``."""
    return split_rejects(validate_lines(lines))[0]


def first_lines_and_rejects(
    lines: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid line per key and all rejects, in one pass over a batch.

    Each reject gets a unique key so deduplication keeps it. Only retained lines are fully parsed.
    """
    keyed = validate_lines(lines).selectExpr(
        *lines.columns,
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in key),
        f"if(reason IS NULL, NULL, struct({', '.join(FEED_ORDER)})) AS reject",
    )
    deduped = first_seen(keyed, [*key, "reject"], FEED_ORDER).select(*lines.columns)
    return split_rejects(validate_lines(materialise(deduped)))


def to_events(
    valid: DataFrame,
    regions: Lookup,
    zone: str = FEED_ZONE,
    unmapped_region: str = UNKNOWN_REGION,
) -> DataFrame:
    """Convert valid lines to events with ISO timestamps in UTC and a region."""
    time_cols = ("dep_time", "arr_time")
    parsed = evaluate_once(
        valid, **{name: to_utc(parse_feed_time(name), zone) for name in time_cols}
    )
    formatted = parsed.withColumns({name: format_iso(name) for name in time_cols})
    return add_region(formatted.select(*valid.columns), regions, unmapped_region)


def add_ingest_timestamp(events: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``ingested_at`` as an ISO string from ``at``, defaulting to the current timestamp."""
    return events.withColumn(
        "ingested_at", format_iso(F.current_timestamp() if at is None else at)
    )


def to_messages(events: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``ingested_at`` and replace event fields with a JSON ``payload``, keeping other columns."""
    payload = encode_event(F.struct(*MESSAGE_KEYS))
    return (
        add_ingest_timestamp(events, at)
        .withColumn("payload", payload)
        .drop(*MESSAGE_KEYS)
    )
