"""Serialization helpers for the feed's CSV records and the topic's JSON messages."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName, as_column
from signalbox.schemas import MESSAGE_KEYS

_CSV_CELL = r'("(?:[^"]++|"")*+"|[^,]*+),'
_CSV_QUOTES = r'^"|"\z|(")"'

_HAS_BARE_NUMBER = r'"\s*:\s*-?[0-9]'
# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

_EVENT_FIELDS = ", ".join(f"`{key}`: string" for key in MESSAGE_KEYS.values())
_EVENT_TYPE = f"struct<{_EVENT_FIELDS}>"
# Randomized so that producers cannot spoof the sentinel key.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = (
    f"{_SENTINEL} array<struct<{_EVENT_FIELDS}, {_SENTINEL}: boolean>>, corrupt string"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV record into cells, preserving any enclosing quotes.

    ``from_csv`` is unsuitable because it cannot distinguish an empty last field from a missing one.
    """
    line = as_column(line)
    quoted_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL))
    return F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip a CSV cell's enclosing quotes and unescape doubled quotes. Backslashes are literal."""
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, _CSV_QUOTES, "$1")
    ).otherwise(cell)


def encode_event(event: ColumnOrName) -> Column:
    """Serialize an event struct to UTF-8 JSON, mapping its fields to wire keys by position."""
    return F.to_json(as_column(event).cast(_EVENT_TYPE)).cast("binary")


def payload_to_text(payload: ColumnOrName) -> Column:
    """Cast a binary payload to a string. Unlike ``decode``, this never fails on invalid UTF-8."""
    return as_column(payload).cast("string")


def decode_event(text: ColumnOrName) -> Column:
    """Parse ``text`` into a struct of string fields, or null unless it is exactly one JSON object.

    Spark reformats unquoted numbers, turning ``1e2`` into ``100.0``. The few messages that contain
    them are parsed again with the numbers quoted to preserve the original text.
    """

    def preserve_number_literals(event: Column) -> Column:
        def build_struct(reparsed: Column) -> Column:
            def get_field(key: str) -> Column:
                is_nested = event[key].startswith("{") | event[key].startswith("[")
                return F.when(reparsed.isNull() | is_nested, event[key]).otherwise(
                    reparsed[key]
                )

            return F.struct(
                *(get_field(key).alias(name) for name, key in MESSAGE_KEYS.items())
            )

        quoted_text = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
        reparsed = F.when(
            as_column(text).rlike(_HAS_BARE_NUMBER), _parse_envelope(quoted_text)
        )
        return F.when(event.isNotNull(), _let(reparsed, build_struct))

    return _let(_parse_envelope(text), preserve_number_literals)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_envelope(text: ColumnOrName) -> Column:
    """Parse a single JSON object, returning null if it is malformed or has trailing content.

    Spark ignores anything after the first value, so the text is wrapped in an array whose second
    element must be the sentinel.
    """
    enveloped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return _let(
        F.from_json(enveloped, _ENVELOPE_SCHEMA, _STRICT_JSON), _extract_single_event
    )


def _extract_single_event(envelope: Column) -> Column:
    events = envelope[_SENTINEL]
    return F.when(
        F.get(events, 1)[_SENTINEL] & envelope["corrupt"].isNull(), F.get(events, 0)
    )


def document_id(train_id: ColumnOrName, dep_time: ColumnOrName) -> Column:
    """Hash the train and departure time into a deterministic ID, so a resent run keeps its ID."""
    return F.sha2(F.to_json(F.array(train_id, dep_time)), 256)
