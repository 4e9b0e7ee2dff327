"""Tests for the column functions on edge-case and malformed input."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from signalbox.functions import numbers, text, times, wire
from signalbox.operators.feed import parse_fields
from signalbox.schemas import MESSAGE_KEYS, RUN_FIELDS
from signalbox.sources.tables import create_small_table
from tests.support import collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "not-ansi"])
def check(request, spark, setting):
    """Assert that a function of the column ``value`` maps each input to its expected output."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = create_small_table(
            spark, enumerate(cases), f"place int, value {input_type}"
        ).repartition(2)
        outputs = [
            output
            for _, output in collect_sorted_rows(
                input_df.select("place", column_fn("value"))
            )
        ]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_strict_int(check):
    valid = {"+4": 4, "007": 7, "-0": 0, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [None, "", "-", "3.7", " 12", "12\n", "1e2", "12A", "2147483648", "٣"]
    check(numbers.strict_int, valid | dict.fromkeys(invalid))


def test_lenient_int_truncates_toward_zero(check):
    valid = {
        " 12 ": 12,
        "3.7": 3,
        "-3.7": -3,
        "-0.9": 0,
        "6.": 6,
        "2147483647.9": 2**31 - 1,
    }
    invalid = [
        None,
        "",
        ".5",
        "1e2",
        "12A",
        "1.2.3",
        "1.5x",
        "2,5",
        "\t7",
        "2147483648",
    ]
    check(numbers.lenient_int, valid | dict.fromkeys(invalid))


def test_lenient_double_accepts_only_finite_decimals(check):
    valid = {"2.5": 2.5, ".5": 0.5, " 1e2 ": 100.0, "-3.": -3.0, "+1E-1": 0.1}
    invalid = [
        None,
        "",
        ".",
        "2,5",
        "3 min",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "12D",
        "0x1p3",
    ]
    check(numbers.lenient_double, valid | dict.fromkeys(invalid))


def test_feed_time_parsing_rejects_invalid_dates_and_formats(check):
    valid = {
        "03/07/2024 08:00:00": datetime(2024, 7, 3, 8),
        "4/7/2024 9:5:7": datetime(2024, 7, 4, 9, 5, 7),
        "29/2/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1/1/0024 0:0:0": datetime(24, 1, 1),
    }
    invalid = [
        "",
        "31/02/2024 10:00:00",
        "29/2/2023 1:1:1",
        "1/13/2024 1:1:1",
        "0/1/2024 1:1:1",
    ]
    invalid += [
        "1/1/24 1:1:1",
        "1/1/2024",
        "1/1/2024 24:0:0",
        "1/1/2024 1:1:60",
        "1/1/2024 1:1:1\n",
    ]
    check(times.parse_feed_time, valid | dict.fromkeys(invalid))
    check(
        times.feed_day,
        {raw: timestamp.date() for raw, timestamp in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_published_times_use_given_time_zone(check):
    def make_formatter(zone):
        return lambda value: times.format_iso(
            times.to_utc(times.parse_feed_time(value), zone)
        )

    summer_cases = {"03/07/2024 01:30:00": "2024-07-02T23:30:00.000Z"}
    check(
        make_formatter(times.FEED_ZONE),
        summer_cases | {"17/11/2024 11:13:00": "2024-11-17T09:13:00.000Z"},
    )
    check(
        make_formatter("Europe/Rome"),
        summer_cases | {"17/11/2024 11:13:00": "2024-11-17T10:13:00.000Z"},
    )


def test_iso_times_round_trip(check):
    valid = [
        "2024-11-17T09:13:00.007Z",
        "1969-12-31T23:59:59.999Z",
        "2024-11-03T04:00:00.000Z",
    ]
    invalid = [
        "2024-11-17T09:13:00Z",
        "2024-02-30T09:13:00.000Z",
        "2024-11-17T24:00:00.000Z",
        "",
    ]
    cases = {value: value for value in valid} | dict.fromkeys(invalid)
    check(lambda value: times.format_iso(times.parse_iso_time(value)), cases)


def test_service_day_rolls_over_at_local_midnight(check):
    cases = {
        utc(2024, 11, 2, 21, 59, 59, 999999): date(2024, 11, 2),
        utc(2024, 11, 2, 22): date(2024, 11, 3),
    }
    check(times.service_day, cases, "timestamp")
    check(times.snapshot_day, {date(2024, 7, 3): "03_07_2024"}, "date")


def test_true_instant_around_both_dst_transitions(check):
    cases = {
        utc(2024, 10, 27, 0, 30): datetime(2024, 10, 27, 0, 30),
        utc(2024, 10, 27, 1, 0): datetime(2024, 10, 27, 2, 0),
        utc(2024, 3, 31, 0, 30): datetime(2024, 3, 31, 1, 30),
        utc(2024, 3, 31, 1, 0): datetime(2024, 3, 31, 1, 0),
    }
    check(times.true_instant, cases, "timestamp")


def test_text_functions(check):
    check(text.fold_name, {"S. Marìa-2": "SMARA2", "ſß°": "", None: None})
    check(text.ascii_lower, {"ÀBK": "ÀbK"})
    check(
        text.is_cancelled,
        {" CanCelled  ": True, "cancelled\n": False, "": False, None: False},
    )
    check(
        text.note_terms, {"Già GIÀ km12ok, neve/gelo": ["già", "neve", "gelo"], "": []}
    )


def test_csv_fields_match_standard_library(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(field_count)
        ]
        for field_count in rng.choices([9, 10, 10, 12], k=300)
    ]
    records.append(['","' * 50_000] * 10)
    lines = []
    for index, record in enumerate(records):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(record)
        lines.append((index, buffer.getvalue()))

    parsed_df = parse_fields(create_small_table(spark, lines, "place int, line string"))

    expected = [
        (index, len(record), *[*record, None][:10])
        for index, record in enumerate(records)
    ]
    assert (
        collect_sorted_rows(parsed_df.select("place", "field_count", *RUN_FIELDS))
        == expected
    )


def test_decode_event_requires_single_well_formed_json_object(check):
    payload = '{"numTreno":"7"}'
    valid = [payload, f" {payload}\n", "{}"]
    invalid = [
        None,
        "",
        "null",
        "7",
        f"[{payload}]",
        payload[:-1],
        payload + "}",
        payload + "]",
        payload + " x",
    ]
    invalid += [
        payload * 2,
        f"{payload},{payload}",
        "{'numTreno':'7'}",
        '{"numTreno":NaN}',
        '{"a":1,}',
    ]
    invalid += [
        '{"numTreno":"x\t,"categoria":"RL"}',
        '{"numTreno":007}',
        payload + "]}",
    ]
    invalid += [
        payload + '],"x":[1',
        payload + '],"closed":true}',
        payload + ',{"seal":true}]}',
    ]
    invalid += [f'{payload}],"events":[{payload}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda value: wire.decode_event(value).isNotNull(), cases)


def test_decode_event_reads_json_values_as_strings(check):
    values = {
        '"\\u00e8 "': "è ",
        '""': "",
        "null": None,
        "true": "true",
        '{"a":1}': '{"a":1}',
    }
    values |= {number: number for number in ("12", "-3", "2.50", "1e2", "12345678.5")}
    cases = {f'{{"numTreno": {raw}}}': decoded for raw, decoded in values.items()}
    cases |= {'{"NUMTRENO":"1"}': None, '{"inner":{"numTreno":"1"}}': None}
    check(lambda value: wire.decode_event(value)["train_id"], cases)


def test_decode_event_preserves_numeric_literals_in_every_field(check):
    cases = {
        '{"stazPart": 12345678.0}': "12345678.0",
        '{"categoria":1e2}': "1e2",
        '{"provvedimenti" : 1.50}': "1.50",
        '{"ritardoArr":-0}': "-0",
        '{"\\u0072egione":1E+999}': "1E+999",
        '{"categoria":":1","numTreno":2.0,"stazPart":"\\":3","oraPart":[4]}': ':1|2.0|":3|[4]',
    }

    def concat_non_null_fields(value):
        return F.concat_ws(
            "|", *(wire.decode_event(value)[name] for name in MESSAGE_KEYS)
        )

    check(concat_non_null_fields, cases)


def test_encode_event_uses_wire_keys(spark):
    values = ['a "b" \\ è', "", *"0123456789"]
    event_df = create_small_table(
        spark, [values], ", ".join(f"{name} string" for name in MESSAGE_KEYS)
    )

    ((payload,),) = collect_sorted_rows(
        event_df.select(wire.encode_event(F.struct("*")))
    )

    assert json.loads(payload) == dict(zip(MESSAGE_KEYS.values(), values, strict=True))


def test_document_id_avoids_key_concatenation_collisions(spark):
    pairs = [("1", "23"), ("12", "3"), ("", "123"), ("1", "23")]
    keys_df = create_small_table(spark, pairs, "a string, b string")

    assert keys_df.select(wire.document_id("a", "b")).distinct().count() == 3
