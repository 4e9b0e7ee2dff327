"""Tests that approximate aggregates stay within their stated error bounds."""

import bisect

import pytest

from signalbox.definitions import get_companion_sql
from signalbox.plans import sketches
from tests.support import evaluate, collect_sorted_rows


@pytest.fixture(params=["odd_data", "medium_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_sql = get_companion_sql(
        sketches.approx_distinct_trains, "exact_distinct_trains"
    )

    estimates = collect_sorted_rows(sketches.approx_distinct_trains(spark, folder))

    for actual, expected in zip(
        estimates, collect_sorted_rows(evaluate(exact_sql, folder)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert min(actual[3:]) >= 1
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_high_cardinality_sketch_is_compact_and_accurate(spark):
    documents = spark.range(400_000).selectExpr(
        "'' AS dep_region",
        "timestamp_seconds(0) AS dep_time",
        "string(id) AS train_id",
        "string(id % 300) AS dep_station",
        "string(id % 301) AS arr_station",
    )

    daily_sketches = sketches.daily_sketches(documents)

    assert len(daily_sketches.first().trains) < 20_000
    estimate = sketches.distinct_counts(daily_sketches).first()
    assert (estimate.trains, estimate.routes) == pytest.approx(
        (400_000, 300 * 301), rel=0.03
    )


def test_approx_percentiles_are_within_rank_error(spark, folder):
    exact_sql = get_companion_sql(
        sketches.approx_delay_percentiles, "sorted_monthly_delays"
    )

    estimates = collect_sorted_rows(sketches.approx_delay_percentiles(spark, folder))

    for actual, (*key, delays) in zip(
        estimates, collect_sorted_rows(evaluate(exact_sql, folder)), strict=True
    ):
        assert actual[:3] == (*key, len(delays))
        for estimate, quantile in zip(actual[3:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in delays
            assert (
                bisect.bisect_left(delays, estimate) / len(delays) <= quantile + 0.002
            )
            assert (
                bisect.bisect_right(delays, estimate) / len(delays) >= quantile - 0.002
            )
