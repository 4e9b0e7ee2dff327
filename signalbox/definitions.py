"""Reference SQL definitions of the named queries, written for DuckDB.

Each definition is stored in the ``sql`` directory next to its query's module. Definitions favour
clarity over scalability and share no code with the Spark jobs, so tests use them to validate each
job's output. They may reference the input tables and the CTEs below.
"""

import inspect
import re
from pathlib import Path

from signalbox.catalog import Query


def _strict_int_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN try_cast({column} AS int) END"


def _lenient_int_sql(column: str) -> str:
    return f"try_cast(regexp_extract({column}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS int)"


def _number_sql(column: str) -> str:
    pattern = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"try_cast(trim({column}) AS double)"
    return f"CASE WHEN regexp_full_match({column}, {pattern}) AND isfinite({value}) THEN {value} END"


def _feed_time_sql(column: str) -> str:
    pattern = r"'\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?'"
    value = f"try_strptime({column}, '%d/%m/%Y %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({column}, {pattern}) THEN {value} END"


def _iso_time_sql(column: str) -> str:
    pattern = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z'"
    value = f"try_strptime({column}, '%Y-%m-%dT%H:%M:%S.%gZ')"
    return f"CASE WHEN regexp_full_match({column}, {pattern}) THEN {value} END"


def _rank_join_sql(table: str, *columns: str) -> str:
    joins = " ".join(
        f"""JOIN (SELECT {column},
                         row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS {column}_index
                  FROM {table} GROUP BY {column}) USING ({column})"""
        for column in columns
    )
    return f"SELECT * FROM {table} {joins}"


def _prediction_sql(table: str) -> str:
    def weighted_index_sql(column: str) -> str:
        labels_clause = f"FROM model_labels l WHERE l.model_id = m.model_id AND field_name = '{column}'"
        return f"""w_{column} * coalesce((SELECT label_index {labels_clause} AND label_text = r.{column}),
                                        (SELECT count(*) {labels_clause}))"""

    categorical_terms = " + ".join(
        map(weighted_index_sql, ("dep_station", "arr_station", "category"))
    )
    return f"""
        SELECT r.*, m.model_id, m.model_id = (SELECT max(model_id) FROM delay_models) AS is_newest,
               intercept + w_train_number * train_number + w_dep_delay * dep_delay + {categorical_terms}
                   AS prediction
        FROM {table} r, delay_models m"""


# Each CTE may reference earlier ones. Instants are stored as timezone-naive UTC timestamps.
CTES = {
    "regions": """
        SELECT station, region_name FROM station_regions
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY station) AND region_name IS NOT NULL""",
    "split_lines": """
        SELECT line_id, make_timestamp(epoch_us(polled_at)) AS polled_at, line,
               len(f) AS field_count, f[1] AS category, f[2] AS train_id, f[3] AS dep_station,
               f[4] AS dep_time, f[5] AS dep_delay, f[6] AS arr_station, f[7] AS arr_time,
               f[8] AS arr_delay, f[9] AS measures, f[10] AS variations
        FROM (SELECT *, [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
                         FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                        AS f
              FROM feed_lines)""",
    "timed_lines": f"""
        SELECT *, {_feed_time_sql("dep_time")} AS dep_clock, {_feed_time_sql("arr_time")} AS arr_clock
        FROM split_lines""",
    "valid_feed": f"""
        SELECT *, dep_clock::date AS service_day, {_lenient_int_sql("train_id")} AS loose_train,
               {_lenient_int_sql("dep_delay")} AS loose_dep, {_lenient_int_sql("arr_delay")} AS loose_arr,
               {_number_sql("arr_delay")} AS number_arr,
               row_number() OVER (PARTITION BY train_id ORDER BY polled_at, line_id) = 1
                   AS first_of_train,
               row_number() OVER run = 1 AS first_of_run,
               lead(line_id) OVER run IS NULL AS last_of_run
        FROM timed_lines
        WHERE field_count >= 10 AND dep_clock IS NOT NULL AND arr_clock IS NOT NULL
        WINDOW run AS (PARTITION BY train_id, dep_clock::date ORDER BY polled_at, line_id)""",
    "run_sightings": """
        SELECT * FROM valid_feed
        QUALIFY line_id = min(line_id) OVER (PARTITION BY train_id, service_day, polled_at)""",
    "feed_events": """
        SELECT v.* REPLACE (
                   strftime(dep_clock - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS dep_time,
                   strftime(arr_clock - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS arr_time),
               coalesce(region_name, 'unkown') AS dep_region
        FROM valid_feed v LEFT JOIN regions ON station = dep_station""",
    "scorable_events": """
        SELECT * REPLACE (loose_dep::double AS dep_delay, number_arr AS arr_delay),
               loose_train::double AS train_number
        FROM feed_events WHERE loose_train IS NOT NULL AND loose_dep IS NOT NULL""",
    "scored_events": _prediction_sql("scorable_events"),
    "decoded": """
        SELECT msg_offset, make_timestamp(epoch_us(logged_at)) AS logged_at, j IS NULL AS malformed,
               j ->> 'categoria' AS category, j ->> 'numTreno' AS train_id,
               j ->> 'stazPart' AS dep_station, j ->> 'oraPart' AS dep_time,
               j ->> 'ritardoPart' AS dep_delay, j ->> 'stazArr' AS arr_station,
               j ->> 'oraArr' AS arr_time, j ->> 'ritardoArr' AS arr_delay,
               j ->> 'provvedimenti' AS measures, j ->> 'variazioni' AS variations,
               j ->> 'regione' AS dep_region, j ->> '@timestamp' AS stamp
        FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS j
              FROM (SELECT *, try(decode(payload)) AS body FROM run_messages))""",
    "topic": f"""
        SELECT *, {_lenient_int_sql("train_id")} AS loose_train, {_lenient_int_sql("dep_delay")} AS loose_dep,
               {_lenient_int_sql("arr_delay")} AS loose_arr, {_number_sql("arr_delay")} AS number_arr,
               {_iso_time_sql("dep_time")} AS departs, {_iso_time_sql("stamp")} AS ingested_at,
               category || train_id || dep_station || dep_time || dep_delay || arr_station
                   || arr_time || arr_delay || dep_region IS NOT NULL AS has_core_fields
        FROM decoded""",
    "timely": """
        SELECT * FROM topic
        WHERE departs BETWEEN logged_at - INTERVAL 24 HOUR AND logged_at + INTERVAL 24 HOUR""",
    "scorable": """
        SELECT * REPLACE (loose_dep::double AS dep_delay, number_arr AS arr_delay),
               loose_train::double AS train_number
        FROM topic WHERE has_core_fields AND loose_train IS NOT NULL AND loose_dep IS NOT NULL""",
    "scored_topic": _prediction_sql("scorable"),
    "history": f"""
        SELECT *, {_feed_time_sql("dep_time")} AS dep_clock, dep_clock::date AS service_day,
               {_strict_int_sql("train_id")} AS strict_train, {_strict_int_sql("dep_delay")} AS strict_dep,
               {_strict_int_sql("arr_delay")} AS strict_arr, {_lenient_int_sql("train_id")} AS loose_train,
               {_lenient_int_sql("dep_delay")} AS loose_dep, {_lenient_int_sql("arr_delay")} AS loose_arr,
               coalesce(lower(trim(measures, ' ')) = 'cancelled', false) AS is_cancelled
        FROM run_history""",
    "history_cells": f"""
        SELECT column_name, nullif(cell, '') AS cell, {_strict_int_sql("cell")} AS strict_value,
               {_lenient_int_sql("cell")} AS loose_value, {_number_sql("cell")} AS number_value,
               {_feed_time_sql("cell")} AS time_value
        FROM run_history
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))""",
    "history_runs": """
        SELECT * FROM history WHERE train_id != '' AND service_day IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY train_id, service_day)""",
    "predictable": """
        SELECT row_id, service_day, category, dep_station, arr_station,
               strict_train AS train_number, strict_dep AS dep_delay, strict_arr AS arr_delay
        FROM history
        WHERE category != '' AND dep_station != '' AND arr_station != ''
          AND strict_train IS NOT NULL AND strict_dep IS NOT NULL""",
    "scored_history": _prediction_sql("predictable"),
    "usable": "SELECT * FROM predictable WHERE arr_delay IS NOT NULL",
    "encoded": _rank_join_sql("usable", "dep_station", "arr_station", "category"),
    "clusterable": """
        SELECT row_id, dep_station, arr_station,
               loose_train AS train_number, loose_dep AS dep_delay, loose_arr AS arr_delay
        FROM history
        WHERE dep_station != '' AND arr_station != ''
          AND loose_train IS NOT NULL AND loose_dep IS NOT NULL AND loose_arr IS NOT NULL""",
    "ranked_clusterable": _rank_join_sql("clusterable", "dep_station", "arr_station"),
    "divisors": """
        SELECT [stddev_samp(train_number), stddev_samp(arr_delay), stddev_samp(dep_delay),
                stddev_samp(dep_station_index), stddev_samp(arr_station_index)] AS sd
        FROM ranked_clusterable""",
    "points": """
        SELECT r.*, list_transform(
                   [train_number, arr_delay, dep_delay, dep_station_index, arr_station_index],
                   lambda x, i: CASE WHEN sd[i] > 0 THEN x / sd[i] ELSE 0 END) AS point
        FROM ranked_clusterable r, divisors""",
    "centres": """
        SELECT cluster_id,
               [c_train_number, c_arr_delay, c_dep_delay, c_dep_station, c_arr_station] AS centre
        FROM saved_centres""",
    "assigned": """
        SELECT *, list_distance(point, centre) AS distance FROM points, centres
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster_id) = 1""",
    "docs": """
        SELECT *, (dep_time + INTERVAL 2 HOUR)::date AS service_day
        FROM (SELECT * REPLACE (make_timestamp(epoch_us(dep_time)) AS dep_time,
                                make_timestamp(epoch_us(arr_time)) AS arr_time)
              FROM indexed_runs)""",
    "newest_docs": """
        SELECT * FROM docs QUALIFY doc_id = max(doc_id) OVER (PARTITION BY train_id, dep_time)""",
}


def prepend_ctes(sql: str) -> str:
    """Prepend the CTEs that ``sql`` depends on to produce a self-contained statement."""
    required_ctes: list[str] = []
    for name, body in reversed(CTES.items()):
        if any(
            re.search(rf"\b{name}\b", fragment) for fragment in (sql, *required_ctes)
        ):
            required_ctes.insert(0, f"{name} AS ({body})")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM (\n{sql}\n)"
        if required_ctes
        else sql
    )


def get_sql_definition(query: Query) -> str | None:
    """Return a query's reference SQL, or None if its result cannot be expressed exactly in SQL."""
    return get_companion_sql(query, query.__name__)


def get_companion_sql(query: Query, name: str) -> str | None:
    """Load a query's named companion SQL if present, e.g. the exact version of an approximation."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
