"""Field names, wire keys and table schemas.

A run is one journey of a train from its origin to its destination. Departure and arrival times
are scheduled times; delays are in minutes and may be negative.
"""

# Run fields in file order, mapped to their keys in CSV headers and JSON messages.
WIRE_KEYS = {
    "category": "categoria",
    "train_id": "numTreno",
    "dep_station": "stazPart",
    "dep_time": "oraPart",
    "dep_delay": "ritardoPart",
    "arr_station": "stazArr",
    "arr_time": "oraArr",
    "arr_delay": "ritardoArr",
    "measures": "provvedimenti",
    "variations": "variazioni",
}
RUN_FIELDS = tuple(WIRE_KEYS)

# Messages also include the departure region and the ingest timestamp.
MESSAGE_KEYS = {**WIRE_KEYS, "dep_region": "regione", "ingested_at": "@timestamp"}

# Fields required to score a message.
CORE_FIELDS = (*RUN_FIELDS[:8], "dep_region")

# Columns of a scored run, mapped to their keys in the search index.
DOCUMENT_KEYS = {
    "category": "categoria",
    "dep_region": "regione",
    "train_number": "numTreno",
    "dep_station": "stazPart",
    "dep_delay": "ritardoPart",
    "arr_station": "stazArr",
    "arr_delay": "ritardoArr",
    "prediction": "prediction",
    "dep_time": "oraPart",
    "arr_time": "oraArr",
    "train_id": "Id_treno",
}
SCORED_SCHEMA = (
    "msg_offset bigint, category string, dep_region string, train_number double, "
    "dep_station string, dep_delay double, arr_station string, arr_delay double, "
    "prediction double, dep_time string, arr_time string, train_id string"
)

# Default region for unmapped stations. The misspelling matches existing messages and dashboards.
UNKNOWN_REGION = "unkown"

# A train is late when its delay is above this many minutes.
LATE_MINUTES = 5

TABLE_SCHEMAS = {
    "run_history": "row_id bigint, "
    + ", ".join(f"{name} string" for name in RUN_FIELDS),
    "feed_lines": "line_id bigint, polled_at timestamp, line string",
    "run_messages": "msg_offset bigint, logged_at timestamp, payload binary",
    "indexed_runs": (
        "doc_id bigint, category string, dep_region string, train_number double, "
        "dep_station string, dep_delay double, arr_station string, arr_delay double, "
        "prediction double, dep_time timestamp, arr_time timestamp, train_id string"
    ),
    "station_regions": "entry_no bigint, station string, region_name string",
    "delay_models": (
        "model_id bigint, saved_at timestamp, intercept double, w_train_number double, "
        "w_dep_delay double, w_dep_station double, w_arr_station double, w_category double"
    ),
    "model_labels": "model_id bigint, field_name string, label_text string, label_index int",
    "saved_centres": (
        "cluster_id bigint, c_train_number double, c_arr_delay double, c_dep_delay double, "
        "c_dep_station double, c_arr_station double"
    ),
}
