"""Tests for the rows and options that jobs pass to the Kafka and Elasticsearch connectors.

The connectors are replaced by a fake data source that records rows and options in files.
"""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import datasource

from signalbox.models.store import ModelStore
from signalbox.operators.documents import to_indexed_runs
from signalbox.plans.search import RunFilter, search_panels
from signalbox.schemas import DOCUMENT_KEYS, SCORED_SCHEMA
from signalbox.sources import search_index, topics
from signalbox.sources.indexes import read_index, make_upserter
from signalbox.sources.tables import create_small_table, stream_table
from signalbox.streaming import scoring
from signalbox.streaming.ingest import FeedConfig, start_ingest
from signalbox.streaming.runner import Schedule
from tests.odd_tables import make_run_message, write_table
from tests.sample_feed import write_landing_files
from tests.support import assert_rows_equal, collect_sorted_rows

NOON = datetime(2024, 11, 20, 12, tzinfo=UTC)
KAFKA_TOPIC_URI = (
    "kafka://one.invalid:9092,two.invalid:9092/runs?kafka.security.protocol=SSL"
)
ES_INDEX_URI = "es://search.invalid/runs?es.net.ssl=true"
RESENT_MESSAGES = [
    make_run_message(1, NOON, NOON, arr_delay="3"),
    make_run_message(2, NOON, NOON, arr_delay="8"),
]


@pytest.fixture
def sent(spark, tmp_path, monkeypatch):
    """Register the fake data source and return a function that reads its captured options and rows."""
    capture_dir = tmp_path / "sent"
    format_name = f"stand_in_{uuid.uuid4().hex}"
    capture_dir.mkdir()
    records = [(0, *row) for row in RESENT_MESSAGES]
    document_schema = search_index.to_documents(
        create_small_table(spark, [], SCORED_SCHEMA)
    ).schema

    def capture_rows(rows):
        Path(capture_dir, f"{uuid.uuid4()}.rows").write_text(
            json.dumps(
                [row.asDict() for row in rows],
                default=lambda value: bytes(value).decode(),
            )
        )
        return datasource.WriterCommitMessage()

    class FakeWriter(datasource.DataSourceWriter):
        write = staticmethod(capture_rows)

    class FakeStreamWriter(datasource.DataSourceStreamWriter):
        write = staticmethod(capture_rows)

    class FakeStreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["next"] : end["next"]])

    class FakeDocumentReader(datasource.DataSourceReader):
        def read(self, partition):
            for file in Path(capture_dir).glob("*.rows"):
                yield from (tuple(row.values()) for row in json.loads(file.read_text()))

    class FakeDataSource(datasource.DataSource):
        def __init__(self, options):
            super().__init__(options)
            Path(capture_dir, "options").write_text(json.dumps(dict(options)))

        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            if "es.resource" in self.options:
                return document_schema
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def reader(self, schema):
            return FakeDocumentReader()

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            return FakeWriter()

        def streamWriter(self, schema, overwrite):
            return FakeStreamWriter()

    spark.dataSource.register(FakeDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", format_name)
    monkeypatch.setattr(search_index, "INDEX_FORMAT", format_name)

    def read_captured_data() -> tuple[dict, list[dict]]:
        rows = [
            row
            for file in capture_dir.glob("*.rows")
            for row in json.loads(file.read_text())
        ]
        return json.loads((capture_dir / "options").read_text()), rows

    return read_captured_data


@pytest.fixture
def index_with(spark, odd_data, tmp_path, sent):
    """Return a function that scores and indexes a run sent twice, using a model or model store."""

    def run_scoring(start_job, load=ModelStore.load):
        write_table(tmp_path, "run_messages", RESENT_MESSAGES)
        messages_df = stream_table(spark, str(tmp_path), "run_messages")
        model_or_store = load(ModelStore(spark, odd_data))
        start_job(
            messages_df,
            model_or_store,
            ES_INDEX_URI,
            Schedule(str(tmp_path / "checkpoint")),
        ).wait()
        return sent()

    return run_scoring


def test_ingest_publishes_json_messages_without_keys(spark, tmp_path, sent):
    feed_config = FeedConfig(
        write_landing_files(tmp_path),
        str(tmp_path / "regions.json"),
        str(tmp_path / "state"),
    )

    start_ingest(
        spark,
        feed_config,
        topics.open_topic(KAFKA_TOPIC_URI),
        Schedule(str(tmp_path / "progress")),
    ).wait()

    options, records = sent()
    assert options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    assert (options["topic"], options["kafka.security.protocol"]) == ("runs", "SSL")
    assert {key for record in records for key in record} == {"value"}
    assert (
        len({json.loads(record["value"])["numTreno"] for record in records})
        == len(records)
        == 7
    )


def test_reads_from_earliest_offset_without_failing_on_data_loss(
    spark, odd_data, tmp_path, sent
):
    messages_df = topics.stream_messages(spark, KAFKA_TOPIC_URI)
    model = ModelStore(spark, odd_data).load()

    job = scoring.start_scoring(
        messages_df, model, str(tmp_path / "i"), Schedule(str(tmp_path / "c"))
    )

    earlier, later = collect_sorted_rows(job.result().select("msg_offset", "arr_delay"))
    assert earlier[0] < later[0] and (earlier[1], later[1]) == (3.0, 8.0)
    options, _ = sent()
    assert (options["startingoffsets"], options["failondataloss"]) == (
        "earliest",
        "false",
    )


def test_appended_documents_have_wire_keys_and_no_id(index_with):
    options, documents = index_with(scoring.start_scoring)

    assert {"es.nodes": "search.invalid", "es.port": "9200"}.items() < options.items()
    assert options["es.net.ssl"] == "true"
    assert options["es.resource"] == "runs" and "es.mapping.id" not in options
    assert [list(document) for document in documents] == [
        list(DOCUMENT_KEYS.values())
    ] * 2
    assert (documents[0]["numTreno"], documents[0]["Id_treno"]) == (1.0, "1")


def test_upsert_writes_latest_document_with_id_and_version(index_with):
    options, (document,) = index_with(scoring.start_keyed_scoring)

    assert options["es.mapping.id"] in document
    assert document["ritardoArr"] == 8
    assert document[options["es.mapping.version"]] == 2
    assert options["es.mapping.version.type"] == "external_gte"


def test_index_is_searchable_through_connector(spark, index_with):
    index_with(scoring.start_scoring)

    panels_df = search_panels(
        read_index(spark, ES_INDEX_URI), {"late": RunFilter(min_arr_delay=5)}
    )

    expected_buckets = [("Zuvaria", 8.0), ("RL", 8.0), ("2024-11-20T12", 8.0)]
    assert_rows_equal(panels_df.select("bucket", "mean_arr_delay"), expected_buckets)


def test_rollover_documents_include_model_id(index_with):
    _, documents = index_with(scoring.start_rollover_scoring, load=lambda store: store)

    assert [document["model_id"] for document in documents] == [5, 5]


def test_upsert_keeps_latest_message_across_kafka_partitions(spark, odd_data, tmp_path):
    messages = [
        (1, 900, -3, "2"),
        (0, 5, 0, "7"),
        (1, 5, 0, "8"),
        (0, 6, 3, "30"),
        (0, 7, 3, "40"),
    ]
    rows = [
        (
            partition,
            *make_run_message(
                offset, NOON + timedelta(hours=hours), NOON, arr_delay=delay
            ),
        )
        for partition, offset, hours, delay in messages
    ]
    rows.append((2, *make_run_message(1, NOON, NOON, train_id="2", arr_time="soon")))
    records_df = create_small_table(
        spark, rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    model = ModelStore(spark, odd_data).load()
    index_path = str(tmp_path / "index")
    scored_df = scoring.score_messages(topics.from_kafka_records(records_df), model)

    make_upserter(spark, index_path)(scored_df)
    documents_df, invalid_time_df = to_indexed_runs(scored_df)

    assert scored_df.select("msg_offset").distinct().count() == len(rows)
    assert_rows_equal(
        read_index(spark, index_path).select("train_id", "arr_delay"),
        [("1", 40.0), ("2", 0.0)],
    )
    sorted_documents = collect_sorted_rows(documents_df.select("doc_id", "arr_delay"))
    assert [delay for _, delay in sorted_documents] == [2, 7, 8, 30, 40]
    assert_rows_equal(invalid_time_df.select("arr_time"), [("soon",)])


def test_rejects_incomplete_uris():
    assert topics.open_topic("/data/topic") == topics.FolderTopic("/data/topic")
    with pytest.raises(ValueError):
        topics.open_topic("kafka://one.invalid:9092")
    with pytest.raises(ValueError):
        search_index.SearchIndex.at("es://search.invalid")
