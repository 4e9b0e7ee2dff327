"""End-to-end tests that run CLI commands in sequence, as a user would."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from signalbox.catalog import get_named_queries
from signalbox.cli import build_parser, main
from signalbox.definitions import get_sql_definition
from signalbox.schemas import WIRE_KEYS
from signalbox.sources.indexes import read_index
from signalbox.sources.tables import read_table
from signalbox.workspace import PERSISTENT_DIR_CONFIG_KEY
from tests.odd_tables import read_rows, write_table
from tests.sample_feed import write_landing_files, read_messages
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    evaluate,
    collect_sorted_rows,
)


@pytest.fixture
def signalbox(spark, tmp_path, capsys):
    """Yield a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    write_landing_files(tmp_path)
    runs = [f"RL,{n},ALBORA,,{n % 9},BRENNOVA,,{n % 9 + 2},," for n in range(1, 200)]
    (tmp_path / "history.csv").write_text(
        "\n".join([",".join(WIRE_KEYS.values()), *runs])
    )

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    yield run_command
    spark.conf.unset(PERSISTENT_DIR_CONFIG_KEY)


def test_builds_report_from_raw_files(spark, signalbox, tmp_path):
    signalbox("train --history @history.csv --models @models")
    signalbox(
        "live --once --landing @landing --regions @regions.json --topic @topic"
        " --models @models --index @index --checkpoint @live"
    )
    signalbox("load indexed_runs @index --data @data")

    search_output = signalbox(
        "search --data @data --station torvento --min-arr-delay 1"
    )
    signalbox("run most_delayed_runs --data @data --output @report")

    assert "TORVENTO  ALTO" in search_output and "L`ORSA" not in search_output
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(
        report_df.selectExpr("place", "train_id", "round(prediction)"),
        [(1, "2101", 5.0), (2, "007", 4.0), (3, "580", 1.0)],
    )


def test_scoring_resumes_after_index_compaction(spark, signalbox, tmp_path):
    live_command = (
        "live --once --landing @landing --regions @regions.json --topic @topic"
        " --models @models --index @index --checkpoint @live"
    )
    index_path = str(tmp_path / "index")

    def score_train(train_id):
        line = f"LD,{train_id},ALBORA,04/07/2024 08:00:00,20,BRENNOVA,04/07/2024 08:45:00,25,,"
        (tmp_path / "landing" / f"20240705T10000{train_id}Z.csv").write_text(line)
        signalbox(live_command)

    signalbox("release --history @history.csv --models @models")
    signalbox(live_command)
    score_train(8)
    rows_before = collect_sorted_rows(read_index(spark, index_path))

    replaced_files = signalbox(
        "compact --index @index --output @days --list-replaced"
    ).split()

    assert len(replaced_files) > 1
    assert_rows_equal(read_index(spark, index_path), rows_before)
    assert len(read_index(spark, index_path).inputFiles()) == 2
    for path in replaced_files:
        Path(path).unlink()
    score_train(9)
    assert_rows_equal(
        read_index(spark, index_path).where("train_id != '9'"), rows_before
    )
    assert read_index(spark, index_path).count() == len(rows_before) + 1


def test_builds_all_report_types_from_landing_directory(spark, signalbox, tmp_path):
    audit_command = (
        "audit --landing @landing --regions @regions.json --topic @topic --models @models"
        " --data @data --checkpoint @progress"
    )
    signalbox("release --history @history.csv --models @models")
    signalbox(audit_command)
    line = "LD,9,ALBORA,05/07/2024 08:00:00,20,BRENNOVA,05/07/2024 08:45:00,25,,"
    (tmp_path / "landing" / "20240705T100000Z.csv").write_text(line)

    def run_report(command, *columns):
        name = command.split()[1].strip("-")
        signalbox(f"{command} --output @reports/{name}")
        return spark.read.parquet(str(tmp_path / "reports" / name)).selectExpr(*columns)

    assert_rows_equal(
        run_report(audit_command, "line_count", "published", "indexed"),
        [(7, 5, 3), (4, 2, 2), (1, 1, 1)],
    )
    assert_rows_equal(
        run_report("run ingest_lag --data @data", "sum(messages)", "sum(stamped)"),
        [(8, 8)],
    )
    assert (
        b'"9"'
        in collect_sorted_rows(
            read_table(spark, str(tmp_path / "data"), "run_messages")
        )[-1][-1]
    )
    late_df = run_report(
        "dashboard --index @data/index --min-dep-delay 6", "bucket", "documents"
    )
    assert_rows_equal(late_df, [("LD", 1), ("Zuvaria", 1), ("2024-07-05T06", 1)])
    assert "L`ORSA" in signalbox("search --index @data/index --train-id 580")
    signalbox("load indexed_runs @data/index --data @data")
    routes_df = run_report(
        "run delay_by_route --data @data", "dep_station", "mean_arr_delay"
    )
    assert ("ALBORA", 15.0) in collect_sorted_rows(routes_df)
    signalbox("index-terms --data @data --terms @terms")
    assert_rows_equal(
        run_report("find Torvento alto --terms @terms --rows 1", "place", "hits"),
        [(1, 2)],
    )


def test_raw_files_populate_run_state_and_stored_tables(spark, signalbox, tmp_path):
    signalbox(
        "watch run-state --once --source @landing --output @state --checkpoint @c"
    )
    signalbox("run-state @state --output @states")
    signalbox("store-history --history @history.csv --output @history")
    signalbox("store-regions --regions @regions.json --output @stations")

    states_df, *table_dfs = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("states", "history", "stations")
    )
    assert_rows_equal(
        states_df.where("train_id = '2101'").select("arr_delay", "line_count"),
        [(9, 2), (1, 1)],
    )
    assert [df.count() for df in table_dfs] == [199, 3]


def test_stages_run_as_separate_commands(spark, signalbox, tmp_path):
    signalbox(
        "ingest --once --daily --zone Europe/Rome --landing @landing --regions @regions.json"
        " --topic @topic --checkpoint @ingest"
    )
    signalbox("release --history @history.csv --models @models")
    signalbox(
        "score --once --mode upsert --source @topic --models @models --index @index"
        " --checkpoint @score"
    )
    signalbox(
        "refill --zone Europe/Rome --landing @landing --regions @regions.json --models @models"
        " --index @index"
    )
    signalbox(
        "watch dead-letters --once --source @topic --output @dead --checkpoint @watch"
    )

    assert len(read_messages(tmp_path / "topic")) == 8
    assert read_index(spark, str(tmp_path / "index")).count() == 6
    reasons_df = spark.read.parquet(str(tmp_path / "dead")).select("reason")
    assert_rows_equal(reasons_df, [("bad_dep_delay",), ("bad_train_id",)])


def test_labels_backfill_with_saved_clustering(spark, signalbox, tmp_path):
    signalbox(
        "backfill --landing @landing --regions @regions.json --target @days --quarantine @q"
    )
    signalbox("cluster --history @history.csv --clustering @clustering")
    signalbox(
        "label --once --source @days --clustering @clustering --output @out --checkpoint @c"
    )

    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("new_trains_per_poll", "feed_lines"),
        ("stream_disruption_sessions", "run_messages"),
    ],
)
def test_query_resumes_from_persisted_state(
    spark, signalbox, odd_data, tmp_path, name, table
):
    """The first half of the input is removed before the second run."""
    rows = read_rows(odd_data, table)
    cutoff = datetime(2024, 11, 5, tzinfo=UTC)
    batches = [row for row in rows if row[1] < cutoff], [
        row for row in rows if row[1] >= cutoff
    ]

    for batch_id, batch in enumerate(batches):
        write_table(tmp_path / "data", table, [], part="0")
        write_table(tmp_path / "data", table, batch, part=str(batch_id))
        signalbox(f"run {name} --data @data --keep @kept --output @result-{batch_id}")

    expected = evaluate(get_sql_definition(get_named_queries()[name]), odd_data)
    assert_tables_equal(spark.read.parquet(str(tmp_path / "result-1")), expected)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("watch archive --source @typo --output @o", "PATH_NOT_FOUND"),
        ("score --source @landing --models @typo --index @i", "no such model"),
        ("ingest --landing @landing --regions @typo --topic @t", "PATH_NOT_FOUND"),
    ],
)
def test_invalid_path_exits_with_error_message(signalbox, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        signalbox(f"{line} --once --checkpoint @c")


def test_ingest_trigger_interval_defaults_to_two_minutes():
    command = "ingest --landing a --regions b --topic c --checkpoint d"

    assert build_parser().parse_args(command.split()).every == "120 seconds"


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)
