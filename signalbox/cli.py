"""Command-line interface: parse arguments and run the selected job."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from signalbox.catalog import get_named_queries
from signalbox.functions.times import FEED_ZONE, RAILWAY_ZONE
from signalbox.models.clustering import Clustering
from signalbox.models.features import EmptyTrainingDataError, IncompatibleModelError
from signalbox.models.linear import DEFAULT_PENALTY, Penalty
from signalbox.models.store import ModelStore, ModelNotFoundError, import_mllib_model
from signalbox.operators.documents import to_indexed_runs, with_typed_times
from signalbox.operators.regions import build_region_lookup
from signalbox.plans.batch_scoring import backfill_index
from signalbox.plans.clusters import cluster_history, import_clustering
from signalbox.plans.history_tables import store_history
from signalbox.plans.ingest import backfill
from signalbox.plans.search import RunFilter, run_searches, search_panels
from signalbox.plans.stations import store_region_map
from signalbox.plans.text_search import InvertedIndex
from signalbox.plans.training import release_model, train_with_holdout
from signalbox.schemas import TABLE_SCHEMAS, UNKNOWN_REGION
from signalbox.session import build_session
from signalbox.sources.appended import TARGET_FILE_BYTES
from signalbox.sources.history_csv import read_history, read_history_inferred
from signalbox.sources.indexes import open_append_only_index, read_index
from signalbox.sources.region_map import read_region_map
from signalbox.sources.revisions import RevisionTable
from signalbox.sources.search_index import INDEX_SCHEME
from signalbox.sources.snapshots import read_snapshots, stream_feed_lines
from signalbox.sources.tables import (
    BATCH_BYTES_SETTING,
    read_table,
    overwrite_table,
    stream_parquet,
    table_path,
)
from signalbox.sources.topics import ConsolePublisher, open_topic, stream_messages
from signalbox.streaming import (
    alerts,
    archive,
    feed_state,
    monitors,
    promotion,
    scoring,
)
from signalbox.streaming.audit import run_and_audit
from signalbox.streaming.ingest import (
    POLL_INTERVAL,
    FeedConfig,
    start_ingest,
    start_live_system,
)
from signalbox.streaming.runner import Schedule
from signalbox.workspace import PERSISTENT_DIR_CONFIG_KEY

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_DEFAULT_TRIGGER_INTERVAL = "0 seconds"
_TOPIC_HELP = "kafka://host:port/name, or a folder of JSON lines"
_SOURCE_HELP = f"{_TOPIC_HELP}, or a table of messages ending in .parquet"
_INDEX_HELP = "es://host:port/name, or the folder of a Parquet table"
_LOADABLE_TABLES = (
    "run_history",
    "feed_lines",
    "station_regions",
    "run_messages",
    "indexed_runs",
)

_TOPIC_MONITORS = {
    "archive": archive.start_archive,
    "dead-letters": archive.start_dead_letters,
    "timeline": monitors.start_delay_timeline,
    "station-alerts": alerts.start_station_alerts,
    "episodes": alerts.start_disruption_episodes,
    "repeat-late": alerts.start_repeat_late_alerts,
}
_FEED_MONITORS = {
    "daily-first-seen": feed_state.start_daily_first_seen,
    "run-state": feed_state.start_run_state,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("signalbox").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in get_named_queries().items():
            summary, _, details = inspect.getdoc(query).partition("\n\n")
            print(f"{name:30}{summary}")
            if args.long:
                print(textwrap.indent(details, " " * 30))
        return
    try:
        batch_bytes = getattr(args, "batch_bytes", None)
        spark_conf = {BATCH_BYTES_SETTING: batch_bytes} if batch_bytes else {}
        args.job(build_session(f"signalbox {args.command}", spark_conf), args)
    except (
        AnalysisException,
        FileExistsError,
        ModelNotFoundError,
        EmptyTrainingDataError,
        IncompatibleModelError,
    ) as error:
        raise SystemExit(f"signalbox {args.command}: {error}") from error


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Publish a message for each new train in the incoming snapshots."""
    start_ingest(
        spark,
        _build_feed(args),
        open_topic(args.topic),
        _build_schedule(args),
        args.echo,
    ).wait()


def _live(spark: SparkSession, args: Arguments) -> None:
    """Run ingestion and scoring together, from snapshots to the index."""
    topic = open_topic(args.topic)
    model = ModelStore(spark, args.models).load()
    feed = _build_feed(args)
    schedule = _build_schedule(args)
    start_live_system(spark, feed, topic, model, args.index, schedule, args.echo).wait()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill messages from historical snapshots, one per train and day."""
    regions = build_region_lookup(read_region_map(spark, args.regions))
    lines = read_snapshots(spark, args.landing)
    backfill(
        lines, regions, args.target, args.quarantine, args.zone, args.unmapped_region
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Predict the arrival delay for each message and write the result to the index."""
    messages = stream_messages(spark, args.source)
    store = ModelStore(spark, args.models)
    if args.mode == "rollover":
        job = scoring.start_rollover_scoring(
            messages, store, args.index, _build_schedule(args)
        )
    else:
        start_job = (
            scoring.start_keyed_scoring
            if args.mode == "upsert"
            else scoring.start_scoring
        )
        job = start_job(messages, store.load(), args.index, _build_schedule(args))
    job.wait()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the delay model on the history, evaluate it on a holdout set, and save it."""
    history = read_history(spark, args.history, args.multiline)
    train_with_holdout(history, ModelStore(spark, args.models), _build_penalty(args))


def _release(spark: SparkSession, args: Arguments) -> None:
    """Train the delay model on the full history and publish it as a new version."""
    history = read_history(spark, args.history, args.multiline)
    release_model(history, ModelStore(spark, args.models), _build_penalty(args)).show()


def _import_model(spark: SparkSession, args: Arguments) -> None:
    """Publish a saved MLlib regression model and its three indexers as a new version."""
    model = import_mllib_model(spark, args.regression, args.indexers)
    print(f"published model {ModelStore(spark, args.models).publish(model)}")


def _import_clusters(spark: SparkSession, args: Arguments) -> None:
    """Import a saved MLlib k-means model, deriving label encodings and scaling from the history."""
    history = read_history(spark, args.history, args.multiline)
    import_clustering(history, args.kmeans, args.clustering).show()


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Cluster historical runs, report cluster sizes and centroids, and save the model."""
    history = read_history_inferred(spark, args.history, args.multiline)
    cluster_history(history, args.clustering, args.clusters)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Stream live metrics, alerts or archived messages to a table."""
    if args.what in _TOPIC_MONITORS:
        stream = stream_messages(spark, args.source)
    elif args.source.rstrip("/").endswith(".parquet"):
        stream = stream_parquet(spark, args.source, TABLE_SCHEMAS["feed_lines"])
    else:
        stream = stream_feed_lines(spark, args.source)
    start_monitor = (_TOPIC_MONITORS | _FEED_MONITORS)[args.what]
    start_monitor(stream, args.output, _build_schedule(args)).wait()


def _run_state(spark: SparkSession, args: Arguments) -> None:
    """Show or export the table maintained by 'watch run-state'."""
    _write_or_show(feed_state.open_run_state_table(spark, args.table).read(), args)


def _watch_errors(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of the serving model's error metrics per day and category."""
    messages = stream_messages(spark, args.source)
    model = ModelStore(spark, args.models).load()
    monitors.start_error_monitor(
        messages, model, args.output, _build_schedule(args)
    ).wait()


def _label(spark: SparkSession, args: Arguments) -> None:
    """Label live runs with their nearest cluster."""
    messages = stream_messages(spark, args.source)
    clustering = Clustering.load(spark, args.clustering)
    scoring.start_cluster_labelling(
        messages, clustering, args.output, _build_schedule(args)
    ).wait()


def _refit(spark: SparkSession, args: Arguments) -> None:
    """Continuously retrain the delay model on live messages, promoting only improved models."""
    messages = stream_messages(spark, args.source)
    model = ModelStore(spark, args.models).load()
    history = read_history(spark, args.history, args.multiline)
    promotion.start_refitting(
        messages, history, model, args.output, _build_schedule(args)
    ).wait()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Create or overwrite a table in a data directory. Messages are appended instead."""
    target_path = table_path(args.data, args.table)
    if args.table == "run_messages":
        archive.load_topic(stream_messages(spark, args.path), args.data)
    elif args.table == "indexed_runs":
        documents, undated = to_indexed_runs(read_index(spark, args.path))
        overwrite_table(documents, target_path)
        undated_path = table_path(args.data, "undated_runs")
        print(
            f"{overwrite_table(undated, undated_path).count()} runs without readable times are in {undated_path}"
        )
    elif args.table == "run_history":
        overwrite_table(read_history(spark, args.path, args.multiline), target_path)
    else:
        reader = read_snapshots if args.table == "feed_lines" else read_region_map
        overwrite_table(reader(spark, args.path), target_path)


def _store_history(spark: SparkSession, args: Arguments) -> None:
    """Write the history as a typed table partitioned by service day."""
    store_history(read_history(spark, args.history, args.multiline), args.output)


def _store_regions(spark: SparkSession, args: Arguments) -> None:
    """Write the region map with one row per station, and show conflicting entries."""
    stations = store_region_map(read_region_map(spark, args.regions), args.output)
    stations.where("conflicting").show(truncate=False)


def _backfill_index(spark: SparkSession, args: Arguments) -> None:
    """Backfill missing records in a keyed index from historical snapshots."""
    regions = build_region_lookup(read_region_map(spark, args.regions))
    lines = read_snapshots(spark, args.landing)
    model = ModelStore(spark, args.models).load()
    backfill_index(lines, regions, model, args.index, args.zone, args.unmapped_region)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of an append-only index. Safe to run during scoring."""
    if args.index.startswith(INDEX_SCHEME) or RevisionTable.lies_at(spark, args.index):
        raise SystemExit(f"signalbox compact: {args.index} merges its own files")
    index = open_append_only_index(spark, args.index)
    _write_or_show(index.compact(args.file_bytes).orderBy("service_day"), args)
    if args.list_replaced:
        for path in index.leftovers():
            print(path)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Run all stages on the available snapshots and reconcile every feed line with the outputs."""
    topic = open_topic(args.topic)
    model = ModelStore(spark, args.models).load()
    _write_or_show(
        run_and_audit(
            spark, _build_feed(args), topic, model, args.data, args.checkpoint
        ),
        args,
    )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Search the runs in a data directory or a live index."""
    matches = run_searches(
        _read_indexed_runs(spark, args), {"search": _build_run_filter(args)}
    )
    _write_or_show(matches.drop("search_name"), args)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the runs in a live index by region, category and hour."""
    panels = search_panels(
        read_index(spark, args.index), {"search": _build_run_filter(args)}
    )
    _write_or_show(panels.drop("search_name").orderBy("panel", "bucket"), args)


def _index_terms(spark: SparkSession, args: Arguments) -> None:
    """Build an inverted index over all indexed runs for full-text search."""
    InvertedIndex(spark, args.terms).build(read_table(spark, args.data, "indexed_runs"))


def _find(spark: SparkSession, args: Arguments) -> None:
    """List the runs that best match a full-text query."""
    _write_or_show(
        InvertedIndex(spark, args.terms).search(" ".join(args.words), args.rows), args
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the tables in a data directory."""
    if args.keep:
        spark.conf.set(PERSISTENT_DIR_CONFIG_KEY, args.keep)
    _write_or_show(get_named_queries()[args.query](spark, args.data), args)


def _read_indexed_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.index:
        return with_typed_times(read_index(spark, args.index))
    return read_table(spark, args.data, "indexed_runs")


def _build_run_filter(args: Arguments) -> RunFilter:
    return RunFilter(
        **{field.name: getattr(args, field.name) for field in fields(RunFilter)}
    )


def _build_feed(args: Arguments) -> FeedConfig:
    return FeedConfig(
        args.landing,
        args.regions,
        state=f"{args.checkpoint}/feed",
        daily=args.daily,
        zone=args.zone,
        unmapped_region=args.unmapped_region,
        retire_to=args.retire_to,
    )


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.checkpoint, None if args.once else args.every)


def _build_penalty(args: Arguments) -> Penalty:
    return Penalty(args.strength, args.l1_ratio)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(
        prog="signalbox", description="Track, explain and predict train delays."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    list_parser = subparsers.add_parser("list", help="List the named queries.")
    list_parser.add_argument(
        "--long", action="store_true", help="also say what their rows are"
    )

    def add_command(
        name: str, job: Callable, *option_adders: Callable[[Parser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_adders:
            add_options(subparser)
        return subparser.add_argument

    add_command("ingest", _ingest, _add_snapshot_options, _add_publishing_options)

    add_command(
        "live",
        _live,
        _add_snapshot_options,
        _add_publishing_options,
        _add_model_option,
        _add_index_option,
    )

    add_arg = add_command("backfill", _backfill, _add_snapshot_options)
    add_arg("--target", required=True, help="folder for the messages")
    add_arg("--quarantine", required=True, help="folder for the invalid lines")

    add_arg = add_command("score", _score, _add_stream_options, _add_model_option)
    add_arg("--index", required=True, help=f"{_INDEX_HELP}, or {scoring.CONSOLE}")
    add_arg("--mode", choices=("append", "upsert", "rollover"), default="append")

    add_command(
        "train", _train, _add_history_options, _add_model_option, _add_penalty_options
    )
    add_command(
        "release",
        _release,
        _add_history_options,
        _add_model_option,
        _add_penalty_options,
    )

    add_arg = add_command("import-model", _import_model, _add_model_option)
    add_arg("--regression", required=True, help="folder of a LinearRegressionModel")
    add_arg(
        "--indexers",
        required=True,
        nargs=3,
        metavar=("ORIGIN", "DESTINATION", "CATEGORY"),
    )

    add_arg = add_command(
        "import-clusters",
        _import_clusters,
        _add_history_options,
        _add_clustering_option,
    )
    add_arg("--kmeans", required=True, help="folder of a KMeansModel")

    add_arg = add_command(
        "cluster", _cluster, _add_history_options, _add_clustering_option
    )
    add_arg("--clusters", type=int, default=2)

    add_arg = add_command("watch", _watch, _add_stream_options, _add_output_option)
    add_arg(
        "what",
        choices=[*_TOPIC_MONITORS, *_FEED_MONITORS],
        help="the last two read snapshots",
    )

    add_command(
        "watch-errors",
        _watch_errors,
        _add_stream_options,
        _add_model_option,
        _add_output_option,
    )
    add_command(
        "label", _label, _add_stream_options, _add_clustering_option, _add_output_option
    )
    add_command(
        "refit",
        _refit,
        _add_stream_options,
        _add_history_options,
        _add_model_option,
        _add_output_option,
    )

    add_arg = add_command("load", _load, _add_data_option, _add_multiline_option)
    add_arg("table", choices=_LOADABLE_TABLES)
    add_arg("path", help="history CSV, landing folder, region map, topic or index")

    add_command(
        "store-history", _store_history, _add_history_options, _add_output_option
    )
    add_command("store-regions", _store_regions, _add_region_option, _add_output_option)
    add_command(
        "refill",
        _backfill_index,
        _add_snapshot_options,
        _add_model_option,
        _add_index_option,
    )
    audit_options = (
        _add_snapshot_options,
        _add_topic_options,
        _add_checkpoint_option,
        _add_model_option,
    )
    add_command("audit", _audit, *audit_options, _add_data_option, _add_result_options)

    add_arg = add_command("compact", _compact, _add_result_options)
    add_arg("--index", required=True, help="folder of the Parquet table")
    add_arg(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size to aim at (%(default)s)",
    )
    add_arg(
        "--list-replaced",
        action="store_true",
        help="print the files that are no longer read",
    )

    add_arg = add_command("run-state", _run_state, _add_result_options)
    add_arg("table", help="the output folder of 'watch run-state'")

    add_command(
        "search",
        _search,
        _add_data_or_index_option,
        _add_filter_options,
        _add_result_options,
    )
    add_command(
        "dashboard",
        _dashboard,
        _add_index_option,
        _add_filter_options,
        _add_result_options,
    )
    add_command("index-terms", _index_terms, _add_data_option, _add_terms_option)
    add_arg = add_command("find", _find, _add_terms_option, _add_result_options)
    add_arg("words", nargs="+")

    add_arg = add_command("run", _run, _add_data_option, _add_result_options)
    add_arg(
        "query",
        choices=get_named_queries(),
        metavar="query",
        help="a name from 'signalbox list'",
    )
    add_arg(
        "--keep",
        help="folder to keep the query's tables, models and progress in between runs",
    )
    return parser


def _add_region_option(parser: Parser) -> None:
    parser.add_argument(
        "--regions", required=True, help="JSON object from stations to regions"
    )


def _add_snapshot_options(parser: Parser) -> None:
    parser.add_argument("--landing", required=True, help="folder of CSV snapshots")
    _add_region_option(parser)
    parser.add_argument(
        "--zone", default=FEED_ZONE, help=f"such as {RAILWAY_ZONE} (%(default)s)"
    )
    parser.add_argument(
        "--unmapped-region", default=UNKNOWN_REGION, help="(%(default)s)"
    )


def _add_topic_options(parser: Parser) -> None:
    add_arg = parser.add_argument
    add_arg("--topic", required=True, help=_TOPIC_HELP)
    add_arg(
        "--daily", action="store_true", help="publish each train once per service day"
    )
    add_arg("--retire-to", help="folder to move processed snapshots into")


def _add_publishing_options(parser: Parser) -> None:
    _add_topic_options(parser)
    parser.add_argument(
        "--echo", action="store_const", const=ConsolePublisher(), help="print messages"
    )
    _add_schedule_options(parser, POLL_INTERVAL)


def _add_stream_options(parser: Parser) -> None:
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    parser.add_argument(
        "--batch-bytes", type=int, help="take about this much of a backlog at once"
    )
    _add_schedule_options(parser, _DEFAULT_TRIGGER_INTERVAL)


def _add_checkpoint_option(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )


def _add_schedule_options(parser: Parser, default_interval: str) -> None:
    _add_checkpoint_option(parser)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=default_interval,
        help=f"time between batches (default: {default_interval})",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )


def _add_history_options(parser: Parser) -> None:
    parser.add_argument("--history", required=True, help="CSV file or folder of them")
    _add_multiline_option(parser)


def _add_multiline_option(parser: Parser) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="CSV cells may hold line breaks"
    )


def _add_model_option(parser: Parser) -> None:
    parser.add_argument("--models", required=True, help="folder of saved delay models")


def _add_clustering_option(parser: Parser) -> None:
    parser.add_argument(
        "--clustering", required=True, help="folder of the saved clustering"
    )


def _add_output_option(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="folder for the job's tables")


def _add_penalty_options(parser: Parser) -> None:
    parser.add_argument("--strength", type=float, default=DEFAULT_PENALTY.strength)
    parser.add_argument("--l1-ratio", type=float, default=DEFAULT_PENALTY.l1_ratio)


def _add_data_option(parser: Parser) -> None:
    parser.add_argument("--data", required=True, help="folder of Parquet tables")


def _add_index_option(parser: Parser) -> None:
    parser.add_argument("--index", required=True, help=_INDEX_HELP)


def _add_data_or_index_option(parser: Parser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of Parquet tables")
    source_group.add_argument("--index", help=_INDEX_HELP)


def _add_terms_option(parser: Parser) -> None:
    parser.add_argument("--terms", required=True, help="folder of the stored words")


def _add_result_options(parser: Parser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def _add_filter_options(parser: Parser) -> None:
    add_arg = parser.add_argument
    add_arg("--train-id")
    add_arg("--station", help="part of either station's name")
    add_arg("--regions", nargs="+")
    add_arg("--categories", nargs="+")
    for flag in ("--departs-from", "--departs-before"):
        add_arg(
            flag,
            type=_parse_timestamp,
            metavar="ISO_TIME",
            help="UTC unless it names an offset",
        )
    for flag in (
        "--min-dep-delay",
        "--max-dep-delay",
        "--min-arr-delay",
        "--max-arr-delay",
    ):
        add_arg(flag, type=float, metavar="MINUTES")
