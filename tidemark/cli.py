"""The command line. ``tidemark --help`` lists the commands; Spark is configured as usual."""

import inspect
import json
import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.instants import HALF_HOUR_S
from tidemark.jobs.backlog import drain_backlog
from tidemark.jobs.decoding import EventStore
from tidemark.jobs.end_to_end import run_all_send_modes, produce_and_count
from tidemark.jobs.publishing import publish_outbox, publish_synthetic
from tidemark.jobs.window_tables import rebuild_from_topic
from tidemark.operators.codec import InvalidRecordError
from tidemark.operators.producer import (
    DEFAULT_EVENT_COUNT,
    DEFAULT_INTERVAL_MS,
    NORMAL,
    SEND_MODES,
)
from tidemark.plans.catalog import QUERIES
from tidemark.session import active_session, scratch_path
from tidemark.settings import (
    DEFAULT_SETTINGS,
    OptionError,
    WindowSettings,
    require_at_least,
)
from tidemark.sources.files import read_file_stream
from tidemark.sources.tables import ARRIVALS, OUTBOX, PRODUCER_RUNS, TOPIC_RECORDS
from tidemark.sources.topics import KafkaTopic, open_topic
from tidemark.streaming import panes, serving
from tidemark.streaming.compaction import CompactionJob
from tidemark.streaming.ingest import IngestJob
from tidemark.streaming.job import StreamJob, progress
from tidemark.streaming.trailing import TrailingCountJob
from tidemark.streaming.window_count import WindowCountJob

WINDOW_JOBS = {
    "panes": panes.PaneJob,
    "user-panes": panes.UserPaneJob,
    "drops": panes.LateDropJob,
    "latest": serving.LatestCountJob,
    "guarded": serving.GuardedCountJob,
    "distinct": serving.DistinctCountJob,
    "rollup": serving.RollupJob,
}

_TOPIC_ARG_OPTIONS = {
    "default": f"kafka://{KafkaTopic.servers}/{KafkaTopic.name}",
    "help": "a Kafka topic, or a folder",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s - %(message)s", stream=sys.stdout
    )
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        if "window" in args:
            args.settings = WindowSettings(args.window, args.watermark, args.lateness)
        args.command(args)
    except OptionError as error:
        parser.error(str(error))
    except InvalidRecordError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def count(args: Namespace) -> None:
    """Count a topic's events per tumbling window, and log a line whenever a window fires."""
    spark = active_session()
    output = args.output or scratch_path(spark, "window-count")
    job = WindowCountJob(
        spark, output, args.settings, console=not args.quiet, strict=args.strict
    )
    _run_stream_job(job, _records(spark, args), args)


def drain(args: Namespace) -> None:
    """Count a recorded backlog in limited portions, and show the progress after each."""
    records = TOPIC_RECORDS.load(active_session(), args.dump)
    drained = drain_backlog(
        records, args.output, args.portion, args.settings, console=not args.quiet
    )
    drained.orderBy("portion_no", ascending=False).show()


def archive(args: Namespace) -> None:
    """Land arrivals in a table by event hour, and merge its small files now and then."""
    require_at_least(1, compact_every=args.compact_every)
    spark = active_session()
    due = range(0, sys.maxsize, args.compact_every)
    _run_stream_job(
        CompactionJob(spark, args.output, due, args.file_rows),
        _read_arrival_stream(spark, args),
        args,
    )


def ingest(args: Namespace) -> None:
    """Land a topic as a table of typed events and a table of rejects."""
    spark = active_session()
    _run_stream_job(IngestJob(spark, args.output), _records(spark, args), args)


def trailing(args: Namespace) -> None:
    """For every arrival, count the events of exactly the span before it."""
    spark = active_session()
    _run_stream_job(
        TrailingCountJob(spark, args.output, args.span),
        _read_arrival_stream(spark, args),
        args,
    )


def windows(args: Namespace) -> None:
    """Run one of the tumbling-window jobs on a stream of arrivals."""
    spark = active_session()
    _run_stream_job(
        WINDOW_JOBS[args.job](spark, args.output, args.settings),
        _read_arrival_stream(spark, args),
        args,
    )


def status(args: Namespace) -> None:
    """Show how far a streaming job has got and how much state it holds, as JSON."""
    print(json.dumps(progress(active_session(), args.output), indent=2))


def produce(args: Namespace) -> None:
    """Publish one run of synthetic events."""
    spark = active_session()
    run_id = (
        int(args.started_at.timestamp() * 1_000) if args.run_id is None else args.run_id
    )
    run = _create_runs_df(spark, {run_id: args.mode}, args)
    rejects = scratch_path(spark, "rejected-runs")
    publish_synthetic(run, open_topic(spark, args.topic), rejects, f"run-{run_id}")


def publish(args: Namespace) -> None:
    """Publish an outbox, each run's events in the order of its send mode."""
    spark = active_session()
    outbox = OUTBOX.load(spark, args.outbox)
    runs = PRODUCER_RUNS.load(spark, args.runs)
    publish_outbox(
        outbox, runs, open_topic(spark, args.topic), args.rejects, args.label
    )


def rehearse(args: Namespace) -> None:
    """Produce and count one run in each send mode, and show what becomes of their events."""
    runs = _create_runs_df(active_session(), dict(enumerate(SEND_MODES)), args)
    outcomes = produce_and_count(runs, args.output, args.settings).outcomes
    outcomes.groupBy("send_mode", "outcome").count().orderBy(
        "send_mode", "outcome"
    ).show()


def drill(args: Namespace) -> None:
    """Send one run in each send mode, one after another, into the same running count."""
    runs = _create_runs_df(active_session(), dict(enumerate(SEND_MODES)), args)
    run_all_send_modes(runs, args.output, args.settings, console=True)


def rebuild(args: Namespace) -> None:
    """Replay a topic dump as one batch, and replace the table of final window counts."""
    rebuild_from_topic(
        TOPIC_RECORDS.load(active_session(), args.dump), args.output, args.settings
    )


def decode(args: Namespace) -> None:
    """Decode a topic dump into a table of events and a quarantine."""
    spark = active_session()
    store = EventStore(spark, args.output)
    records = TOPIC_RECORDS.load(spark, args.dump)
    if args.strict:
        store.load_strictly(records)
    else:
        store.load(records)
    if args.redrive:
        store.redrive()


def query(args: Namespace) -> None:
    """Run a ready-made query over a folder of recorded tables."""
    result = QUERIES[args.name](active_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)


def queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {_get_doc_summary(function)}")


def _run_stream_job(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    trigger = (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.trigger} seconds"}
    )
    job.run(stream, **trigger)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.dump:
        return read_file_stream(
            spark, args.dump, TOPIC_RECORDS.schema, args.files_per_batch
        )
    return open_topic(spark, args.topic).stream()


def _read_arrival_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.ingested:
        return IngestJob(spark, args.ingested).arrivals()
    return read_file_stream(spark, args.arrivals, ARRIVALS.schema, args.files_per_batch)


def _create_runs_df(
    spark: SparkSession, modes: dict[int, str], args: Namespace
) -> DataFrame:
    runs = [
        (run_id, mode, args.count, args.interval, args.started_at)
        for run_id, mode in modes.items()
    ]
    return spark.createDataFrame(runs, PRODUCER_RUNS.schema)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidemark", description="Event-time windowing on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None], *shared: Callable) -> ArgumentParser:
        texts = dict.fromkeys(("help", "description"), _get_doc_summary(command))
        sub = commands.add_parser(
            command.__name__, formatter_class=ArgumentDefaultsHelpFormatter, **texts
        )
        sub.set_defaults(command=command)
        for add_options in shared:
            add_options(sub)
        return sub

    sub = add(count, _topic_source, _window_options, _trigger_options)
    sub.add_argument(
        "--output",
        help="folder to store in and resume from; else the topic is counted anew",
    )
    sub.add_argument(
        "--strict", action="store_true", help="stop at the first invalid record"
    )
    sub.add_argument(
        "--quiet", action="store_true", help="write the lines to the output folder only"
    )

    sub = add(drain, _dump_source, _output, _window_options)
    sub.add_argument(
        "--portion", type=int, default=10_000_000, help="records in a portion"
    )
    sub.add_argument(
        "--quiet", action="store_true", help="write the lines to the output folder only"
    )

    sub = add(archive, _arrival_source, _output, _trigger_options)
    sub.add_argument(
        "--compact-every",
        type=int,
        default=100,
        help="micro-batches between compactions",
    )
    sub.add_argument(
        "--file-rows",
        type=int,
        help="most rows in a file; else as many as a task takes",
    )

    add(ingest, _topic_source, _output, _trigger_options)

    sub = add(trailing, _arrival_source, _output, _trigger_options)
    sub.add_argument(
        "--span", type=int, default=HALF_HOUR_S, help="length of the window in seconds"
    )

    sub = add(windows, _arrival_source, _output, _window_options, _trigger_options)
    sub.add_argument("job", choices=WINDOW_JOBS)

    add(status, _output)

    sub = add(produce, _run_options)
    sub.add_argument("--topic", **_TOPIC_ARG_OPTIONS)
    sub.add_argument(
        "--mode", type=str.upper, choices=SEND_MODES, default=NORMAL, help="send order"
    )
    sub.add_argument(
        "--run-id", type=int, help="names the run; else its start in epoch milliseconds"
    )

    sub = add(publish)
    sub.add_argument("--outbox", required=True, help="Parquet table of created events")
    sub.add_argument("--runs", required=True, help="Parquet table of producer runs")
    sub.add_argument("--topic", **_TOPIC_ARG_OPTIONS)
    sub.add_argument(
        "--rejects", required=True, help="folder for the rows that cannot be published"
    )
    sub.add_argument(
        "--label",
        default="outbox",
        help="names the publication; a rerun takes the same",
    )

    add(rehearse, _output, _run_options, _window_options)

    add(drill, _output, _run_options, _window_options)

    add(rebuild, _dump_source, _output, _window_options)

    policy = add(decode, _dump_source, _output).add_mutually_exclusive_group()
    policy.add_argument(
        "--strict", action="store_true", help="store nothing if any record is invalid"
    )
    policy.add_argument(
        "--redrive",
        action="store_true",
        help="recover the rejects that can be repaired",
    )

    sub = add(query)
    sub.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command queries"
    )
    sub.add_argument("--tables", required=True, help="folder of the recorded tables")
    sub.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )

    add(queries)
    return parser


def _topic_source(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--topic", **_TOPIC_ARG_OPTIONS)
    source.add_argument(
        "--dump", help="folder into which Parquet files of topic records are put"
    )


def _dump_source(parser: ArgumentParser) -> None:
    parser.add_argument("--dump", required=True, help="Parquet table of topic records")


def _arrival_source(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--arrivals", help="folder into which Parquet arrivals are put")
    source.add_argument("--ingested", help="output folder of the command ingest")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder of the job's tables and its progress"
    )


def _window_options(parser: ArgumentParser) -> None:
    for flag, default, meaning in (
        ("--window", DEFAULT_SETTINGS.window_s, "size of a window"),
        (
            "--watermark",
            DEFAULT_SETTINGS.watermark_s,
            "how far events may be out of order",
        ),
        (
            "--lateness",
            DEFAULT_SETTINGS.lateness_s,
            "how long a fired window takes late events",
        ),
    ):
        parser.add_argument(
            flag, type=int, default=default, help=f"{meaning}, in seconds"
        )


def _trigger_options(parser: ArgumentParser) -> None:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--trigger", type=int, default=5, help="seconds between micro-batches"
    )
    trigger.add_argument(
        "--once", action="store_true", help="stop when the source is caught up with"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most files of --dump or --arrivals in a micro-batch",
    )


def _run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--count", type=int, default=DEFAULT_EVENT_COUNT, help="events in a run"
    )
    parser.add_argument(
        "--interval", type=int, default=DEFAULT_INTERVAL_MS, help="ms between events"
    )
    parser.add_argument(
        "--started-at", type=_instant, default=datetime.now(UTC), help="ISO-8601 time"
    )
