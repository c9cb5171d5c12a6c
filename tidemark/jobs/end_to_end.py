"""Run the producer and window count job end to end to test a configuration before deploying it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    element_at,
    from_json,
    lit,
    when,
)

from tidemark.distributed.running import Frame, running_max, with_running
from tidemark.distributed.staging import materialize_with_metrics, spool
from tidemark.functions.frames import Extent
from tidemark.functions.instants import (
    HOUR_S,
    MICROS_PER_SECOND,
    floor_timestamp,
    shift_timestamp,
)
from tidemark.functions.summary_lines import format_summary_line
from tidemark.functions.wire_format import EVENT_SCHEMA
from tidemark.jobs.publishing import (
    build_outbox_records,
    publish_synthetic,
    build_synthetic_records,
)
from tidemark.jobs.rejects import quarantine_rejects
from tidemark.operators.codec import RECORD_ID
from tidemark.operators.lateness import outcome_counts
from tidemark.operators.panes import count_firings_at, explode_panes, pending_pane_count
from tidemark.operators.producer import SEND_MODES, validate_runs
from tidemark.settings import DEFAULT_SETTINGS, WindowSettings
from tidemark.sinks.folders import Folder
from tidemark.sinks.tables import SnapshotTable
from tidemark.sources.topics import FolderTopic, Topic, iter_time_slices
from tidemark.streaming.audited_count import TracingCountJob
from tidemark.streaming.window_count import WINDOW_LOG, WindowCountJob

ROUND_PAUSE_S = 28


@dataclass(frozen=True)
class EndToEndResult:
    """Per-event outcomes, per-run summary lines, and whether each send mode fired a window."""

    outcomes: DataFrame
    lines: DataFrame
    fired_by_mode: dict[str, bool]


def produce_and_count(
    runs: DataFrame, path: str, settings: WindowSettings = DEFAULT_SETTINGS
) -> EndToEndResult:
    """Publish synthetic events to a folder-backed topic, read them back, and compute window counts per run."""
    folder = Folder(runs.sparkSession, path)
    topic = FolderTopic(folder.spark, (folder / "records").path)
    publish_synthetic(runs, topic, (folder / "rejected_runs").path)

    event = from_json(
        "record_value", EVENT_SCHEMA, {"mode": "FAILFAST", "timeZone": "UTC"}
    )
    received = topic.read().select(
        "run_id",
        "seq",
        "send_mode",
        "send_pos",
        event["event_time"].alias("event_time"),
    )
    clocks = {
        "clock": running_max("event_time", Frame.BEFORE),
        "final_clock": running_max("event_time", Frame.WHOLE),
    }
    outcomes = spool(
        with_running(received, clocks, keys=["run_id"], order=["send_pos"])
        .select("*", settings.start)
        .withColumn("outcome", settings.outcome_at(col("clock")))
    )
    firings = count_firings_at(col("final_clock"), settings)
    windows, _, pane_count, fired_modes = materialize_with_metrics(
        outcomes.groupBy("run_id", "send_mode", "final_clock", "window_start")
        .agg(*outcome_counts())
        .withColumns({"earlier_firings": lit(0), "firings": firings}),
        pending_pane_count(),
        collect_set(when(col("firings") > 0, col("send_mode"))),
    )
    lines = SnapshotTable(
        folder / "lines",
        "run_id long, window_start timestamp, pane_no long, line string",
    )
    lines.replace(
        explode_panes(windows, pane_count, settings, ["run_id"]).withColumn(
            "line", format_summary_line()
        )
    )

    fired_by_mode = {mode: mode in fired_modes for mode in SEND_MODES}
    WINDOW_LOG.info("whether a window fired, by send mode: %s", fired_by_mode)
    return EndToEndResult(outcomes.drop(*clocks), lines.read(), fired_by_mode)


def publish_while_counting(
    outbox: DataFrame,
    runs: DataFrame,
    topic: Topic,
    path: str,
    settings: WindowSettings = DEFAULT_SETTINGS,
    batch_interval_s: int = 3 * HOUR_S,
) -> DataFrame:
    """Start the window count job on a topic, publish the outbox to it, and return the firings so far.

    Records are published in batches that each cover ``batch_interval_s`` seconds of send time. A batch's
    summary lines are emitted before the next batch is published.
    """
    folder = Folder(outbox.sparkSession, path)
    job = WindowCountJob(folder.spark, (folder / "count").path, settings)
    records = build_outbox_records(outbox, runs, (folder / "rejected_events").path)
    with job.running(topic.stream()) as process_available:
        for batch_id, batch in iter_time_slices(records, batch_interval_s):
            topic.publish(batch, f"outbox-{batch_id}")
            process_available()
    return job.result()


@dataclass(frozen=True)
class MultiModeResult:
    """Per-event outcomes and per-round counts of firings, late firings and dropped events."""

    outcomes: DataFrame
    rounds: DataFrame


def run_all_send_modes(
    runs: DataFrame,
    path: str,
    settings: WindowSettings = DEFAULT_SETTINGS,
    *,
    console: bool = False,
) -> MultiModeResult:
    """Publish each send mode's runs as one round, sharing a single topic and streaming count job.

    The first round keeps its timestamps. Each later round is shifted to start ``ROUND_PAUSE_S`` seconds
    after the previous round's last send.
    """
    folder = Folder(runs.sparkSession, path)
    topic = FolderTopic(folder.spark, (folder / "records").path)
    job = TracingCountJob(
        folder.spark, (folder / "count").path, settings, console=console
    )
    valid_runs = quarantine_rejects(
        validate_runs(runs), (folder / "rejected_runs").path
    ).filter(col("event_count") > 0)
    valid_runs = valid_runs.withColumn(
        "started_at", floor_timestamp("started_at", millis=1)
    )

    published_modes, next_start = [], None
    with job.running(topic.stream()) as process_available:
        for mode in SEND_MODES:
            mode_runs = valid_runs.filter(col("send_mode") == mode)
            if (start := Extent.of(mode_runs, "started_at").first) is None:
                continue
            shift_micros = 0 if next_start is None else next_start - start
            topic.publish(
                build_synthetic_records(
                    mode_runs.withColumn(
                        "started_at", shift_timestamp("started_at", micros=shift_micros)
                    )
                ),
                mode,
            )
            process_available()
            next_start = (
                Extent.of(topic.read(mode), "send_at").last
                + ROUND_PAUSE_S * MICROS_PER_SECOND
            )
            published_modes.append(mode)

    round_no = array_position(lit(list(SEND_MODES)), col("send_mode")).alias("round_no")
    batch_send_mode = element_at(
        lit(published_modes).cast("array<string>"), col("portion_no").cast("int")
    )
    rounds = job.progress.read().withColumn("send_mode", batch_send_mode)
    rounds = rounds.select(
        round_no,
        "send_mode",
        "firings",
        col("late_count").alias("late_firings"),
        "dropped_count",
    )
    for round_stats in sorted(rounds.collect()):
        WINDOW_LOG.info(
            "round %d, %s: %d firings, %d of them late; %d events dropped", *round_stats
        )
    return MultiModeResult(
        topic.read().select("*", round_no).join(job.outcomes(), list(RECORD_ID)), rounds
    )
