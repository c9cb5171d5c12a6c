"""Producer jobs that order each run's events according to its send mode and publish them as keyed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, isnull, when

from tidemark.distributed.joins import join_lookup_table
from tidemark.distributed.running import with_running_in_tasks
from tidemark.distributed.sizing import get_rows_per_task
from tidemark.distributed.staging import materialize_with_metrics, spool, spooled
from tidemark.functions.frames import Extent
from tidemark.functions.instants import timestamp_literal
from tidemark.jobs.rejects import quarantine_rejects
from tidemark.operators import producer
from tidemark.operators.codec import (
    filter_accepted,
    encode,
    incomplete_reason,
    filter_rejected,
)
from tidemark.sources.topics import Topic


def publish_outbox(
    outbox: DataFrame,
    runs: DataFrame,
    topic: Topic,
    rejects_path: str,
    label: str = "outbox",
) -> None:
    """Publish the outbox and block until all its records are stored.

    ``label`` is the idempotency key that distinguishes a retry from a new publish.
    """
    topic.publish(build_outbox_records(outbox, runs, rejects_path), label)


def publish_in_two_batches(
    outbox: DataFrame, runs: DataFrame, topic: Topic, rejects_path: str
) -> None:
    """Publish the outbox as batches "1" and "2", split by ``send_at`` at the midpoint of the run start times."""
    is_first_batch = col("send_at") < timestamp_literal(
        Extent.of(runs, "started_at").midpoint
    )
    with spooled(build_outbox_records(outbox, runs, rejects_path)) as records:
        topic.publish(records.filter(is_first_batch), "1")
        topic.publish(records.filter(~is_first_batch), "2")


def publish_synthetic(
    runs: DataFrame, topic: Topic, rejects_path: str, label: str = "synthetic"
) -> None:
    """Generate and publish each run's events. Runs with an unknown send mode are quarantined."""
    topic.publish(
        build_synthetic_records(
            quarantine_rejects(producer.validate_runs(runs), rejects_path)
        ),
        label,
    )


def build_outbox_records(
    outbox: DataFrame, runs: DataFrame, rejects_path: str
) -> DataFrame:
    """Deduplicate, schedule and encode outbox events as outgoing records.

    Rows with no matching run, an unknown send mode or a null event field are quarantined with a reason.
    """
    run_options = producer.validate_runs(runs).drop("event_count")
    unknown_run_reason = when(isnull("started_at"), "unknown_run")
    events = join_lookup_table(outbox, run_options, "run_id", spread_by=["seq"])
    validated = events.withColumn(
        "reason", coalesce(unknown_run_reason, "reason", incomplete_reason())
    )
    quarantine_rejects(filter_rejected(validated).distinct(), rejects_path)
    sizes = outbox.groupBy("run_id").agg(count("*").alias("event_count"))
    return encode(
        _schedule_events(
            outbox.filter(incomplete_reason().isNull()),
            filter_accepted(run_options),
            sizes,
        )
    )


def build_synthetic_records(valid_runs: DataFrame) -> DataFrame:
    """Generate each run's synthetic events and encode them as outgoing records."""
    events = producer.with_synthetic_fields(producer.with_sequence_numbers(valid_runs))
    # Generate the string fields last, so that ordering shuffles only numeric data.
    scheduled = _schedule_events(
        events.select("run_id", "seq", "event_time"), valid_runs, sizes=valid_runs
    )
    return encode(producer.with_synthetic_fields(scheduled))


def _schedule_events(events: DataFrame, runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deduplicate the events of ``runs`` and assign each a send position and send time.

    ``sizes`` holds each run's ``event_count``. Runs that fit in one task need only a single shuffle. Larger
    runs are split across tasks. There is at most one per task's worth of rows, so their options are small
    enough to broadcast.
    """
    is_large_run = col("event_count") > get_rows_per_task(events.sparkSession)
    large_runs, large_run_count = materialize_with_metrics(
        sizes.filter(is_large_run).select("run_id")
    )
    small_run_events = (
        events.join(broadcast(large_runs), "run_id", "left_anti")
        if large_run_count
        else events
    )
    small_run_events = (
        small_run_events.repartition("run_id").distinct().join(runs, "run_id")
    )
    scheduled = producer.with_send_times(
        producer.with_send_order_by_mode(small_run_events, with_running_in_tasks),
        with_running_in_tasks,
    )
    if not large_run_count:
        return scheduled
    large_run_events = spool(
        events.join(broadcast(runs.join(large_runs, "run_id")), "run_id").distinct()
    )
    return scheduled.unionByName(
        producer.with_send_times(
            spool(producer.with_send_order_by_mode(large_run_events))
        )
    )
