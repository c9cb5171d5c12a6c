"""Publishing preserves record order, never sends a record before its event time, and is idempotent."""

import json
from collections import Counter
from functools import reduce
from operator import itemgetter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    timestamp_micros,
)

from tests import brute_force
from tests.feeding import FileStreamFeeder, crashing_after_publication
from tests.support import (
    SECOND,
    assert_same_rows,
    micros_at,
    frame,
    group_rows_by,
    arrow_to_rows,
)
from tests.test_producer import get_publishable_events, runs_in_send_order
from tidemark.jobs.end_to_end import run_all_send_modes, publish_while_counting
from tidemark.jobs.publishing import (
    publish_in_two_batches,
    publish_outbox,
    build_synthetic_records,
)
from tidemark.operators.producer import SEND_MODES, validate_runs
from tidemark.plans import producers
from tidemark.settings import OptionError
from tidemark.sources import topics
from tidemark.sources.tables import OUTBOX, PRODUCER_RUNS, TOPIC_RECORDS
from tidemark.streaming.ingest import IngestJob
from tidemark.streaming.window_count import WindowCountJob


def read_source_tables(spark, tables):
    return OUTBOX.read(spark, tables.path), PRODUCER_RUNS.read(spark, tables.path)


def create_runs_df(spark, count):
    runs = [
        {"run_id": n, "send_mode": SEND_MODES[n % 3], "started_at": micros_at(n)}
        for n in range(count)
    ]
    return frame(spark, runs, PRODUCER_RUNS.schema)


def assert_send_times(run, run_config, event_times, delay=0):
    interval_ms = (
        400 if run_config["interval_ms"] is None else max(run_config["interval_ms"], 0)
    )
    start_time = run_config["started_at"] // 1_000 * 1_000 + delay
    max_event_time = -float("inf")
    for row, event_time in zip(run, event_times, strict=True):
        max_event_time = max(max_event_time, event_time)
        scheduled_time = start_time + 1_000 * (
            row["send_pos"] * interval_ms + 15_000 * row["deferred"]
        )
        assert row["sent_at"] == max(max_event_time, scheduled_time)


def to_consumer_records(messages_df, start_offset):
    """Convert messages to Kafka consumer records with synthetic partitions, offsets and timestamps."""
    broker_metadata = {
        "partition": pmod(F.hash("key"), 3),
        "offset": start_offset + monotonically_increasing_id(),
        "timestamp": timestamp_micros(lit(micros_at(start_offset))),
    }
    return messages_df.withColumns(
        {name: col(name).cast("binary") for name in ("key", "value")} | broker_metadata
    )


def test_two_publish_batches_keep_order_and_contiguous_offsets_per_partition(
    spark, tables
):
    rows = arrow_to_rows(producers.ordered_publish_job(spark, tables.path))
    events = get_publishable_events(tables)
    runs = {run["run_id"]: run for run in tables.rows(PRODUCER_RUNS)}
    start_times = [run["started_at"] for run in runs.values()]

    assert sorted((row["run_id"], row["seq"]) for row in rows) == sorted(events)
    for run in runs_in_send_order(rows):
        assert_send_times(
            run,
            runs[run[0]["run_id"]],
            [events[row["run_id"], row["seq"]]["event_time"] for row in run],
        )
    assert all(
        row["publication"]
        == 1 + (2 * row["sent_at"] >= min(start_times) + max(start_times))
        for row in rows
    )
    assert all(
        len(group_rows_by(group, "partition_id")) == 1
        for group in group_rows_by(rows, "record_key").values()
    )
    for partition in group_rows_by(rows, "partition_id").values():
        partition.sort(key=itemgetter("sent_at", "run_id", "send_pos"))
        assert [row["record_offset"] for row in partition] == list(
            range(len(partition))
        )


def test_interrupted_append_resumes_without_gaps_or_duplicates(spark, odd, tmp_path):
    topic = topics.open_topic(spark, f"{tmp_path}/topic?partitions=3")
    with crashing_after_publication(2), pytest.raises(OSError):
        publish_in_two_batches(
            *read_source_tables(spark, odd), topic, str(tmp_path / "rejects")
        )
    for _ in range(2):
        publish_in_two_batches(
            *read_source_tables(spark, odd), topic, str(tmp_path / "rejects")
        )

    assert_same_rows(
        topic.read().select("run_id", "seq"), get_publishable_events(odd).keys()
    )
    for partition in group_rows_by(
        arrow_to_rows(topic.read()), "partition_id"
    ).values():
        assert sorted(row["record_offset"] for row in partition) == list(
            range(len(partition))
        )
    with pytest.raises(OptionError, match="partitions"):
        topics.KeyedFolderTopic(spark, f"{tmp_path}/topic", 4).publish(
            topic.read(), "3"
        )


def test_second_publish_of_same_runs_is_fully_ingested(spark, odd, tmp_path):
    (outbox_df, runs_df), topic = read_source_tables(spark, odd), topics.FolderTopic(
        spark, str(tmp_path / "topic")
    )
    for part in (0, 1):
        publish_outbox(
            outbox_df.filter(pmod("seq", 2) == part),
            runs_df,
            topic,
            str(tmp_path / "rejects"),
            str(part),
        )
        IngestJob(spark, str(tmp_path / "landed")).run(
            topic.stream(), availableNow=True
        )

    ingest_job = IngestJob(spark, str(tmp_path / "landed"))
    assert ingest_job.events.read().count() + ingest_job.rejects.read().count() == len(
        get_publishable_events(odd)
    )


def test_window_count_job_logs_while_outbox_is_published(
    spark, recorded_dense, tmp_path
):
    line_counts_before_publish = []

    class SpyTopic(topics.FolderTopic):
        def publish(self, records, label):
            line_counts_before_publish.append(
                WindowCountJob(spark, str(tmp_path / "count")).lines.read().count()
            )
            super().publish(records, label)

    topic = SpyTopic(spark, str(tmp_path / "topic"))
    panes_df = publish_while_counting(
        *read_source_tables(spark, recorded_dense), topic, str(tmp_path)
    )
    records = sorted(
        arrow_to_rows(topic.read()), key=itemgetter("send_at", "run_id", "send_pos")
    )
    event_times = [
        brute_force.decode(record["record_value"])["event_time"] for record in records
    ]
    outcomes, expected = brute_force.simulate_windows(event_times)

    assert all(
        record["send_at"] >= event_time
        for record, event_time in zip(records, event_times)
    )
    assert_same_rows(
        panes_df.select("window_start", "pane_no", "event_count"), expected
    )
    assert sum(outcome != "dropped" for _, outcome in outcomes) >= 0.9 * len(
        get_publishable_events(recorded_dense)
    )
    assert len(set(line_counts_before_publish)) >= 4


def test_three_rounds_share_one_window_count_job(spark, tables):
    rows = arrow_to_rows(producers.three_round_job(spark, tables.path))
    rows.sort(key=itemgetter("sent_at", "run_id", "send_pos"))
    events = {
        (row["run_id"], row["seq"]): row
        for row in arrow_to_rows(tables.sql(producers.SYNTHETIC_EVENTS_SQL))
    }
    runs = {run["run_id"]: run for run in tables.rows(PRODUCER_RUNS)}

    assert sorted((row["run_id"], row["seq"]) for row in rows) == sorted(events)
    last_sent_at = None
    for round_no, round_rows in group_rows_by(rows, "round_no").items():
        round_runs = [runs[run_id] for run_id in group_rows_by(round_rows, "run_id")]
        delay = (
            last_sent_at
            + 28 * SECOND
            - min(run["started_at"] for run in round_runs) // 1_000 * 1_000
            if last_sent_at
            else 0
        )
        assert set(brute_force.get_send_modes(round_runs).values()) == {
            SEND_MODES[round_no - 1]
        }
        assert all(
            row["event_time"] == events[row["run_id"], row["seq"]]["event_time"] + delay
            for row in round_rows
        )
        for run in runs_in_send_order(round_rows):
            assert_send_times(
                run, runs[run[0]["run_id"]], [row["event_time"] for row in run], delay
            )
        last_sent_at = round_rows[-1]["sent_at"]

    outcomes, firings = brute_force.simulate_windows(row["event_time"] for row in rows)
    assert [(row["window_start"], row["outcome"]) for row in rows] == outcomes
    assert [row["logged_count"] for row in rows if row["logged_count"]] == [
        count for _, pane, count in firings if pane
    ]


def test_reports_firings_per_round_and_skips_empty_rounds(spark, tmp_path):
    result = run_all_send_modes(
        create_runs_df(spark, 12).filter("send_mode != 'NORMAL'"), str(tmp_path)
    )
    rows = sorted(
        arrow_to_rows(result.outcomes), key=itemgetter("send_at", "run_id", "send_pos")
    )
    outcome_counts = Counter((row["round_no"], row["outcome"]) for row in rows)
    total_firings = [
        len(
            brute_force.simulate_windows(
                r["event_time"] for r in rows if r["round_no"] <= n
            )[1]
        )
        for n in range(4)
    ]

    expected = [
        (
            n,
            SEND_MODES[n - 1],
            total_firings[n] - total_firings[n - 1],
            outcome_counts[n, "late"],
            outcome_counts[n, "dropped"],
        )
        for n in (2, 3)
    ]
    assert outcome_counts[3, "late"] > 0
    assert_same_rows(result.rounds, expected)


def test_open_topic_parses_addresses(spark, tmp_path):
    assert topics.open_topic(spark, "kafka://a:1,b:2/feed") == topics.KafkaTopic(
        spark, "a:1,b:2", "feed"
    )
    assert topics.open_topic(spark, "kafka://") == topics.KafkaTopic(
        spark, "localhost:9094", "events"
    )
    assert isinstance(topics.open_topic(spark, str(tmp_path)), topics.FolderTopic)


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    topic = topics.open_topic(
        spark,
        "kafka://broker:9092/feed?minPartitions=64&kafka.client.id=me&sliceSeconds=2",
    )
    read_options = {
        "subscribe": "feed",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "64",
    }

    assert topic.reader_options().items() >= read_options.items()
    assert (
        topic.writer_options().items()
        >= {"topic": "feed", "kafka.acks": "all", "kafka.client.id": "me"}.items()
    )
    assert topic.slice_s == 2


def test_per_run_order_is_preserved_across_slices_and_tasks(spark):
    records_df = build_synthetic_records(validate_runs(create_runs_df(spark, 9)))
    positions_by_run = {}
    for messages_df in topics.KafkaTopic(spark, slice_s=10).writes(records_df, "first"):
        rows = messages_df.select(
            map_from_entries("headers"), spark_partition_id()
        ).collect()
        assert all(
            len({partition_id for _, partition_id in run}) == 1
            for run in group_rows_by(rows, lambda row: row[0]["run_id"]).values()
        )
        assert (
            len({int(headers["send_at"]) // (10 * SECOND) for headers, _ in rows}) == 1
        )
        for headers, _ in rows:
            positions_by_run.setdefault(headers["run_id"], []).append(
                int(headers["send_pos"])
            )

    assert list(positions_by_run.values()) == 9 * [list(range(40))]


def test_resent_messages_are_deduplicated(spark, tmp_path):
    records_df = build_synthetic_records(validate_runs(create_runs_df(spark, 3)))
    deliveries = [
        topics.from_kafka(
            to_consumer_records(topics.to_kafka(records_df, "first"), offset)
        )
        for offset in (0, 500, 1_000)
    ]
    feeder = FileStreamFeeder(spark, tmp_path, WindowCountJob, TOPIC_RECORDS)
    feeder.send(arrow_to_rows(reduce(DataFrame.union, deliveries[:2])))

    sent_rows = sorted(
        arrow_to_rows(records_df), key=itemgetter("send_at", "run_id", "send_pos")
    )
    _, expected = brute_force.simulate_windows(
        brute_force.decode(row["record_value"])["event_time"] for row in sent_rows
    )
    assert_same_rows(
        feeder.send(arrow_to_rows(deliveries[2]))
        .result()
        .select("window_start", "pane_no", "event_count"),
        expected,
    )


@pytest.mark.parametrize(
    "headers", ["slice(headers, 1, 2)", "if(false, headers, null)"]
)
def test_external_producer_messages_keep_broker_partition_and_offset(spark, headers):
    value = json.dumps({"event_id": "é"}, ensure_ascii=False)
    record = {
        "run_id": 7,
        "send_pos": 3,
        "send_at": 5,
        "record_key": "é",
        "record_value": value,
    }
    messages_df = topics.to_kafka(
        frame(spark, [record], topics.OUTGOING_SCHEMA), "first"
    )
    overrides = {"headers": expr(headers), "partition": lit(2), "offset": lit(2**40)}

    assert dict(messages_df.first().headers) == {
        "label": b"first",
        "run_id": b"7",
        "send_pos": b"3",
        "send_at": b"5",
    }
    assert_same_rows(
        topics.from_kafka(to_consumer_records(messages_df, 0).withColumns(overrides)),
        [(2, 2**40, micros_at(0), "é", value)],
    )
