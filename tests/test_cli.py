"""Tests for the CLI, run in-process on the shared test Spark session."""

import json
import logging

import pytest

from tests import brute_force, test_topics
from tests.support import HALF_HOUR, SECOND, assert_same_rows
from tidemark.cli import main
from tidemark.plans.catalog import QUERIES
from tidemark.sources.tables import ARRIVALS
from tidemark.sources.topics import FolderTopic
from tidemark.streaming.compaction import CompactionJob
from tidemark.streaming.ingest import IngestJob
from tidemark.streaming.job import format_batch_label, progress
from tidemark.streaming.panes import LateDropJob
from tidemark.streaming.trailing import TrailingCountJob
from tidemark.streaming.window_count import WindowCountJob

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    return main([str(argument) for argument in arguments])


@pytest.fixture
def watched(odd, tmp_path):
    """Return a function that copies an edge-case table into its own source directory."""

    def copy_table(table):
        (tmp_path / table).mkdir()
        (tmp_path / table / "0.parquet").write_bytes(
            (odd.folder / f"{table}.parquet").read_bytes()
        )
        return tmp_path / table

    return copy_table


def test_produced_events_are_counted_and_logged(tmp_path, caplog):
    topic = tmp_path / "topic"
    output = tmp_path / "count"
    for mode, start in (
        ("normal", "2026-01-01T00:00:00"),
        ("OUT_OF_ORDER", "2026-01-01T01:00:20+01:00"),
    ):
        assert (
            run(
                "produce",
                "--topic",
                topic,
                "--mode",
                mode,
                "--count",
                50,
                "--started-at",
                start,
            )
            == 0
        )
        with caplog.at_level(logging.INFO, "tidemark"):
            assert run("count", "--topic", topic, "--output", output, "--once") == 0

    lines = [
        record.message for record in caplog.records if record.name == "tidemark.windows"
    ]
    assert lines == [
        "Window[2026-01-01T00:00:00Z - 2026-01-01T00:00:10Z]: count=28",
        "Window[2026-01-01T00:00:10Z - 2026-01-01T00:00:20Z]: count=22",
        "Window[2026-01-01T00:00:20Z - 2026-01-01T00:00:30Z]: count=28",
    ]
    assert (
        sorted(
            line
            for file in output.glob("lines/*/*.txt")
            for line in file.read_text().splitlines()
        )
        == lines
    )


def test_last_drill_round_refires_a_window(tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tidemark"):
        assert (
            run(
                "drill",
                "--output",
                tmp_path,
                "--count",
                50,
                "--started-at",
                "2026-01-01T00:00:03",
            )
            == 0
        )

    report_indices = [
        n for n, message in enumerate(caplog.messages) if message.startswith("round")
    ]
    windows = [
        message.partition("]")[0]
        for message in caplog.messages
        if message.startswith("Window[")
    ]
    assert (
        len(report_indices) == 3
        and " 0 of them late" not in caplog.messages[report_indices[-1]]
    )
    assert len(set(windows)) < len(windows)


def test_drain_and_archive_write_expected_rows(spark, odd, watched, tmp_path):
    assert (
        run(
            "drain",
            "--dump",
            watched("topic_records"),
            "--output",
            tmp_path / "count",
            "--portion",
            500,
        )
        == 0
    )
    assert (
        run(
            "archive",
            "--arrivals",
            watched("event_arrivals"),
            "--output",
            tmp_path / "archive",
            "--once",
        )
        == 0
    )

    assert_same_rows(
        WindowCountJob(spark, tmp_path / "count").result(),
        test_topics.expected_firings(odd),
    )
    assert_same_rows(
        CompactionJob(spark, tmp_path / "archive").events(), odd.rows(ARRIVALS)
    )


def test_topic_and_output_are_optional(spark, tmp_path, monkeypatch, caplog):
    topics = {"kafka://localhost:9094/events": FolderTopic(spark, tmp_path)}
    monkeypatch.setattr(
        "tidemark.cli.open_topic", lambda session, address: topics[address]
    )
    assert run("produce", "--count", 50, "--started-at", "2026-01-01T00:00:00") == 0
    with caplog.at_level(logging.INFO, "tidemark"):
        assert run("count", "--once") == 0

    assert (
        "Window[2026-01-01T00:00:00Z - 2026-01-01T00:00:10Z]: count=28"
        in caplog.messages
    )


def test_strict_count_fails_on_first_invalid_record_and_resumes_without_strict(
    spark, odd, watched, tmp_path, capsys
):
    command = (
        "count",
        "--dump",
        watched("topic_records"),
        "--output",
        tmp_path / "out",
        "--once",
        "--quiet",
    )
    first_invalid = next(row for row in test_topics.records(odd) if row["reason"])

    assert run(*command, "--strict") == 1
    assert (
        f"partition {first_invalid['partition_id']} at offset {first_invalid['record_offset']}"
        in capsys.readouterr().err
    )
    assert WindowCountJob(spark, tmp_path / "out").result().isEmpty()

    assert run(*command) == 0
    assert_same_rows(
        WindowCountJob(spark, tmp_path / "out").result(),
        test_topics.expected_firings(odd),
    )


def test_status_reports_clock_and_state_size(odd, watched, tmp_path, capsys):
    assert (
        run(
            "trailing",
            "--arrivals",
            watched("event_arrivals"),
            "--output",
            tmp_path / "out",
            "--once",
        )
        == 0
    )
    assert run("status", "--output", tmp_path / "out") == 0

    *_, (_, clock, event_count, _, _) = brute_force.compute_trailing_counts(
        odd.rows(ARRIVALS)
    )
    status = json.loads(capsys.readouterr().out)
    assert (status["batch"], status["clock"], status["window_event_count"]) == (
        format_batch_label(0),
        clock,
        event_count,
    )
    assert 0 < status["held_rows"]["exits"] <= event_count


def test_ingest_reads_a_dump(spark, odd, watched, tmp_path):
    assert (
        run(
            "ingest",
            "--dump",
            watched("topic_records"),
            "--output",
            tmp_path / "out",
            "--once",
        )
        == 0
    )

    assert_same_rows(
        IngestJob(spark, tmp_path / "out").result(), test_topics.expected_landing(odd)
    )


def test_window_jobs_read_an_ingested_topic(spark, odd, watched, tmp_path):
    landing_dir = tmp_path / "landed"
    assert (
        run(
            "ingest",
            "--dump",
            watched("topic_records"),
            "--output",
            landing_dir,
            "--once",
        )
        == 0
    )
    assert (
        run(
            "trailing",
            "--ingested",
            landing_dir,
            "--output",
            tmp_path / "trailing",
            "--once",
        )
        == 0
    )

    times = [row["event_time"] for row in test_topics.valid_records(odd)]
    last_window_count = sum(time >= max(times) - HALF_HOUR for time in times)
    assert TrailingCountJob(spark, tmp_path / "trailing").result().select(
        "arrival_id"
    ).distinct().count() == len(times)
    assert (
        progress(spark, tmp_path / "trailing")["window_event_count"]
        == last_window_count
    )


def test_arrival_jobs_apply_span_and_lateness_options(spark, odd, watched, tmp_path):
    source_args = ("--arrivals", watched("event_arrivals"), "--once")
    rows = odd.rows(ARRIVALS)
    assert (
        run("trailing", *source_args, "--output", tmp_path / "trailing", "--span", 90)
        == 0
    )
    assert (
        run(
            "windows",
            "drops",
            *source_args,
            "--output",
            tmp_path / "drops",
            "--lateness",
            10**10,
        )
        == 0
    )

    expected = brute_force.compute_trailing_counts(rows, 90 * SECOND)
    assert_same_rows(TrailingCountJob(spark, tmp_path / "trailing").result(), expected)
    assert LateDropJob(spark, tmp_path / "drops").result().isEmpty()


def test_batch_commands_write_output_tables(odd, tmp_path, capsys):
    dump, outbox, runs = (
        odd.folder / f"{t}.parquet"
        for t in ("topic_records", "event_outbox", "producer_runs")
    )
    commands = {
        "rebuild": ["--dump", dump, "--window", 60, "--output"],
        "decode": ["--dump", dump, "--redrive", "--output"],
        "publish": [
            "--outbox",
            outbox,
            "--runs",
            runs,
            "--rejects",
            tmp_path / "rejects",
            "--topic",
        ],
        "rehearse": ["--output"],
        "query": ["tumbling_count", "--tables", odd.folder, "--output"],
    }
    for command, arguments in commands.items():
        assert run(command, *arguments, tmp_path / command) == 0
        assert any((tmp_path / command).rglob("*.parquet"))
    assert "LATE_EVENTS" in capsys.readouterr().out


def test_strict_decode_fails_on_invalid_record(odd, tmp_path, capsys):
    assert (
        run(
            "decode",
            "--dump",
            odd.folder / "topic_records.parquet",
            "--output",
            tmp_path,
            "--strict",
        )
        == 1
    )
    assert "invalid record in partition" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["count", "--topic", "topic", "--output", "out", "--window", 0],
        ["count", "--topic", "topic", "--output", "out", "--lateness", -1],
        ["trailing", "--arrivals", "arrivals", "--output", "out", "--span", 0],
        ["produce", "--topic", "topic", "--mode", "LATE"],
    ],
)
def test_invalid_options_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2


def test_every_query_is_listed_with_its_description(capsys):
    assert run("queries") == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
