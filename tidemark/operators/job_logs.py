"""Parse the console logs of counting jobs and audit the jobs from their logged output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    pmod,
    struct,
    unix_seconds,
    when,
)

from tidemark.distributed.joins import join_lookup_table
from tidemark.distributed.running import Frame, running_max, with_running
from tidemark.distributed.staging import materialize_with_metrics, spool
from tidemark.functions.frames import prevent_inlining
from tidemark.functions.instants import is_in_calendar_range
from tidemark.functions.summary_lines import (
    SUMMARY_PREFIX,
    parse_summary_fields,
    extract_summary_text,
)
from tidemark.operators.codec import filter_accepted
from tidemark.operators.tuning import OPTIONS, validate_option_sets

LOGGED_WINDOW_KEY = ("job_id", "window_start", "window_end")


def parse_log_lines(log: DataFrame) -> DataFrame:
    """Parse and deduplicate window summary lines, returning bounds and count or a rejection ``reason``.

    ``line_text`` is kept only for rejected lines.
    """
    fields = parse_summary_fields(col("summary"))
    has_valid_bounds = is_in_calendar_range("window_start") & is_in_calendar_range(
        "window_end"
    )
    reason = (
        when(has_valid_bounds, None)
        .when(col("summary") == "", "malformed")
        .otherwise("bad_time")
    )
    return (
        log.filter(col("line_text").contains(SUMMARY_PREFIX))
        .withColumn("summary", prevent_inlining(extract_summary_text(col("line_text"))))
        .withColumns(fields)
        .withColumn("reason", reason)
        .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
        .drop("summary")
        .distinct()
    )


def summaries(log: DataFrame) -> DataFrame:
    """Return one row per valid summary line in the log."""
    return filter_accepted(parse_log_lines(log)).drop("line_text")


def summarize_logged_windows(lines: DataFrame) -> DataFrame:
    """Return the number of firings and the first and last count and line number, per job and window."""
    return lines.groupBy(*LOGGED_WINDOW_KEY).agg(
        count("*").alias("firings"),
        min_by("event_count", "line_no").alias("first_count"),
        max_by("event_count", "line_no").alias("event_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def find_replay_mismatches(
    log: DataFrame, jobs: DataFrame, option_sets: DataFrame
) -> DataFrame:
    """Return windows whose final counts differ between jobs that read the same topic with the same options."""
    job_options = _with_options(jobs, option_sets)
    windows = summarize_logged_windows(summaries(log))
    return (
        join_lookup_table(
            windows, job_options, "job_id", spread_by=["last_line_no"], source=log
        )
        .filter(isnotnull("window_s"))
        .groupBy("topic", *OPTIONS, "window_start", "window_end")
        .agg(
            count("*").alias("jobs"),
            F.min("event_count").alias("min_count"),
            F.max("event_count").alias("max_count"),
        )
        .filter(col("min_count") != col("max_count"))
    )


def audit_jobs(log: DataFrame, jobs: DataFrame, option_sets: DataFrame) -> DataFrame:
    """Check that each job fired windows, their bounds match its options, and every re-firing adds one event."""
    window_s = col("window_s")
    window_sizes = _with_options(jobs, option_sets).select(
        "job_id", when(window_s >= 1, window_s).alias("window_s")
    )
    previous_firing = running_max(struct("line_no", "event_count"), Frame.BEFORE)
    is_bad_increment = col("event_count") != col("previous.event_count") + 1
    start = unix_seconds("window_start")
    end = unix_seconds("window_end")
    is_misaligned = (pmod(start, window_s) != 0) | (end - start != window_s)
    metrics = {
        "summary_lines": count("*"),
        "refirings": count("previous"),
        "bad_steps": count_if(is_bad_increment),
        "bad_bounds": count_if(is_misaligned),
    }
    lines, line_count = materialize_with_metrics(summaries(log), store=spool)
    lines = with_running(
        lines,
        {"previous": previous_firing},
        keys=LOGGED_WINDOW_KEY,
        order=["line_no"],
        row_count=line_count,
    )
    job_metrics = (
        join_lookup_table(
            lines, window_sizes, "job_id", spread_by=["line_no"], source=log
        )
        .groupBy("job_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    has_no_violations = (col("bad_steps") == 0) & col("bad_bounds").eqNullSafe(0)
    return (
        window_sizes.join(job_metrics, "job_id", "left")
        .fillna(0, list(metrics))
        .withColumn("bad_bounds", when(window_s.isNotNull(), col("bad_bounds")))
        .select(
            "job_id",
            *metrics,
            ((col("summary_lines") > 0) & has_no_violations).alias("passed")
        )
    )


def _with_options(jobs: DataFrame, option_sets: DataFrame) -> DataFrame:
    """Return each job's topic and the options it ran with. Unknown options are null."""
    job_options = join_lookup_table(
        jobs, validate_option_sets(option_sets), "setting_id", spread_by=["job_id"]
    )
    return job_options.select("job_id", "topic", *OPTIONS)
