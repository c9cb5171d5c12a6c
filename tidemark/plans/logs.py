"""Queries that parse and audit the console logs of window count jobs."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.window_logs import WindowLogStore
from tidemark.operators import job_logs
from tidemark.plans.sql import SECOND, WINDOW_BOUNDS
from tidemark.session import scratch_path
from tidemark.sources.tables import JOB_LOG, JOB_RUNS, WINDOW_SETTINGS

_INSTANT = r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)Z"
_SUMMARIES = rf"""
matches AS (
    SELECT DISTINCT job_id, line_no, regexp_extract(line_text,
        'Window\[{_INSTANT} - {_INSTANT}\]: count=(\d{{1,18}})[ \t\r\n]*$', ['s', 'e', 'n']) AS found
    FROM job_log),
parsed AS (
    SELECT job_id, line_no, epoch_us(try_cast(found.s AS TIMESTAMP)) AS s,
           epoch_us(try_cast(found.e AS TIMESTAMP)) AS e, try_cast(found.n AS BIGINT) AS n
    FROM matches WHERE found.s >= '0001' AND found.e >= '0001'),
summaries AS (FROM parsed WHERE s IS NOT NULL AND e IS NOT NULL)"""


def _read_logs_and_options(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table.read(spark, data_dir) for table in (JOB_LOG, JOB_RUNS, WINDOW_SETTINGS)
    ]


def window_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job logs and return the latest count for each logged window."""
    store = WindowLogStore(spark, scratch_path(spark, "window-logs"))
    store.load(JOB_LOG.read(spark, data_dir))
    return store.read()


WINDOW_LOG_JOB_SQL = f"""
WITH {_SUMMARIES}
SELECT job_id, {WINDOW_BOUNDS}, count(*) AS firings, arg_min(n, line_no) AS first_count,
       arg_max(n, line_no) AS event_count, max(line_no) AS last_line_no
FROM summaries GROUP BY job_id, s, e"""


def replay_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose final counts differ between replays with the same topic and settings."""
    return job_logs.find_replay_mismatches(*_read_logs_and_options(spark, data_dir))


REPLAY_LOG_DIFF_SQL = f"""
SELECT topic, coalesce(window_s, 10) AS window_s, coalesce(watermark_s, 5) AS watermark_s,
       coalesce(lateness_s, 5) AS lateness_s, window_start, window_end, count(*) AS jobs,
       min(event_count) AS min_count, max(event_count) AS max_count
FROM ({WINDOW_LOG_JOB_SQL}) JOIN job_runs USING (job_id) JOIN window_settings USING (setting_id)
GROUP BY ALL HAVING min_count <> max_count"""


def window_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each job's window bounds match its settings and that each refiring adds exactly one event."""
    return job_logs.audit_jobs(*_read_logs_and_options(spark, data_dir))


WINDOW_LOG_AUDIT_SQL = f"""
WITH {_SUMMARIES},
steps AS (SELECT *, n - lag(n) OVER (PARTITION BY job_id, s, e ORDER BY line_no) AS step FROM summaries),
sizes AS (
    SELECT setting_id, coalesce(window_s, 10) * {SECOND} AS size FROM window_settings WHERE size > 0)
SELECT job_id, count(line_no) AS summary_lines, count(step) AS refirings,
       count(*) FILTER (step <> 1) AS bad_steps,
       if(size IS NULL, NULL, count(*) FILTER (s % size <> 0 OR e <> s + size)) AS bad_bounds,
       (summary_lines > 0 AND bad_steps = 0 AND bad_bounds = 0) IS TRUE AS passed
FROM job_runs LEFT JOIN sizes USING (setting_id) LEFT JOIN steps USING (job_id) GROUP BY job_id, size"""
