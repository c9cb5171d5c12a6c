"""Sketch-based estimates and models trained on recorded arrivals."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.user_summaries import UserSummaries
from tidemark.models import delays, drop_risk, send_modes, volume
from tidemark.operators.delivery import estimated_delay_quantiles
from tidemark.session import scratch_path
from tidemark.sources.replay import replay_arrivals
from tidemark.sources.tables import ARRIVALS, PRODUCER_RUNS
from tidemark.streaming.sketches import ActiveUsersJob, HeavyUsersJob


def approx_window_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per minute, half hour and day from stored per-minute sketches."""
    summaries = UserSummaries(spark, scratch_path(spark, "user-summaries"))
    summaries.rebuild(ARRIVALS.read(spark, data_dir))
    return summaries.estimates()


def approx_trailing_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users active in the trailing 30 minutes, once per minute."""
    job = ActiveUsersJob(spark, scratch_path(spark, "active-users"))
    return replay_arrivals(job, data_dir, "user_id")


def approx_heavy_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with over 2% of a half hour's events) without keeping state for every user."""
    job = HeavyUsersJob(spark, scratch_path(spark, "heavy-users"))
    return replay_arrivals(job, data_dir, "user_id")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-partition and topic-wide delay quantiles as a cheap way to size the watermark bound."""
    return estimated_delay_quantiles(ARRIVALS.read(spark, data_dir))


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each producer run and each partition contributes to delivery delay."""
    return delays.attribute_delays(ARRIVALS.read(spark, data_dir))


def delay_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster delivery delays into three regimes, such as immediate, buffered and stalled."""
    return delays.delay_regimes(ARRIVALS.read(spark, data_dir))


def producer_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each producer run's send mode from its arrival pattern."""
    arrivals = ARRIVALS.read(spark, data_dir)
    runs = PRODUCER_RUNS.read(spark, data_dir)
    return send_modes.classify_runs(arrivals, runs)


def drop_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's drop risk using only information available before it arrived."""
    return drop_risk.predict_drop_risk(ARRIVALS.read(spark, data_dir))


def final_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each window's final count as of its first firing."""
    return volume.nowcast_final_counts(ARRIVALS.read(spark, data_dir))


def arrival_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each minute's arrival count from the preceding minutes."""
    return volume.forecast_arrivals(ARRIVALS.read(spark, data_dir))
