"""Approximations stay within their error bounds, and models outperform naive baselines on held-out data."""

from collections import Counter
from math import ceil, floor
from operator import itemgetter
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, timestamp_seconds

from tests import brute_force
from tests.feeding import FileStreamFeeder, split_into_batches
from tests.support import (
    HALF_HOUR,
    MINUTE,
    SECOND,
    assert_same_rows,
    frame,
    group_rows_by,
    arrow_to_rows,
)
from tidemark.models import delays, drop_risk, send_modes, volume
from tidemark.plans import estimates
from tidemark.sources.tables import ARRIVALS, PRODUCER_RUNS
from tidemark.streaming.sketches import ActiveUsersJob, HeavyUsersJob


def get_sorted_visits(tables):
    rows = (row for row in tables.rows(ARRIVALS) if row["user_id"] is not None)
    return sorted(rows, key=itemgetter("arrived_at"))


def get_ordered_arrivals(tables):
    return brute_force.sort_by_arrival(tables.rows(ARRIVALS))


def mean_squared_error(predictions, actuals):
    return fmean(
        (predicted - actual) ** 2
        for predicted, actual in zip(predictions, actuals, strict=True)
    )


def assert_active_users(result, rows):
    rows_by_minute = group_rows_by(
        rows, lambda row: row["arrived_at"] // MINUTE * MINUTE + MINUTE
    )
    snapshots = arrow_to_rows(result)
    assert sorted(snapshot["mark_time"] for snapshot in snapshots) == sorted(
        rows_by_minute
    )
    for snapshot in snapshots:
        user_ids = [
            row["user_id"]
            for lag in range(30)
            for row in rows_by_minute[snapshot["mark_time"] - lag * MINUTE]
        ]
        assert snapshot["event_count"] == len(user_ids)
        assert abs(snapshot["approx_users"] - len(set(user_ids))) <= 2 + 0.04 * len(
            set(user_ids)
        )


def assert_heavy_users(result, rows):
    reported = group_rows_by(arrow_to_rows(result), "period_start")
    for start, events in group_rows_by(
        rows, lambda row: row["arrived_at"] // HALF_HOUR * HALF_HOUR
    ).items():
        counts, total, heavy_users = (
            Counter(row["user_id"] for row in events),
            len(events),
            reported.pop(start, []),
        )
        assert {user for user in counts if counts[user] > 0.02 * total} <= {
            row["user_id"] for row in heavy_users
        }
        for row in heavy_users:
            assert row["period_total"] == total
            assert 0.01 * total <= row["approx_count"] <= counts[row["user_id"]]
            assert counts[row["user_id"]] - row["approx_count"] <= 0.005 * total
    assert not reported


def test_approx_users_per_period_from_stored_sketches(spark, tables):
    rows = [row for row in get_sorted_visits(tables) if row["event_time"] is not None]
    users_by_period = {
        (period_s, index * period_s * SECOND): [row["user_id"] for row in events]
        for period_s in (60, 1_800, 86_400)
        for index, events in group_rows_by(
            rows, lambda row: row["event_time"] // (period_s * SECOND)
        ).items()
    }
    for row in arrow_to_rows(estimates.approx_window_users(spark, tables.path)):
        users = users_by_period.pop((row["period_s"], row["period_start"]))
        assert row["event_count"] == len(users)
        assert abs(row["approx_users"] - len(set(users))) <= 2 + 0.04 * len(set(users))
    assert not users_by_period


def test_active_users(spark, tables):
    assert_active_users(
        estimates.approx_trailing_users_stream(spark, tables.path),
        get_sorted_visits(tables),
    )


def test_heavy_users(spark, tables):
    assert_heavy_users(
        estimates.approx_heavy_users_stream(spark, tables.path),
        get_sorted_visits(tables),
    )


@pytest.mark.parametrize(
    ("make", "check", "state", "size"),
    [
        (ActiveUsersJob, assert_active_users, "minutes", 30),
        (HeavyUsersJob, assert_heavy_users, "summary", 1),
    ],
)
def test_sketch_state_survives_mid_period_restarts(
    spark, recorded_dense, tmp_path, make, check, state, size
):
    rows = get_sorted_visits(recorded_dense)[:9_000]
    feeder = FileStreamFeeder(spark, tmp_path, make, ARRIVALS)
    for batch_id, batch in enumerate(split_into_batches(rows, 4, 0)):
        job = feeder.send_with_crash(batch) if batch_id == 2 else feeder.send(batch)

    check(job.result(), rows)
    assert spark.read.parquet((job.state() / state).path).count() <= size


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = group_rows_by(get_ordered_arrivals(tables), "partition_id") | {
        None: get_ordered_arrivals(tables)
    }
    rows = arrow_to_rows(estimates.approx_delay_quantiles(spark, tables.path))

    assert Counter(row["partition_id"] for row in rows) == dict.fromkeys(groups, 4)
    for row in rows:
        sorted_delays = sorted(map(brute_force.delay_ms, groups[row["partition_id"]]))
        percent = row["quantile_percent"]
        low = floor(len(sorted_delays) * (percent - 0.5) / 100)
        high = ceil(len(sorted_delays) * (percent + 0.5) / 100)
        assert row["event_count"] == len(sorted_delays)
        assert row["delay_ms"] in sorted_delays[max(low - 1, 0) : high]


def test_delay_attribution_matches_median_polish(spark, tables):
    expected = brute_force.median_polish(tables.rows(ARRIVALS))

    assert_same_rows(estimates.delay_attribution(spark, tables.path), expected)


def test_three_regime_mixture_fits_delays_better_than_single_gaussian(spark, tables):
    x = np.arcsinh(
        [brute_force.delay_ms(row) / 1_000 for row in get_ordered_arrivals(tables)]
    )
    regime, weight, mean, stddev = np.array(
        sorted(estimates.delay_regimes(spark, tables.path).collect())
    ).T
    log_likelihood = np.logaddexp.reduce(
        np.log(weight / stddev) - ((x[:, None] - mean) / stddev) ** 2 / 2, axis=1
    )

    assert (
        list(regime) == [1, 2, 3] and list(mean) == sorted(mean) and min(stddev) >= 0.01
    )
    assert (weight.sum(), weight @ mean) == pytest.approx((1, x.mean()), abs=0.001)
    assert log_likelihood.mean() >= -np.log(x.std()) - 0.5 + 0.2


@pytest.mark.parametrize(
    ("delays_ms", "regimes"), [([5, 5, 9], 0), ([10**9, 10**9 + 1, 10**9 + 2], 3)]
)
def test_regimes_require_three_distinct_delays(spark, delays_ms, regimes):
    rows = [{"arrived_at": 1_000 * delay, "event_time": 0} for delay in delays_ms]

    assert delays.delay_regimes(frame(spark, rows, ARRIVALS.schema)).count() == regimes


def test_send_mode_classifier_accuracy_on_held_out_runs(spark, recorded_dense):
    rows = arrow_to_rows(estimates.producer_mode_classifier(spark, recorded_dense.path))
    held_out = [row for row in rows if row["held_out"] and row["send_mode"]]

    assert len(held_out) >= 400
    assert fmean(row["predicted_mode"] == row["send_mode"] for row in held_out) >= 0.85


def test_held_out_labels_do_not_leak_into_classifier(spark, odd):
    arrivals_df = ARRIVALS.read(spark, odd.path)
    runs = odd.rows(PRODUCER_RUNS)
    relabelled = [
        run | {"send_mode": "OUT_OF_ORDER"} if run["run_id"] % 5 == 0 else run
        for run in runs
    ]
    original_df, relabelled_df, untrained_df = (
        send_modes.classify_runs(
            arrivals_df, frame(spark, labels, PRODUCER_RUNS.schema)
        )
        for labels in (runs, relabelled, [])
    )
    modes = brute_force.get_send_modes(runs)
    run_sizes = Counter(row["run_id"] for row in get_ordered_arrivals(odd))
    expected = [
        (run, size, modes.get(run), run % 5 == 0)
        for run, size in run_sizes.items()
        if run is not None
    ]

    assert_same_rows(original_df.drop("predicted_mode"), expected)
    assert_same_rows(
        relabelled_df.drop("send_mode"), arrow_to_rows(original_df.drop("send_mode"))
    )
    assert {row.predicted_mode for row in untrained_df.collect()} == {"NORMAL"}


def test_drop_risk_outperforms_base_rate_on_held_out_runs(spark, recorded):
    splits = group_rows_by(
        arrow_to_rows(estimates.drop_risk_model(spark, recorded.path)), "held_out"
    )
    base_rate = fmean(row["dropped"] for row in splits[False])
    labels = [row["dropped"] for row in splits[True]]

    assert len(labels) >= 2_000
    assert mean_squared_error(
        [row["risk"] for row in splits[True]], labels
    ) <= 0.7 * mean_squared_error([base_rate] * len(labels), labels)


def test_drop_risk_labels_every_arrival(spark, odd_in_small_tasks):
    rows = get_ordered_arrivals(odd_in_small_tasks)
    outcomes, _ = brute_force.simulate_windows(row["event_time"] for row in rows)
    expected = [
        (
            row["arrival_id"],
            outcome == "dropped",
            row["run_id"] is not None and row["run_id"] % 5 == 0,
        )
        for row, (_, outcome) in zip(rows, outcomes)
    ]
    result_df = estimates.drop_risk_model(spark, odd_in_small_tasks.path)

    assert_same_rows(result_df.filter("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_drop_features_use_only_earlier_arrivals(spark, odd):
    def build_features(rows):
        examples = drop_risk.build_drop_examples(
            frame(spark, rows, ARRIVALS.schema)
        ).collect()
        return {example.arrival_id: example.features for example in examples}

    rows = get_ordered_arrivals(odd)
    delayed_row = rows[450] | {
        "arrived_at": rows[450]["arrived_at"] + MINUTE,
        "event_time": 0,
    }

    assert (
        build_features([*rows[:450], delayed_row]).items()
        <= build_features(rows).items()
    )


def test_nowcast_outperforms_on_time_count_baseline(spark, recorded_dense):
    rows = arrow_to_rows(estimates.final_count_nowcast(spark, recorded_dense.path))
    predicted, on_time, final = (
        [r[f"{name}_count"] for r in rows] for name in ("predicted", "on_time", "final")
    )

    assert all(prediction >= count for prediction, count in zip(predicted, on_time))
    assert mean_squared_error(predicted, final) < mean_squared_error(on_time, final)


def test_nowcast_ignores_arrivals_after_window_fires(spark, odd):
    def run_nowcast(rows):
        result = arrow_to_rows(
            volume.nowcast_final_counts(frame(spark, rows, ARRIVALS.schema))
        )
        return {row.pop("window_start"): row for row in result}

    rows = get_ordered_arrivals(odd)
    midpoint = (rows[0]["arrived_at"] + rows[-1]["arrived_at"]) / 2
    outcomes, firings = brute_force.simulate_windows(row["event_time"] for row in rows)
    _, training_firings = brute_force.simulate_windows(
        row["event_time"] for row in rows if row["arrived_at"] < midpoint
    )
    final_counts = Counter(start for start, _ in outcomes)
    full = run_nowcast(rows)
    truncated = run_nowcast([*rows[:-25], rows[-1] | {"event_time": 0}])

    assert {
        start: (row["on_time_count"], row["final_count"]) for start, row in full.items()
    } == {
        start: (count, final_counts[start])
        for start, pane, count in firings[len(training_firings) :]
        if pane == 0
    }
    assert truncated
    for start, row in truncated.items():
        assert row["predicted_count"] == pytest.approx(full[start]["predicted_count"])


@pytest.mark.parametrize("size", ["recorded", "recorded_dense"])
def test_forecast_outperforms_last_value_and_mean_baselines(spark, request, size):
    tables = request.getfixturevalue(size)
    counts_by_minute = Counter(
        row["arrived_at"] // MINUTE for row in tables.rows(ARRIVALS)
    )
    series = [
        counts_by_minute[minute]
        for minute in range(min(counts_by_minute), max(counts_by_minute) + 1)
    ]
    train_size = ceil(len(series) / 2)
    rows = sorted(estimates.arrival_volume_forecast(spark, tables.path).collect())
    forecast_mse = mean_squared_error(
        [row.predicted_count for row in rows], series[train_size:]
    )

    assert [row.arrival_count for row in rows] == series[train_size:]
    assert forecast_mse < mean_squared_error(
        series[train_size - 1 : -1], series[train_size:]
    )
    assert forecast_mse < mean_squared_error(
        [fmean(series[:train_size])] * len(rows), series[train_size:]
    )


def test_dense_traffic_forecast_is_robust_to_bursts(spark):
    rng = Random(0)
    burst_minutes = {40, 41, 42, 150, 151, 400, 401, 402, 403}
    series = [
        round(rng.gauss(1_000, 60)) * (4 if minute in burst_minutes else 1)
        for minute in range(600)
    ]
    counts_df = spark.createDataFrame(enumerate(series), "minute long, arrivals long")
    arrivals_df = counts_df.withColumn(
        "n", explode(sequence(lit(1), "arrivals"))
    ).select(
        timestamp_seconds(60 * col("minute") + pmod(F.hash("minute", "n"), 60)).alias(
            "arrived_at"
        )
    )
    predicted = [
        row.predicted_count
        for row in sorted(volume.forecast_arrivals(arrivals_df).collect())
    ]

    assert mean_squared_error(predicted, series[300:]) < mean_squared_error(
        series[299:-1], series[300:]
    )
    assert predicted[110:170] == pytest.approx([1_000] * 60, rel=0.25)


def test_forecast_uses_only_earlier_minutes(spark, odd):
    def run_forecast(rows):
        result = arrow_to_rows(
            volume.forecast_arrivals(frame(spark, rows, ARRIVALS.schema))
        )
        return {row["minute_start"]: row["predicted_count"] for row in result}

    rows = odd.rows(ARRIVALS)
    last_arrival = max(rows, key=itemgetter("arrived_at"))

    assert run_forecast(rows + 500 * [last_arrival]) == pytest.approx(
        run_forecast(rows)
    )
