"""Tests that the distributed primitives return exact results and spread hot keys across tasks."""

from collections import Counter
from math import ceil
from operator import itemgetter
from random import Random
from statistics import median_low

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    SECOND,
    assert_same_rows,
    conf,
    frame,
    group_rows_by,
    arrow_to_rows,
)
from tidemark.distributed.dominance import PRECEDING_WEIGHT, with_preceding_weight
from tidemark.distributed.expand import replicate_rows
from tidemark.distributed.intervals import UNBOUNDED_END, aggregate_covering
from tidemark.distributed.joins import (
    GROUP_ROWS,
    join_group_aggregates,
    join_lookup_table,
)
from tidemark.distributed.quantiles import exact_quantiles
from tidemark.distributed.running import Frame, running_max, running_sum, with_running
from tidemark.distributed.sizing import ROWS_PER_CALL, ROWS_PER_TASK
from tidemark.distributed.slices import SLICE, Slices
from tidemark.distributed.sliding_quantiles import sliding_order_statistics
from tidemark.distributed.sliding_sums import with_sliding_sums

pytestmark = pytest.mark.usefixtures("small_tasks")

SCHEMA = "id long, key string, time long, value long, weight long"
ROW_COUNT = 900
# Disable automatic broadcast joins and AQE partition coalescing so task sizes reflect the partitioning under test.
STATIC_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
}
UDF_CALL_ROWS = 90
SMALL_UDF_CALLS_CONF = {ROWS_PER_TASK: ROW_COUNT // 2, ROWS_PER_CALL: UDF_CALL_ROWS}


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one key, and about half share one time."""
    rng = Random(0)
    return [
        {
            "id": n,
            "key": rng.choices(["hot", None, f"key-{rng.randrange(60)}"], [5, 1, 4])[0],
            "time": rng.choice([7, rng.randrange(-50, 50)]),
            "value": rng.choice(
                [rng.randrange(-9, 9), rng.randrange(-(10**12), 10**12)]
            ),
            "weight": rng.randrange(-2, 4),
        }
        for n in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]


@pytest.fixture
def call_sizes(spark, monkeypatch):
    """Return an accumulator that records the input row count of each grouped or cogrouped Arrow UDF call."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    grouped_apply = GroupedData.applyInArrow
    cogrouped_apply = PandasCogroupedOps.applyInArrow

    def spy_grouped_apply(grouped, func, schema):
        def record_call(table):
            sizes.add((table.num_rows,))
            return func(table)

        return grouped_apply(grouped, record_call, schema)

    def spy_cogrouped_apply(cogrouped, func, schema):
        def record_call(left, right):
            sizes.add((left.num_rows + right.num_rows,))
            return func(left, right)

        return cogrouped_apply(cogrouped, record_call, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_grouped_apply)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", spy_cogrouped_apply)
    return sizes


def max_task_row_count(df):
    task_rows = arrow_to_rows(df.select("*", spark_partition_id().alias("task")))
    return max(Counter(row["task"] for row in task_rows).values())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_for_every_window_frame(spark, rows, keys):
    aggregates = {
        f"{agg_func.__name__}_{window_frame.name}": agg_func("value", window_frame)
        for window_frame in Frame
        for agg_func in (running_sum, running_max)
    }
    result = with_running(
        frame(spark, rows, SCHEMA), aggregates, keys=keys, order=["time", "id"]
    )

    expected = []
    for group in group_rows_by(
        sorted(rows, key=itemgetter("time", "id")), lambda r: keys and r["key"] or 0
    ).values():
        values = [row["value"] for row in group]
        for n, row in enumerate(group):
            windows = (values[:n], values[: n + 1], values[n:], values)
            expected.append(
                (
                    row["id"],
                    *(
                        x
                        for window in windows
                        for x in (sum(window), max(window, default=None))
                    ),
                )
            )
    assert_same_rows(result.select("id", *aggregates), expected)
    assert max_task_row_count(result) < ROW_COUNT / 6


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("lifetime", [1, 9, 1_000])
def test_sliding_sums_include_tied_rows_across_partitions(spark, rows, keys, lifetime):
    options = {"time": col("time"), "lifetime": lifetime, "keys": keys, "row_id": "id"}
    result = with_sliding_sums(
        frame(spark, rows, SCHEMA), {"total": col("value")}, **options
    )

    expected = [
        (
            row["id"],
            sum(
                other["value"]
                for other in group
                if 0 <= row["time"] - other["time"] < lifetime
            ),
        )
        for group in group_rows_by(rows, lambda r: keys and r["key"] or 0).values()
        for row in group
    ]
    assert_same_rows(result.select("id", "total"), expected)
    assert max_task_row_count(result) < ROW_COUNT / 6


def test_slices_split_only_hot_keys(spark, rows):
    df = frame(spark, rows, SCHEMA)
    slices = Slices.of(df, ["time", "id"], 8, ROW_COUNT, keys=["key"])
    groups = group_rows_by(
        arrow_to_rows(slices.assign(df).withColumn("is_cut", slices.is_cut())), "key"
    )

    split_keys = {
        key for key, group in groups.items() if len({row[SLICE] for row in group}) > 1
    }
    assert {"hot"} <= split_keys <= {"hot", None}
    assert all(row["is_cut"] for key in split_keys for row in groups[key])
    assert not Slices.of(df, ["time"], 8, ROW_COUNT, keys=["id"]).cuts()


def test_slices_reject_string_sort_columns(spark, rows):
    with pytest.raises(TypeError, match="key"):
        Slices.of(frame(spark, rows, SCHEMA), ["time", "key"], 8, ROW_COUNT)


def test_preceding_weight_sums_rows_earlier_in_both_orderings(spark, rows):
    first_key = itemgetter("time", "id")
    second_key = itemgetter("value", "id")
    result = with_preceding_weight(
        frame(spark, rows, SCHEMA),
        keys=["key"],
        first=["time", "id"],
        second=["value", "id"],
    )

    expected = [
        (
            row["id"],
            sum(
                o["weight"]
                for o in group
                if first_key(o) < first_key(row) and second_key(o) < second_key(row)
            ),
        )
        for group in group_rows_by(rows, "key").values()
        for row in group
    ]
    assert_same_rows(result.select("id", PRECEDING_WEIGHT), expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_weight_limits_rows_per_udf_call(spark, rows, call_sizes, keys):
    first_key = itemgetter("time", "id")
    second_key = itemgetter("value", "id")
    expected = [
        (
            row["id"],
            sum(
                o["weight"]
                for o in group
                if first_key(o) < first_key(row) and second_key(o) < second_key(row)
            ),
        )
        for group in group_rows_by(rows, lambda r: keys and r["key"] or 0).values()
        for row in group
    ]

    with conf(spark, SMALL_UDF_CALLS_CONF):
        result = with_preceding_weight(
            frame(spark, rows, SCHEMA),
            keys=keys,
            first=["time", "id"],
            second=["value", "id"],
        )
        assert_same_rows(result.select("id", PRECEDING_WEIGHT), expected)
    assert max(call_sizes.value) < 2 * UDF_CALL_ROWS


def test_exact_quantiles(spark, rows):
    keyed_rows = [row for row in rows if row["key"]]
    percentiles = [1, 50, 99, 100]
    result = exact_quantiles(
        frame(spark, keyed_rows, SCHEMA).withColumn("count", lit(3)),
        ["key"],
        percentiles,
    )

    groups = {
        key: sorted(3 * [row["value"] for row in group])
        for key, group in group_rows_by(keyed_rows, "key").items()
    }
    expected = [
        (k, len(v), p, v[ceil(len(v) * p / 100) - 1])
        for k, v in groups.items()
        for p in percentiles
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("within", [9, 10**6])
def test_median_near_zero_is_exact_with_bounded_search_range(spark, rows, within):
    hot_rows = [row for row in rows if row["key"] == "hot"]
    result = exact_quantiles(
        frame(spark, hot_rows, SCHEMA).withColumn("count", lit(1)),
        ["key"],
        [50],
        within,
    )

    assert_same_rows(
        result,
        [("hot", len(hot_rows), 50, median_low(row["value"] for row in hot_rows))],
    )


def test_medians_of_narrow_sliding_windows(spark, rows):
    values = [
        {"time": n * SECOND, "value": row["value"], "count": 1}
        for n, row in enumerate(rows)
    ]
    windows = [
        [row["value"] for row in values[max(n - 9, 0) : n + 1]]
        for n in range(ROW_COUNT)
    ]
    expected = [
        (n * SECOND, (len(window) + 1) // 2, median_low(window))
        for n, window in enumerate(windows)
    ]
    queries_df = frame(
        spark,
        [{"time": time, "rank": rank} for time, rank, _ in expected],
        "time timestamp, rank long",
    )

    result = sliding_order_statistics(
        frame(spark, values, "time timestamp, value long, count long"),
        queries_df,
        9,
        widest=10,
    )
    assert_same_rows(result, expected)
    assert max_task_row_count(result) < ROW_COUNT / 6


def test_sliding_order_statistics_for_arbitrary_ranks(spark, rows):
    counts = Counter((row["time"] * SECOND, row["value"]) for row in rows)
    rng = Random(1)
    values = [
        {"time": time, "value": value, "count": count}
        for (time, value), count in counts.items()
    ]
    queries, expected = [], []
    for time, _ in rng.sample(sorted(counts), 200):
        window = sorted(
            value
            for value_time, value in counts.elements()
            if time - 9 * SECOND <= value_time <= time
        )
        rank = rng.choice([1, len(window), rng.randint(1, len(window))])
        queries.append({"time": time, "rank": rank})
        expected.append((time, rank, window[rank - 1]))

    result = sliding_order_statistics(
        frame(spark, values, "time timestamp, value long, count long"),
        frame(spark, queries, "time timestamp, rank long"),
        span_s=9,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("span_s", "per_second"), [(9, 1), (ROW_COUNT // 2, 1), (1, ROW_COUNT // 3)]
)
def test_sliding_medians_limit_rows_per_udf_call(
    spark, rows, call_sizes, span_s, per_second
):
    counts = Counter(
        (n // per_second * SECOND, row["value"]) for n, row in enumerate(rows)
    )
    values = [
        {"time": time, "value": value, "count": count}
        for (time, value), count in counts.items()
    ]
    windows = {
        time: [
            value
            for value_time, value in counts.elements()
            if time - span_s * SECOND <= value_time <= time
        ]
        for time in group_rows_by(values, "time")
    }
    expected = [
        (time, (len(window) + 1) // 2, median_low(window))
        for time, window in windows.items()
    ]
    queries = [{"time": time, "rank": rank} for time, rank, _ in expected]

    with conf(spark, SMALL_UDF_CALLS_CONF):
        result = sliding_order_statistics(
            frame(spark, values, "time timestamp, value long, count long"),
            frame(spark, queries, "time timestamp, rank long"),
            span_s,
            widest=max(map(len, windows.values())),
        )
        assert_same_rows(result, expected)
    assert max(call_sizes.value) < 2 * UDF_CALL_ROWS


def test_aggregates_intervals_covering_each_point(spark, rows):
    stops = (
        UNBOUNDED_END if row["weight"] == 3 else row["time"] + 9 * row["weight"]
        for row in rows
    )
    intervals = [
        {"start": row["time"], "stop": stop, "value": row["value"]}
        for row, stop in zip(rows, stops)
    ]
    result = aggregate_covering(
        frame(spark, intervals, "start long, stop long, value long"),
        spark.range(-60, 80).toDF("point"),
        {"value": F.sum},
    )

    values_by_point = {
        p: [i["value"] for i in intervals if i["start"] <= p < i["stop"]]
        for p in range(-60, 80)
    }
    assert_same_rows(
        result,
        [(point, sum(values)) for point, values in values_by_point.items() if values],
    )


def test_replicate_rows_spreads_copies_across_tasks(spark):
    copy_counts = [
        {"id": n, "copies": copies}
        for n, copies in enumerate([ROW_COUNT, 1, 0, -3, None, 2])
    ]
    result = replicate_rows(
        frame(spark, copy_counts, "id long, copies long"), "copies", "number"
    )

    assert_same_rows(
        result.drop("copies"),
        [*((0, n) for n in range(ROW_COUNT)), (1, 0), (5, 0), (5, 1)],
    )
    assert max_task_row_count(result) < ROW_COUNT / 6


def test_join_group_aggregates_avoids_hot_key_skew(spark, rows):
    keyed_df = frame(spark, rows, SCHEMA).dropna().repartition(16)
    aggregates_df = keyed_df.groupBy("key").agg(
        F.count("*").alias(GROUP_ROWS), F.min("id").alias("least")
    )

    expected = [
        (row["id"], min(other["id"] for other in group))
        for key, group in group_rows_by(rows, "key").items()
        for row in group
        if key
    ]
    with conf(spark, STATIC_SHUFFLE_CONF):
        result = join_group_aggregates(keyed_df, aggregates_df, ["key"])
        assert_same_rows(result.select("id", "least"), expected)
        assert max_task_row_count(result) < ROW_COUNT / 6


@pytest.mark.parametrize("common_key", ["hot", None])
def test_left_join_group_aggregates_preserves_rows_and_avoids_skew(
    spark, rows, common_key
):
    rows = [row | {"key": common_key} if row["key"] == "hot" else row for row in rows]
    sizes = {
        key: len(group)
        for key, group in group_rows_by(rows, "key").items()
        if key and not key.endswith("0")
    }
    aggregates_df = spark.createDataFrame(
        sizes.items(), "key string, size long"
    ).withColumn(GROUP_ROWS, col("size"))
    keyed_df = frame(spark, rows, SCHEMA).repartition(16)

    with conf(spark, STATIC_SHUFFLE_CONF):
        result = join_group_aggregates(keyed_df, aggregates_df, ["key"], how="left")
        assert_same_rows(
            result.select("id", "size"),
            [(row["id"], sizes.get(row["key"])) for row in rows],
        )
        assert max_task_row_count(result) < ROW_COUNT / 6


def test_lookup_join_salts_hot_keys(spark, rows):
    names = {key: key.upper() for key in ("hot", *(f"key-{n}" for n in range(30, 90)))}
    lookup_df = spark.createDataFrame(names.items(), "key string, name string")

    with conf(spark, STATIC_SHUFFLE_CONF):
        result = join_lookup_table(
            frame(spark, rows, SCHEMA), lookup_df, "key", spread_by=["id"]
        )
        assert_same_rows(
            result.select("id", "name"),
            [(row["id"], names.get(row["key"])) for row in rows],
        )
        assert max_task_row_count(result) < ROW_COUNT / 4
