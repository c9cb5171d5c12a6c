"""Physical plans of the core operators contain no unnecessary reads, shuffles or Python UDFs."""

import re

import pytest

from tidemark.jobs.publishing import build_outbox_records
from tidemark.models.delays import attribute_delays
from tidemark.operators import codec, panes, producer, trailing, watermarks, windows
from tidemark.operators.lateness import classify_lateness
from tidemark.sources.tables import ARRIVALS, OUTBOX, PRODUCER_RUNS, TOPIC_RECORDS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_main_plan_branch(plan):
    """Return the plan node names from the root down to the first scan, excluding joined branches."""
    nodes = re.findall(r"([A-Z]\w+).* \(\d+\)$", plan.partition("\n\n")[0], re.M)
    return nodes[: nodes.index("Scan")]


def test_tumbling_count_reads_only_event_time_column(spark, recorded, plan_of):
    plan = plan_of(windows.tumbling_counts(ARRIVALS.read(spark, recorded.path)))

    assert "ReadSchema: struct<event_time:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "partial_count" in plan


def test_lateness_classification_does_not_shuffle_or_sort_events(
    spark, recorded, plan_of
):
    plan = plan_of(
        classify_lateness(ARRIVALS.read(spark, recorded.path)).events.select("outcome")
    )

    assert not {"Exchange", "Sort"} & set(get_main_plan_branch(plan))
    assert (
        "ReadSchema: struct<arrival_id:bigint,arrived_at:timestamp,event_time:timestamp>"
        in plan
    )


def test_decode_parses_json_once_without_shuffle_or_python_udf(
    spark, recorded, plan_of
):
    plan = plan_of(
        codec.filter_accepted(codec.decode(TOPIC_RECORDS.read(spark, recorded.path)))
    )

    assert not re.search("Exchange|Python", plan)
    assert plan.count("from_json(") == 1


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "operator", [watermarks.trace, trailing.last_view_before_click]
)
def test_running_aggregate_shuffles_once_and_avoids_single_partition(
    spark, odd, plan_of, operator
):
    plan = plan_of(operator(ARRIVALS.read(spark, odd.path)))

    assert get_main_plan_branch(plan).count("Exchange") == 1
    assert not re.search("SinglePartition|Python", plan)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "operator", [trailing.trailing_counts, trailing.trailing_counts_as_known]
)
def test_trailing_counts_avoid_self_join(spark, odd, plan_of, operator):
    plan = plan_of(operator(ARRIVALS.read(spark, odd.path)))

    assert not re.search(r"keys \[1\]: \[arrival_id", plan)


def test_trailing_counts_shuffle_events_twice(spark, recorded, plan_of):
    assert (
        get_main_plan_branch(
            plan_of(trailing.trailing_counts(ARRIVALS.read(spark, recorded.path)))
        ).count("Exchange")
        == 2
    )


def test_outbox_is_deduplicated_ordered_and_scheduled_in_one_shuffle(
    spark, recorded, plan_of, tmp_path
):
    outbox_df = OUTBOX.read(spark, recorded.path)
    runs_df = PRODUCER_RUNS.read(spark, recorded.path)
    plan = plan_of(build_outbox_records(outbox_df, runs_df, str(tmp_path)))

    assert get_main_plan_branch(plan).count("Exchange") == 1
    assert "event_outbox.parquet" in plan and "Python" not in plan


def test_latest_panes_use_one_aggregation_without_explode(spark, recorded, plan_of):
    nodes = get_main_plan_branch(
        plan_of(panes.latest_panes(ARRIVALS.read(spark, recorded.path)))
    )

    assert (nodes.count("Exchange"), nodes.count("Generate")) == (1, 0)


def test_run_effects_read_materialized_delays_without_shuffle_or_join(
    spark, odd, plan_of
):
    plan = plan_of(attribute_delays(ARRIVALS.read(spark, odd.path), max_sweeps=2))

    assert "deliveries" in plan
    assert not re.search("Exchange|Join|event_arrivals", plan)


@pytest.mark.usefixtures("small_tasks")
def test_runs_that_fit_in_one_task_are_ordered_in_one_scan(spark, recorded, plan_of):
    short_runs_df = OUTBOX.read(spark, recorded.path).filter("seq < 2")
    plan = plan_of(producer.with_sequential_send_order(short_runs_df))

    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "operator",
    [panes.lifecycle, trailing.trailing_counts, trailing.trailing_counts_as_known],
)
def test_avoids_cartesian_products_and_nested_loop_joins(spark, odd, plan_of, operator):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(operator(ARRIVALS.read(spark, odd.path)))
    )
