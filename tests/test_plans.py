"""Physical plans: one scan of the fact table, pushed filters, no Python and no nested loops."""

from __future__ import annotations

import pytest

from tallyflow.operators import flow, peaks, rush
from tallyflow.plans import jobs


def plan_text(df) -> str:
    """The executed plan after adaptive re-planning, without the initial plan."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def inputs(spark, small_tables):
    return jobs.readings(spark, small_tables), jobs.dimension_of(spark, small_tables)


def fact_scans(plan: str) -> int:
    return plan.count("readings.parquet")


@pytest.mark.parametrize("name", ["peaks", "rush", "flow"])
def test_fact_table_is_scanned_once_without_python(inputs, name):
    counts, sites = inputs
    df = {
        "peaks": lambda: peaks.peak_intensity(counts),
        "rush": lambda: rush.rush_averages(counts),
        "flow": lambda: flow.site_flow(counts, sites),
    }[name]()
    plan = plan_text(df)
    assert fact_scans(plan) == 1
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in plan


def test_rush_slot_filter_reaches_the_scan(inputs):
    counts, _ = inputs
    plan = plan_text(rush.rush_averages(counts))
    assert "PushedFilters" in plan and "In(slot" in plan


def test_flow_broadcasts_the_dimension(inputs):
    counts, sites = inputs
    plan = plan_text(flow.site_flow(counts, sites))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_peaks_limit_each_group_before_the_shuffle(inputs):
    counts, _ = inputs
    df = peaks.peak_intensity(counts)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_count_parse_is_not_copied_into_the_rejects_filter(spark, small_tables):
    from tallyflow.sources import counts as count_lines

    df = count_lines.good_rows(count_lines.parse_count_lines(jobs.csv_lines(spark, small_tables)))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # Split on newlines only: the plan text holds a literal carriage return.
    filters = [line for line in optimized.split("\n") if line.strip(" +-:").startswith("Filter")]
    assert filters
    assert not any("gettimestamp" in line or "split(" in line for line in filters)


def test_month_filter_reaches_the_scan(inputs):
    from tallyflow.operators import quality

    plan = plan_text(quality.within_month(inputs[0], "2015-10"))
    assert "GreaterThanOrEqual(epoch_s,1443657600)" in plan and "LessThan(epoch_s,1446336000)" in plan


def test_fault_report_aggregates_before_its_first_shuffle(inputs):
    from tallyflow.operators import quality

    plan = plan_text(quality.reading_fault_report(inputs[0]))
    below = plan[plan.rindex("Exchange hashpartitioning"):]  # the plan lists the scan last
    assert "HashAggregate" in below


def test_jobs_may_replace_a_table_at_the_same_time(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from tallyflow.sources.store import read_current, replace_table

    path = f"{scratch}/replaced-at-once"

    def replace(version: int) -> None:
        replace_table(spark.range(200, numPartitions=20).selectExpr(f"{version} AS version"), path)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(replace, range(8)))
    (row,) = read_current(spark, path).groupBy("version").count().collect()
    assert row["count"] == 200
