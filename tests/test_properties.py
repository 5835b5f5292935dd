"""Laws the analyses must obey on real tables, and independence from partitioning and time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.operators import balance, profiles
from tallyflow.plans import jobs
from tallyflow.sources import store
from tests.helpers import same_rows, spark_rows


@pytest.fixture(scope="module")
def flow(spark, odd_tables):
    return jobs.flow_of(spark, odd_tables).cache()


def test_volume_plus_net_is_twice_inflow(flow):
    assert flow.filter(F.col("volume") + F.col("net_flow") != 2 * F.col("inflow")).count() == 0


def test_last_overall_balance_is_the_total_net_flow(flow):
    overall = balance.overall_balance(balance.network_totals(flow))
    last = overall.orderBy(F.desc("epoch_s")).first().balance
    assert last == flow.agg(F.sum("net_flow")).first()[0]


def test_two_level_running_sum_equals_one_window(flow):
    network = balance.network_totals(flow)
    whole = Window.orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    single = network.withColumn("balance", F.sum("net_flow").over(whole)).select(*balance.BALANCE_COLUMNS)
    assert same_rows(spark_rows(balance.overall_balance(network)), spark_rows(single))


def test_each_day_ends_at_its_net_flow(flow):
    daily = balance.daily_balance(balance.network_totals(flow))
    ends = daily.groupBy("date_text").agg(F.max_by("balance", "epoch_s").alias("end"), F.sum("net_flow").alias("net"))
    assert ends.filter(F.col("end") != F.col("net")).count() == 0


def test_quantile_ranks_are_within_tolerance(flow):
    quantiles = {r.slot: r for r in profiles.slot_net_flow_quantiles(flow).collect()}
    values = {}
    for r in flow.select("slot", "net_flow").collect():
        values.setdefault(r.slot, []).append(r.net_flow)
    for slot, vals in values.items():
        vals.sort()
        n = len(vals)
        q = quantiles[slot]
        assert q.rows == n
        for value, frac in ((q.p50, 0.5), (q.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("partitions,zone", [("3", "Europe/Amsterdam"), ("17", "America/Los_Angeles")])
def test_results_ignore_partitions_and_zone(spark, small_tables, partitions, zone):
    base = spark_rows(jobs.flow_of(spark, small_tables))
    peaks_base = spark_rows(jobs.peak_intensity(spark, small_tables))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert same_rows(spark_rows(jobs.flow_of(spark, small_tables)), base)
        assert same_rows(spark_rows(jobs.peak_intensity(spark, small_tables)), peaks_base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job, name", [
    (jobs.peak_intensity, "maximum"), (jobs.site_flow, "flow"), (jobs.rush_averages, "point_rush"),
    (jobs.overall_balance, "overallbudget"), (jobs.daily_balance, "budget"),
])
def test_saved_results_follow_new_data(spark, tmp_path, job, name):
    """A file that arrives between two calls shows in what is returned and in what is saved."""
    from tests import golden

    counts = golden.counts(spark)
    counts.filter("date_text = '30-06-15'").write.parquet(f"{tmp_path}/readings.parquet")
    golden.raw_sites(spark).write.parquet(f"{tmp_path}/site_rows.parquet")
    before = spark_rows(job(spark, str(tmp_path)))
    counts.filter("date_text = '01-07-15'").write.mode("append").parquet(f"{tmp_path}/readings.parquet")
    counts.selectExpr("channel_id", "date_text", "slot", "category", "intensity * 3 AS intensity", "epoch_s").filter(
        "date_text = '30-06-15'").write.mode("append").parquet(f"{tmp_path}/readings.parquet")
    after = spark_rows(job(spark, str(tmp_path)))
    assert not same_rows(before, after)
    assert same_rows(spark_rows(store.read_result(spark, name)), after)
