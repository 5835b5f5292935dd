"""The invented golden network, analysis by analysis, with hand-worked expected rows."""

from __future__ import annotations

import datetime

import pytest

from tallyflow.operators import balance, dimension, flow, markers, peaks, profiles, quality, rush, totals
from tests import golden
from tests.helpers import epoch, spark_rows


@pytest.fixture(scope="module")
def counts(spark):
    return golden.counts(spark)


@pytest.fixture(scope="module")
def sites(spark):
    return dimension.build_sites(golden.raw_sites(spark))


@pytest.fixture(scope="module")
def site_flow(counts, sites):
    return flow.site_flow(counts, sites)


def test_sites(sites):
    got = sorted(spark_rows(sites.select("channel_id", "street", "x_rd", "y_rd")))
    assert got == [
        ("1150-1", "Birch Road", 99000, 456000),
        ("1150-2", "Alder Road", 136000, 456000),
        ("1156-1", "Cedar Lane", 134144, 458090),
        ("1156-2", "Cedar Lane", 134144, 458090),
        ("1158-1", "Dune Path", None, None),
    ]


def test_peaks_keep_ties_and_skip_all_zero_channels(counts):
    got = sorted(spark_rows(peaks.peak_intensity(counts).select("channel_id", "date_text", "slot", "peak")))
    assert got == [
        ("1150-1", "01-07-15", "07:45", 500),
        ("1150-1", "30-06-15", "10:15", 500),
        ("1150-2", "01-07-15", "07:45", 1001),
        ("1156-1", "01-07-15", "08:00", 501),
        ("1160-1", "30-06-15", "08:00", 9),
        ("1160-2", "30-06-15", "08:00", 4),
    ]


def test_peak_markers_grade_strictly(counts, sites):
    placed = markers.peak_markers(peaks.peak_intensity(counts), sites)
    got = sorted(spark_rows(placed.select("channel_id", "peak", "severity", "label")))
    assert got == [
        ("1150-1", 500, "green", "Maximum intensity: 500"),
        ("1150-1", 500, "green", "Maximum intensity: 500"),
        ("1150-2", 1001, "red", "Maximum intensity: 1001"),
        ("1156-1", 501, "orange", "Maximum intensity: 501"),
    ]


def test_rush_means_include_period_ends(counts):
    got = spark_rows(rush.rush_averages(counts))
    assert got == [("1150", 100.5, 20.0, 30.0, 80.0)]


def test_rush_marker_is_red_but_reads_truncated(counts, sites):
    got = spark_rows(markers.rush_markers(rush.rush_averages(counts), sites).select(
        "site_id", "channel_id", "severity", "label"))
    assert got == [(
        "1150", "1150-1", "red",
        "Morning average intensity in: 100, Morning average intensity out: 30, "
        "Evening average intensity in: 20, Evening average intensity out: 80",
    )]


def test_site_flow(site_flow):
    got = sorted(spark_rows(site_flow.select(
        "site_id", "date_text", "slot", "inflow", "outflow", "net_flow", "volume")))
    assert got == sorted([
        ("1150", "30-06-15", "08:00", 101, 30, 71, 131),
        ("1156", "30-06-15", "08:00", 7, 0, 7, 7),
        ("1150", "30-06-15", "17:00", 20, 80, -60, 100),
        ("1150", "01-07-15", "07:45", 500, 1001, -501, 1501),
        ("1156", "01-07-15", "08:00", 501, 0, 501, 501),
    ])


def test_balances_cross_the_month_boundary(site_flow):
    network = balance.network_totals(site_flow)
    overall = {r.epoch_s: r.balance for r in balance.overall_balance(network).collect()}
    daily = {r.epoch_s: r.balance for r in balance.daily_balance(network).collect()}
    assert overall == {
        epoch("30-06-15", "08:00"): 78, epoch("30-06-15", "17:00"): 18,
        epoch("01-07-15", "07:45"): -483, epoch("01-07-15", "08:00"): 18,
    }
    assert daily == {
        epoch("30-06-15", "08:00"): 78, epoch("30-06-15", "17:00"): 18,
        epoch("01-07-15", "07:45"): -501, epoch("01-07-15", "08:00"): 0,
    }


def test_network_profile_in_last_observed_order(site_flow):
    daily = balance.daily_balance(balance.network_totals(site_flow))
    got = spark_rows(profiles.network_profile(daily).select(
        "slot", "mean_net", "min_net", "max_net", "mean_balance"))
    assert got == [
        ("17:00", -60.0, -60, -60, 18.0),
        ("07:45", -501.0, -501, -501, -501.0),
        ("08:00", 289.5, 78, 501, 39.0),
    ]


def test_site_profile_in_last_observed_order(site_flow):
    got = spark_rows(profiles.site_profile(site_flow, "1150").select(
        "slot", "mean_net", "mean_in", "neg_mean_out"))
    assert got == [
        ("08:00", 71.0, 101.0, -30.0),
        ("17:00", -60.0, 20.0, -80.0),
        ("07:45", -501.0, 500.0, -1001.0),
    ]


def test_unknown_site_profile_is_empty(site_flow):
    assert profiles.site_profile(site_flow, "9999").count() == 0


def test_distribution_has_a_column_per_dimension_site(site_flow, sites):
    matrix = profiles.flow_distribution(site_flow, profiles.dimension_site_ids(sites))
    assert matrix.columns == ["slot", "flow_1150", "flow_1156", "flow_1158"]
    assert spark_rows(matrix) == [
        ("07:45", -501.0, None, None),
        ("08:00", 71.0, 254.0, None),
        ("17:00", -60.0, None, None),
    ]


def test_load_summary(counts):
    assert spark_rows(quality.load_summary(counts)) == [
        ("01-07-15", datetime.date(2015, 6, 30).isoformat(), 1001)
    ]


def test_one_sided_intervals_are_disjoint_from_flow(counts, sites, site_flow):
    one_sided = flow.one_sided_intervals(counts, sites)
    sided = {(r.site_id, r.epoch_s): (r.side, r.total) for r in one_sided.collect()}
    assert sided == {
        ("1150", epoch("30-06-15", "10:00")): ("in", 100),
        ("1150", epoch("30-06-15", "10:15")): ("in", 500),
    }
    flow_keys = {(r.site_id, r.epoch_s) for r in site_flow.collect()}
    assert not flow_keys & set(sided)


def test_gap_report_finds_runs_within_and_across_days(counts):
    got = sorted(
        spark_rows(quality.channel_gap_report(counts).select(
            "channel_id", "start_date_text", "start_slot", "missing_intervals"))
    )
    assert got == [
        ("1150-1", "30-06-15", "08:15", 7),
        ("1150-1", "30-06-15", "10:30", 26),
        ("1150-1", "30-06-15", "17:15", 58),
        ("1150-2", "30-06-15", "08:15", 35),
        ("1150-2", "30-06-15", "17:15", 58),
        ("1156-1", "30-06-15", "08:15", 95),
        ("1156-2", "30-06-15", "08:15", 95),
    ]


def test_direction_imbalance_against_the_site_share(site_flow):
    daily = flow.daily_site_volume(site_flow)
    got = sorted(spark_rows(flow.site_direction_imbalance(daily).select(
        "site_id", "date_text", "inbound_share", "usual_share", "unusual")))
    assert got == [
        ("1150", "01-07-15", round(500 / 1501, 6), round(621 / 1732, 6), False),
        ("1150", "30-06-15", round(121 / 231, 6), round(621 / 1732, 6), False),
        ("1156", "01-07-15", 1.0, 1.0, False),
        ("1156", "30-06-15", 1.0, 1.0, False),
    ]
    strict = flow.site_direction_imbalance(daily, max_deviation=0.1).filter("unusual")
    assert spark_rows(strict.select("site_id", "date_text")) == [("1150", "30-06-15")]


def test_rush_means_from_channel_sums_equal_the_averages(counts):
    sums = rush.channel_period_sums(rush.period_totals(counts))
    assert sorted(spark_rows(rush.rush_averages_from_sums(sums))) == sorted(
        spark_rows(rush.rush_averages(counts))
    )


def test_category_mix_per_site_month(counts, sites):
    got = sorted(spark_rows(flow.site_category_mix(counts, sites)))
    assert got == [
        ("1150", "2015-06", "a", 790, round(790 / 831, 6)),
        ("1150", "2015-06", "b", 41, round(41 / 831, 6)),
        ("1150", "2015-07", "a", 1501, 1.0),
        ("1156", "2015-06", "a", 7, 1.0),
        ("1156", "2015-07", "a", 501, 1.0),
    ]


def rows_of(df, *columns):
    return sorted(spark_rows(df.select(*columns) if columns else df))


def test_profiles_of_every_site(site_flow):
    assert rows_of(profiles.all_site_profiles(site_flow), "site_id", "slot", "mean_net", "mean_in", "neg_mean_out") == [
        ("1150", "07:45", -501.0, 500.0, -1001.0), ("1150", "08:00", 71.0, 101.0, -30.0),
        ("1150", "17:00", -60.0, 20.0, -80.0), ("1156", "08:00", 254.0, 254.0, 0.0),
    ]
    assert rows_of(profiles.slot_site_flow(site_flow)) == [
        ("07:45", "1150", -501.0), ("08:00", "1150", 71.0), ("08:00", "1156", 254.0), ("17:00", "1150", -60.0)]
    assert rows_of(profiles.list_slots(site_flow)) == [("07:45",), ("08:00",), ("17:00",)]
    assert rows_of(profiles.site_busiest_slot(site_flow)) == [("1150", "07:45", 1501.0, 1), ("1156", "08:00", 254.0, 2)]


def test_days_are_told_apart_by_weekday_and_calendar(spark, site_flow):
    network = balance.network_totals(site_flow)
    assert rows_of(profiles.weekday_profile(network)) == [
        ("weekday", "07:45", -501.0, 1501.0, 1), ("weekday", "08:00", 289.5, 319.5, 2), ("weekday", "17:00", -60.0, 100.0, 1)]
    marked = [(datetime.date(2015, 7, 1), kind) for kind in ("storm", "storm", "school_holiday")]
    calendar = spark.createDataFrame(marked, "date date, day_type string")
    assert rows_of(profiles.holiday_profile(network, calendar)) == [
        ("school_holiday", "07:45", -501.0, 1501.0, 1), ("school_holiday", "08:00", 501.0, 501.0, 1),
        ("storm", "07:45", -501.0, 1501.0, 1), ("storm", "08:00", 501.0, 501.0, 1),
        ("weekday", "08:00", 78.0, 138.0, 1), ("weekday", "17:00", -60.0, 100.0, 1)]


def test_rankings_and_previews(counts):
    assert spark_rows(peaks.channel_peak_ranking(counts).orderBy("position")) == [
        ("1150-2", 1001, 1), ("1156-1", 501, 2), ("1150-1", 500, 3), ("1160-1", 9, 4), ("1160-2", 4, 5)]
    assert spark_rows(quality.channel_mean_ranking(counts, 4).orderBy("position")) == [
        ("1150-2", 370.333333, 1), ("1156-1", 254.0, 2), ("1150-1", 203.5, 3), ("1160-1", 9.0, 4)]
    assert rows_of(quality.top_readings(counts, 3), "position", "channel_id", "slot", "intensity") == [
        (1, "1150-2", "07:45", 1001), (2, "1156-1", "08:00", 501), (3, "1150-1", "10:15", 500)]
    assert spark_rows(quality.preview(counts, 3).select("channel_id", "category", "intensity")) == [
        ("1150-1", "a", 60), ("1150-1", "b", 41), ("1150-2", "a", 30)]


def test_monthly_results(counts):
    assert rows_of(peaks.monthly_peak_intensity(counts), "channel_id", "month", "slot", "peak") == [
        ("1150-1", "2015-06", "10:15", 500), ("1150-1", "2015-07", "07:45", 500),
        ("1150-2", "2015-06", "17:00", 80), ("1150-2", "2015-07", "07:45", 1001),
        ("1156-1", "2015-06", "08:00", 7), ("1156-1", "2015-07", "08:00", 501),
        ("1160-1", "2015-06", "08:00", 9), ("1160-2", "2015-06", "08:00", 4)]
    assert rows_of(rush.rush_averages_by_month(counts)) == [("1150", "2015-06", 100.5, 20.0, 30.0, 80.0)]
    assert rows_of(rush.channel_period_means(counts)) == [
        ("1150-1", "evening", 20.0, 1), ("1150-1", "morning", 100.5, 2), ("1150-2", "evening", 80.0, 1), ("1150-2", "morning", 30.0, 1),
        ("1156-1", "morning", 254.0, 2), ("1156-2", "morning", 0.0, 2), ("1160-1", "morning", 9.0, 1), ("1160-2", "morning", 4.0, 1)]
    assert quality.within_month(counts, "2015-07").count() == 4


def test_site_totals_and_daily_extremes(counts, sites, site_flow):
    assert rows_of(flow.unmatched_channels(counts, sites), "channel_id") == [("1160-1",), ("1160-2",)]
    assert rows_of(flow.busiest_sites_by_volume(site_flow), "site_id", "volume") == [("1150", 1732), ("1156", 508)]
    daily = balance.daily_balance(balance.network_totals(site_flow))
    assert rows_of(balance.daily_balance_extremes(daily)) == [
        ("01-07-15", 0, "08:00", -501, "07:45", 0), ("30-06-15", 78, "08:00", 18, "17:00", 18)]


def test_dimension_reports(spark, sites):
    assert spark_rows(dimension.list_sites(sites)) == [("1150",), ("1156",), ("1158",)]
    assert rows_of(dimension.sites_missing_coordinates(sites)) == [("1158-1", "1158", "Dune Path")]
    raw = golden.raw_sites(spark).selectExpr("*", "IF(street = 'Birch Road', 'jul', 'jun') AS source_file")
    assert rows_of(dimension.site_record_conflicts(raw)) == [("1150-1", 2, 2, 2)]


def test_history_starts_a_new_period_when_a_version_returns(spark):
    months = [("jun", "A"), ("jul", "A"), ("sep", "A"), ("oct", "B"), ("nov", "A"), ("nov", "A")]
    rows = [("7-1", street, "7", "1", "10", "", f"R00000_2015_{month}_Locatie.csv") for month, street in months]
    raw = spark.createDataFrame(rows, "channel_id string, street string, site_id string, direction string, x_rd string, y_rd string, source_file string")
    assert rows_of(dimension.site_history(raw), "valid_from", "valid_to", "street", "x_rd", "y_rd", "is_current") == [
        ("2015-06", "2015-09", "A", 10, None, False), ("2015-10", "2015-10", "B", 10, None, False), ("2015-11", "2015-11", "A", 10, None, True)]


def test_fault_and_coverage_reports(spark, counts):
    more = [("1150-1", "30-06-15", "08:00", "a", 60), ("1156-2", "30-06-15", "08:15", "a", -1), ("7-11", "30-06-15", "08:00", "a", 3)]
    dirty = counts.union(spark.createDataFrame([(*r, epoch(r[1], r[2])) for r in more], counts.schema))
    assert rows_of(quality.duplicate_readings_report(dirty), "channel_id", "slot", "intensity", "copies") == [("1150-1", "08:00", 60, 2)]
    faults = quality.reading_fault_report(dirty).filter("channel_id IN ('1150-1', '1156-2')")
    assert rows_of(faults) == [("1150-1", 7, 0, 0, 1, 5, 500), ("1156-2", 3, 1, 2, 0, 3, 0)]
    assert rows_of(quality.channel_key_anomalies(dirty)) == [("7-11", 1, 3)]
    assert rows_of(quality.interval_coverage(dirty).filter("channel_id = '1150-1'")) == [
        ("1150-1", "01-07-15", 1, round(1 / 96, 6), 1), ("1150-1", "30-06-15", 4, round(4 / 96, 6), 6)]


def test_gaps_are_filled_from_the_same_slot(spark):
    week = [("1-1", "01-06-15", "08:00", 10), ("1-1", "02-06-15", "08:00", 30), ("1-1", "08-06-15", "07:45", 0), ("1-1", "09-06-15", "08:00", 50)]
    rows = [(c, d, s, "a", n, epoch(d, s)) for c, d, s, n in week]
    filled = {(r.epoch_s): (r.total, r.filled) for r in totals.fill_interval_gaps(spark.createDataFrame(rows, golden.schemas.COUNTS)).collect()}
    assert len(filled) == 8 * 96 + 1
    assert filled[epoch("02-06-15", "08:00")] == (30.0, False)
    assert filled[epoch("08-06-15", "08:00")] == (10.0, True)  # the other Monday
    assert filled[epoch("03-06-15", "08:00")] == (30.0, True)  # no other Wednesday: any day
    assert filled[epoch("03-06-15", "09:00")] == (None, True)


def test_forecast_uses_earlier_counts_only(site_flow):
    start = epoch("01-07-15", "00:00")
    got = profiles.forecast_site_volume(site_flow, start)
    assert got.count() == 2 * 31 * 96 and got.filter("forecast IS NULL OR forecast < 0").count() == 0
    tuesday = {r.site_id: r.forecast for r in got.filter(f"epoch_s = {epoch('07-07-15', '08:00')}").collect()}
    assert tuesday == {"1150": 131.0, "1156": 7.0}


def test_district_totals_add_up(spark, site_flow):
    places = spark.createDataFrame(
        [("1150", "east", "a"), ("1150", "east", "b"), ("1156", "west", "b")], "site_id string, district string, road_class string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in flow.volume_by_district(site_flow, places).collect()}
    assert got[None, None, None] == (2, 1129, 1111, 2240)
    assert got["east", None, "2015-06"] == (1, 121, 110, 231) and got[None, "b", None] == got[None, None, None]


def test_sites_are_grouped_by_the_shape_of_their_day(spark):
    """Two sites busy inbound in the morning, at different volumes, and one busy outbound in the evening."""
    rows = [("a", 8, 10, 2), ("a", 17, 2, 4), ("b", 8, 100, 20), ("b", 17, 20, 40), ("c", 8, 1, 1), ("c", 17, 1, 30), ("d", 8, 0, 0)]
    table = spark.createDataFrame([(s, h * 3600, i, o) for s, h, i, o in rows], "site_id string, epoch_s long, inflow long, outflow long")
    got = {r.site_id: (r.group_no, r.distance) for r in profiles.group_sites_by_profile(table).collect()}
    assert set(got) == {"a", "b", "c"} and got["a"][0] == got["b"][0] != got["c"][0]
    assert {g for g, _ in got.values()} == {1, 2} and max(d for _, d in got.values()) < 1e-9
    assert {r.group_no for r in profiles.group_sites_by_profile(table, 1).collect()} == {1}
