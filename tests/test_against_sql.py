"""Every job with reference SQL returns the same rows as DuckDB, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from tallyflow.operators import reference_sql as op_sql
from tallyflow.plans import jobs
from tallyflow.sources import reference_sql as line_sql
from tests.helpers import duck_rows, same_rows, spark_rows

CASES = {
    "site_flow": (jobs.site_flow, op_sql.SITE_FLOW),
    "overall_balance": (jobs.overall_balance, op_sql.OVERALL_BALANCE),
    "daily_balance": (jobs.daily_balance, op_sql.DAILY_BALANCE),
    "daily_balance_extremes": (jobs.daily_balance_extremes, op_sql.DAILY_BALANCE_EXTREMES),
    "site_profile": (jobs.site_profile, op_sql.SITE_PROFILE),
    "all_site_profiles": (jobs.all_site_profiles, op_sql.ALL_SITE_PROFILES),
    "network_profile": (jobs.network_profile, op_sql.NETWORK_PROFILE),
    "slot_site_flow": (jobs.slot_site_flow, op_sql.SLOT_SITE_FLOW),
    "weekday_profile": (jobs.weekday_profile, op_sql.WEEKDAY_PROFILE),
    "site_busiest_slot": (jobs.site_busiest_slot, op_sql.SITE_BUSIEST_SLOT),
    "list_slots": (jobs.list_slots, op_sql.LIST_SLOTS),
    "flow_with_valid_records": (jobs.flow_with_valid_records, op_sql.FLOW_WITH_VALID_RECORDS),
    "volume_quantiles_for_period": (jobs.volume_quantiles_for_period, op_sql.VOLUME_QUANTILES_FOR_PERIOD),
    "site_travel_lags": (jobs.site_travel_lags, op_sql.SITE_TRAVEL_LAGS),
    "nearest_counters": (jobs.nearest_counters, op_sql.NEAREST_COUNTERS),
    "average_daily_traffic": (jobs.average_daily_traffic, op_sql.AVERAGE_DAILY_TRAFFIC),
    "unusual_days": (jobs.unusual_days, op_sql.UNUSUAL_DAYS),
    "one_sided_intervals": (jobs.one_sided_intervals, op_sql.ONE_SIDED_INTERVALS),
    "daily_site_volume": (jobs.daily_site_volume, op_sql.DAILY_SITE_VOLUME),
    "site_direction_imbalance": (jobs.site_direction_imbalance, op_sql.SITE_DIRECTION_IMBALANCE),
    "site_category_mix": (jobs.site_category_mix, op_sql.SITE_CATEGORY_MIX),
    "busiest_sites_by_volume": (jobs.busiest_sites_by_volume, op_sql.BUSIEST_SITES_BY_VOLUME),
    "unmatched_channels": (jobs.unmatched_channels, op_sql.UNMATCHED_CHANNELS),
    "interval_totals": (jobs.interval_totals, op_sql.INTERVAL_TOTALS),
    "peak_intensity": (jobs.peak_intensity, op_sql.PEAK_INTENSITY),
    "monthly_peak_intensity": (jobs.monthly_peak_intensity, op_sql.MONTHLY_PEAK_INTENSITY),
    "channel_peak_ranking": (jobs.channel_peak_ranking, op_sql.CHANNEL_PEAK_RANKING),
    "rush_averages": (jobs.rush_averages, op_sql.RUSH_AVERAGES),
    "rush_averages_by_month": (jobs.rush_averages_by_month, op_sql.RUSH_AVERAGES_BY_MONTH),
    "channel_period_means": (jobs.channel_period_means, op_sql.CHANNEL_PERIOD_MEANS),
    "build_sites": (jobs.build_sites, op_sql.BUILD_SITES),
    "list_sites": (jobs.list_sites, op_sql.LIST_SITES),
    "sites_missing_coordinates": (jobs.sites_missing_coordinates, op_sql.SITES_MISSING_COORDINATES),
    "site_record_conflicts": (jobs.site_record_conflicts, op_sql.SITE_RECORD_CONFLICTS),
    "clean_text_columns": (jobs.clean_text_columns, op_sql.CLEAN_TEXT_COLUMNS),
    "load_summary": (jobs.load_summary, op_sql.LOAD_SUMMARY),
    "preview_readings": (jobs.preview_readings, op_sql.PREVIEW_READINGS),
    "top_readings": (jobs.top_readings, op_sql.TOP_READINGS),
    "channel_mean_ranking": (jobs.channel_mean_ranking, op_sql.CHANNEL_MEAN_RANKING),
    "interval_coverage": (jobs.interval_coverage, op_sql.INTERVAL_COVERAGE),
    "channel_gap_report": (jobs.channel_gap_report, op_sql.CHANNEL_GAP_REPORT),
    "stuck_channel_report": (jobs.stuck_channel_report, op_sql.STUCK_CHANNEL_REPORT),
    "duplicate_readings_report": (jobs.duplicate_readings_report, op_sql.DUPLICATE_READINGS_REPORT),
    "reading_fault_report": (jobs.reading_fault_report, op_sql.READING_FAULT_REPORT),
    "channel_key_anomalies": (jobs.channel_key_anomalies, op_sql.CHANNEL_KEY_ANOMALIES),
    "split_member_lines": (jobs.split_member_lines, line_sql.SPLIT_MEMBER_LINES),
    "drop_header_lines": (jobs.drop_header_lines, line_sql.DROP_HEADER_LINES),
    "load_counts": (jobs.load_counts, line_sql.LOAD_COUNTS),
    "quarantine_bad_count_lines": (jobs.quarantine_bad_count_lines, line_sql.QUARANTINE_BAD_COUNT_LINES),
    "load_raw_sites": (jobs.load_raw_sites, line_sql.LOAD_RAW_SITES),
    "load_site_attributes": (jobs.load_site_attributes, line_sql.LOAD_SITE_ATTRIBUTES),
    "ingest_archives": (jobs.ingest_archives, line_sql.INGEST_ARCHIVES),
}

ORDERED = {"site_profile", "network_profile", "list_sites"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_tables, odd_tables, name, which):
    tables = small_tables if which == "small" else odd_tables
    job, sql = CASES[name]
    got = spark_rows(job(spark, tables))
    want = duck_rows(tables, sql)
    if name in ORDERED:
        assert got == want
    else:
        assert same_rows(got, want)
