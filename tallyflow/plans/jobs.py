"""Jobs: read the input tables of a folder and run one analysis end to end.

Every job takes the session and the folder holding the input tables
(such as ``readings``, ``site_rows`` and ``csv_lines``, each stored as
``<name>.parquet``) and returns a DataFrame. Jobs whose result has a stored
name save it under that name and return the saved rows, read back; the store
folder is described in :mod:`tallyflow.session`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import presets, schemas
from tallyflow.operators import (
    balance, dimension, flow, levels, markers, nearby, outages, peaks, profiles, quality, rush, summaries, totals, travel,
)
from tallyflow.sources import counts as count_lines
from tallyflow.sources import archives, delimited, sites as site_lines
from tallyflow.plans import ingest
from tallyflow.session import reliable_checkpoint, store_root
from tallyflow.sources.store import (
    read_counts, read_input, read_rejects, read_result, read_sites, result_path, save_and_read, save_result,
    write_base_tables, write_rejects, write_sites,
)


# Inputs ---------------------------------------------------------------------

def readings(spark: SparkSession, tables: str) -> DataFrame:
    """The stored counts table of the folder."""
    return read_input(spark, tables, "readings", schemas.COUNTS)


def site_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The site-file records of the folder."""
    return read_input(spark, tables, "site_rows", schemas.SITE_ROWS)


def csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The text lines of the archive members."""
    return read_input(spark, tables, "csv_lines", schemas.LINES)


def source_list(spark: SparkSession, tables: str) -> DataFrame:
    """The archive manifest."""
    return read_input(spark, tables, "source_list", schemas.MANIFEST)


def dimension_of(spark: SparkSession, tables: str) -> DataFrame:
    """The clean site dimension built from the folder's site records."""
    return dimension.build_sites(site_rows(spark, tables))


def flow_of(spark: SparkSession, tables: str) -> DataFrame:
    """Site flow of the folder's counts against its dimension."""
    return flow.site_flow(readings(spark, tables), dimension_of(spark, tables))


def network_of(spark: SparkSession, tables: str) -> DataFrame:
    return balance.network_totals(flow_of(spark, tables))


# Flow, balance and profiles -------------------------------------------------

def site_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Inflow, outflow, net flow and volume per site and interval, saved as ``flow``."""
    return save_and_read(spark, flow_of(spark, tables), presets.RESULT_FLOW)


def overall_balance(spark: SparkSession, tables: str) -> DataFrame:
    """The network's running balance over all time, saved as ``overallbudget``."""
    result = balance.overall_balance(network_of(spark, tables))
    return save_and_read(spark, result, presets.RESULT_OVERALL_BALANCE)


def daily_balance(spark: SparkSession, tables: str) -> DataFrame:
    """The network's running balance restarting each day, saved as ``budget``."""
    result = balance.daily_balance(network_of(spark, tables))
    return save_and_read(spark, result, presets.RESULT_DAILY_BALANCE)


def daily_balance_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's highest and lowest running balance and when they were reached."""
    return balance.daily_balance_extremes(balance.daily_balance(network_of(spark, tables)))


def site_profile(spark: SparkSession, tables: str, site: str = presets.DEFAULT_SITE) -> DataFrame:
    """The average day at one site."""
    return profiles.site_profile(flow_of(spark, tables), site)


def all_site_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """The average day of every site."""
    return profiles.all_site_profiles(flow_of(spark, tables))


def network_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The average day of the whole network from the daily balance."""
    return profiles.network_profile(balance.daily_balance(network_of(spark, tables)))


def flow_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Slot by site matrix of mean net flow, one column per dimension site."""
    sites = dimension_of(spark, tables)
    return profiles.flow_distribution(
        flow.site_flow(readings(spark, tables), sites), profiles.dimension_site_ids(sites)
    )


def weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The network's average day on weekdays and on weekends."""
    return profiles.weekday_profile(network_of(spark, tables))


def site_busiest_slot(spark: SparkSession, tables: str) -> DataFrame:
    """Each site's busiest time-of-day slot by mean volume."""
    return profiles.site_busiest_slot(flow_of(spark, tables))


def slot_site_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Mean net flow per slot and site, long form."""
    return profiles.slot_site_flow(flow_of(spark, tables))


def list_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct slots of the site flow."""
    return profiles.list_slots(flow_of(spark, tables))


def slot_net_flow_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of net flow per slot."""
    return profiles.slot_net_flow_quantiles(flow_of(spark, tables))


def one_sided_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Site intervals dropped from the flow because one direction is missing."""
    return flow.one_sided_intervals(readings(spark, tables), dimension_of(spark, tables))


def site_direction_imbalance(spark: SparkSession, tables: str) -> DataFrame:
    """Each site day's inbound share of volume, flagged when far from the site's usual share."""
    return flow.site_direction_imbalance(flow.daily_site_volume(flow_of(spark, tables)))


def site_category_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Each site's monthly volume per vehicle category and its share of the month."""
    return flow.site_category_mix(readings(spark, tables), dimension_of(spark, tables))


def flow_with_valid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Site flow with the street, direction and position that each channel had in the count's month."""
    return flow.flow_with_valid_records(readings(spark, tables), site_history(spark, tables))


def daily_site_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Daily inflow, outflow, net flow and volume per site."""
    return flow.daily_site_volume(flow_of(spark, tables))


def busiest_sites_by_volume(spark: SparkSession, tables: str) -> DataFrame:
    """The ten sites with the largest total volume."""
    return flow.busiest_sites_by_volume(flow_of(spark, tables))


def unmatched_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Stored channels whose counts never reach the flow."""
    return flow.unmatched_channels(readings(spark, tables), dimension_of(spark, tables))


def holiday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The network's average day on weekdays, weekends, holidays and other marked days."""
    return profiles.holiday_profile(network_of(spark, tables), read_input(spark, tables, "calendar"))


def forecast_site_volume(spark: SparkSession, tables: str, start: int = 1448928000) -> DataFrame:
    """Expected volume per site and quarter hour of the month from ``start``, 1 December 2015 by default."""
    return profiles.forecast_site_volume(flow_of(spark, tables), start)


def forecast_error_report(spark: SparkSession, tables: str, start: int = 1448928000) -> DataFrame:
    """How far the forecast of the month from ``start`` was from what was counted, per site."""
    return profiles.forecast_error_report(reliable_checkpoint(flow_of(spark, tables)), start)


def unusual_days(spark: SparkSession, tables: str) -> DataFrame:
    """How far each site's traffic on each day was from its other days of that weekday."""
    return profiles.unusual_days(reliable_checkpoint(flow_of(spark, tables)))


def volume_quantiles_for_period(
    spark: SparkSession, tables: str, first_day: str = "2015-09-01", last_day: str = "2015-11-30"
) -> DataFrame:
    """Each site's median and 90th percentile volume over a span of days, from summaries saved as ``volumes_by_day``.

    Other spans need no new summaries: :func:`saved_volume_quantiles` answers them.
    """
    summaries.write_summaries(flow_of(spark, tables), result_path(spark, presets.RESULT_DAY_VOLUMES))
    return saved_volume_quantiles(spark, first_day, last_day)


def saved_volume_quantiles(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Each site's median and 90th percentile volume over a span of days, from the saved summaries alone."""
    path = result_path(spark, presets.RESULT_DAY_VOLUMES)
    return summaries.volume_quantiles(summaries.read_summaries(spark, path, first_day, last_day))


def site_travel_lags(spark: SparkSession, tables: str) -> DataFrame:
    """By how many quarter hours inbound traffic at one site follows that at a neighbour."""
    return travel.site_travel_lags(flow_of(spark, tables), dimension_of(spark, tables))


def fill_gaps_from_other_sites(spark: SparkSession, tables: str) -> DataFrame:
    """What each site would have counted in every quarter hour, judged without its counter of that date."""
    return outages.expected_from_other_sites(flow_of(spark, tables), dimension_of(spark, tables))


def group_sites_by_profile(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Sites grouped by the shape of their average day."""
    return profiles.group_sites_by_profile(flow_of(spark, tables), k)


def volume_by_district(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly traffic by district and road class with all subtotals."""
    return flow.volume_by_district(flow_of(spark, tables), site_rows(spark, tables))


def refresh_named_results(spark: SparkSession, tables: str) -> DataFrame:
    """Save all named results anew from the tables as they are, and report each one's rows and total.

    Columns: name, rows, total.
    """
    flows = save_and_read(spark, flow_of(spark, tables), presets.RESULT_FLOW)
    network = reliable_checkpoint(balance.network_totals(flows))
    counts = readings(spark, tables)
    means = sum((F.col(c) for c in rush.RUSH_COLUMNS[1:]), F.col(rush.RUSH_COLUMNS[0]))
    results = {
        presets.RESULT_FLOW: (flows, F.col("volume")),
        presets.RESULT_PEAKS: (peaks.peak_intensity(counts), F.col("peak")),
        presets.RESULT_RUSH: (rush.rush_averages(counts), means),
        presets.RESULT_OVERALL_BALANCE: (balance.overall_balance(network), F.col("balance")),
        presets.RESULT_DAILY_BALANCE: (balance.daily_balance(network), F.col("balance")),
    }
    report = None
    for name, (result, measure) in results.items():
        saved = result if name == presets.RESULT_FLOW else save_and_read(spark, result, name)
        row = saved.agg(
            F.lit(name).alias("name"), F.count("*").alias("rows"), F.coalesce(F.sum(measure.cast("double")), F.lit(0.0)).alias("total")
        )
        report = row if report is None else report.union(row)
    return report


# Peaks and totals -----------------------------------------------------------

def interval_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One total per channel and interval."""
    return totals.interval_totals(readings(spark, tables))


def fill_interval_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Each channel's whole series of quarter hours, with missing totals estimated."""
    return totals.fill_interval_gaps(readings(spark, tables))


def average_daily_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Mean traffic of each channel's complete days per month, gaps estimated."""
    return totals.average_daily_traffic(fill_interval_gaps(spark, tables))


def peak_intensity(spark: SparkSession, tables: str) -> DataFrame:
    """Each channel's busiest intervals, saved as ``maximum``."""
    result = peaks.peak_intensity(readings(spark, tables))
    return save_and_read(spark, result, presets.RESULT_PEAKS)


def monthly_peak_intensity(spark: SparkSession, tables: str) -> DataFrame:
    """Each channel's busiest intervals per calendar month."""
    return peaks.monthly_peak_intensity(readings(spark, tables))


def channel_peak_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """All channels numbered by their largest interval total."""
    return peaks.channel_peak_ranking(readings(spark, tables))


def peak_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Peak intervals placed, graded and labelled for the map."""
    return markers.peak_markers(peaks.peak_intensity(readings(spark, tables)), dimension_of(spark, tables))


# Rush hours -----------------------------------------------------------------

def rush_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Four rush means per site, saved as ``point_rush``."""
    result = rush.rush_averages(readings(spark, tables))
    return save_and_read(spark, result, presets.RESULT_RUSH)


def rush_averages_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Four rush means per site and month."""
    return rush.rush_averages_by_month(readings(spark, tables))


def channel_period_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rush interval total of every channel and period."""
    return rush.channel_period_means(readings(spark, tables))


def rush_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Rush means placed, graded and labelled for the map."""
    return markers.rush_markers(rush.rush_averages(readings(spark, tables)), dimension_of(spark, tables))


# Dimension ------------------------------------------------------------------

def build_sites(spark: SparkSession, tables: str) -> DataFrame:
    """The clean site dimension, written to the store replacing the old one."""
    root = store_root(spark)
    write_sites(dimension_of(spark, tables), root)
    return read_sites(spark, root)


def list_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct site codes of the dimension in text order."""
    return dimension.list_sites(dimension_of(spark, tables))


def sites_missing_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Dimension channels without a usable position."""
    return dimension.sites_missing_coordinates(dimension_of(spark, tables))


def reproject_sites(spark: SparkSession, tables: str) -> DataFrame:
    """WGS84 position of every located dimension channel."""
    return dimension.reproject_sites(dimension_of(spark, tables))


def reproject_points(spark: SparkSession, tables: str) -> DataFrame:
    """WGS84 position of every complete grid point."""
    return dimension.reproject_points(read_input(spark, tables, "grid_points"))


def nearest_counters(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` counting sites nearest to every complete grid point."""
    return nearby.nearest_counters(read_input(spark, tables, "grid_points"), dimension_of(spark, tables), k)


def site_history(spark: SparkSession, tables: str) -> DataFrame:
    """The periods in which each channel's site record stayed the same."""
    return dimension.site_history(site_rows(spark, tables))


def site_record_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Channels whose monthly site records disagree."""
    return dimension.site_record_conflicts(site_rows(spark, tables))


def clean_text_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Site records with non-ASCII characters and DEL removed from the text fields."""
    return dimension.clean_site_text(site_rows(spark, tables))


# Checks on the counts -------------------------------------------------------

def load_summary(spark: SparkSession, tables: str) -> DataFrame:
    return quality.load_summary(readings(spark, tables))


def preview_readings(spark: SparkSession, tables: str) -> DataFrame:
    return quality.preview(readings(spark, tables))


def top_readings(spark: SparkSession, tables: str) -> DataFrame:
    return quality.top_readings(readings(spark, tables))


def channel_mean_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return quality.channel_mean_ranking(readings(spark, tables))


def channel_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing quarter hours per channel between its first and last reading."""
    return quality.channel_gap_report(readings(spark, tables))


def channel_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Periods between the dates on which each channel's level changed for good."""
    return levels.channel_level_shifts(readings(spark, tables))


def stuck_channel_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of a day or more of consecutive zero-total intervals per channel."""
    return quality.stuck_channel_report(readings(spark, tables))


def interval_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return quality.interval_coverage(readings(spark, tables))


def duplicate_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_readings_report(readings(spark, tables))


def reading_fault_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.reading_fault_report(readings(spark, tables))


def channel_key_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return quality.channel_key_anomalies(readings(spark, tables))


# Member lines ---------------------------------------------------------------

def split_member_lines(spark: SparkSession, tables: str, suffix: str = presets.COUNT_SUFFIX) -> DataFrame:
    return delimited.split_member_lines(csv_lines(spark, tables), suffix)


def drop_header_lines(spark: SparkSession, tables: str, suffix: str = presets.COUNT_SUFFIX) -> DataFrame:
    return delimited.drop_header_lines(csv_lines(spark, tables), suffix)


def load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows of all count-file lines; bad lines go to the rejects table beside the stored counts."""
    return count_lines.load_counts(csv_lines(spark, tables), rejects_root=store_root(spark))


def quarantine_bad_count_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The rejects of a count load, written beside the stored counts table."""
    root = store_root(spark)
    write_rejects(count_lines.quarantine_bad_count_lines(csv_lines(spark, tables)), root)
    return read_rejects(spark, root)


def load_raw_sites(spark: SparkSession, tables: str) -> DataFrame:
    return site_lines.load_raw_sites(csv_lines(spark, tables))


def load_site_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return site_lines.load_site_attributes(csv_lines(spark, tables))


def ingest_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Load the delivered archives, damaged and repeated ones among them, into the store."""
    return ingest.ingest_deliveries(read_input(spark, tables, "archive_files"), store_root(spark))


def delivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What each re-delivered archive changes against the copy before it."""
    return ingest.delivery_changes(read_input(spark, tables, "archive_files"))


def quarantine_bad_site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Site-file lines of the delivered archives that a load cannot use."""
    return ingest.bad_site_lines(read_input(spark, tables, "archive_files"), store_root(spark))


def unpack_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every sound delivered archive; the archive column holds the delivery's id."""
    delivered = read_input(spark, tables, "archive_files")
    return archives.unpack_archives(delivered.select(F.col("file_id").cast("string").alias("archive"), "content"))


# Stored tables --------------------------------------------------------------

def store_base_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the counts (by month) and sites tables, replacing older ones; read counts back."""
    root = store_root(spark)
    write_base_tables(readings(spark, tables), dimension_of(spark, tables), root)
    return read_counts(spark, root)


def readings_for_month(spark: SparkSession, tables: str, month: str = "2015-10") -> DataFrame:
    """The counts of one calendar month, read from the row groups that hold it."""
    return quality.within_month(readings(spark, tables), month)


def save_named_result(spark: SparkSession, tables: str, name: str = presets.RESULT_PEAKS) -> DataFrame:
    """Save the peaks under ``name`` twice, replacing then appending, and read them back
    from a new session."""
    result = reliable_checkpoint(peaks.peak_intensity(readings(spark, tables)))
    save_result(spark, result, name, "overwrite")
    save_result(spark, result, name, "append")
    return read_result(spark.newSession(), name, result_path(spark, name))


def ingest_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Load the folder's manifest archives, as unpacked member lines, into the store.

    Returns the per-archive report; the stored tables are replaced only when
    no archive is missing.
    """
    return ingest.ingest_lines(source_list(spark, tables), csv_lines(spark, tables), store_root(spark))
