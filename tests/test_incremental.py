"""Incremental merges and streaming jobs end with the same rows as the batch analyses."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.operators import balance, dimension, flow, peaks, rush, totals
from tallyflow.plans.tables import add_into, read_sums
from tallyflow.plans.incremental import SiteDimension, SiteFlowTable, apply_site_files
from tallyflow.streaming.jobs import (
    CountLinesStream, IntervalTotalsStream, NetworkBalanceStream, PeakIntensityStream,
    RushAveragesStream, SilentCountersStream, SiteFlowStream, count_stream, line_stream,
)
from tallyflow.session import Scratch
from tallyflow.sources.counts import good_rows, parse_count_lines
from tests import golden
from tests.helpers import same_rows, spark_rows
from tests.test_sources import CLEAN, REORDERED, lines_df


def test_dimension_merge_is_order_free_and_idempotent(spark, scratch):
    raw = golden.raw_sites(spark).withColumn(
        "source_file", F.when(F.col("street") == "Birch Road", F.lit("jul")).otherwise(F.lit("jun")))
    want = spark_rows(dimension.build_sites(raw.drop("source_file")))
    for order in (["jun", "jul"], ["jul", "jun", "jul", "jun"]):
        dim = SiteDimension(spark, os.path.join(scratch, "dim-" + "-".join(order)))
        assert same_rows(spark_rows(apply_site_files(dim, raw, order)), want)


def test_site_flow_batches_with_late_rows_and_a_rerun(spark, scratch):
    counts = golden.counts(spark)
    sites = dimension.build_sites(golden.raw_sites(spark))
    want = spark_rows(flow.site_flow(counts, sites))
    table = SiteFlowTable(spark, os.path.join(scratch, "flow-batches"), sites)
    july = counts.filter(F.col("date_text") == "01-07-15")
    june = counts.filter(F.col("date_text") == "30-06-15")
    # July first, then June arriving late, then June again as a rerun after a failure.
    table.apply(july, 0)
    table.apply(june, 1)
    table.apply(june, 1)
    assert same_rows(spark_rows(table.read()), want)


def _arrive(staged: str, landing: str, k: int) -> None:
    """Copy a staged piece into the landing folder with a later file time than the pieces before."""
    import glob
    import shutil

    os.makedirs(landing, exist_ok=True)
    for f in glob.glob(f"{staged}/*.parquet"):
        dst = f"{landing}/{k:03d}-{os.path.basename(f)}"
        shutil.copy(f, dst)
        os.utime(dst, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))


def test_streams_match_the_batch_results(spark, scratch):
    counts = golden.counts(spark)
    sites = dimension.build_sites(golden.raw_sites(spark))
    july = counts.filter(F.col("date_text") == "01-07-15")
    june = counts.filter(F.col("date_text") == "30-06-15")
    # July arrives first; June's rows come late.
    pieces = [july, june]
    cases = [
        (IntervalTotalsStream, {}, totals.interval_totals(counts)),
        (PeakIntensityStream, {}, peaks.peak_intensity(counts)),
        (RushAveragesStream, {}, rush.rush_averages(counts)),
        (SiteFlowStream, {"sites": sites}, flow.site_flow(counts, sites)),
        (NetworkBalanceStream, {"sites": sites},
         balance.overall_balance(balance.network_totals(flow.site_flow(counts, sites)))),
    ]
    for cls, extra, want in cases:
        folder = os.path.join(scratch, "stream-" + cls.__name__)
        job = cls(spark, f"{folder}/tables", f"{folder}/checkpoint", **extra)
        for k, piece in enumerate(pieces):
            piece.coalesce(1).write.parquet(f"{folder}/staged-{k}")
            _arrive(f"{folder}/staged-{k}", f"{folder}/landing", k)
            # Every run reads what has arrived and stops: a restart on the same checkpoint.
            job.start(count_stream(spark, f"{folder}/landing", 1)).awaitTermination()
        assert same_rows(spark_rows(job.read()), spark_rows(want)), cls.__name__


def test_silences_do_not_depend_on_the_order_of_arrival(spark, scratch):
    hours = {"a": [0, 1, 7, 7, 14, 15, 40], "b": [3, 9, 30], "c": [38]}
    rows = [(channel, hour * 3600) for channel, found in hours.items() for hour in found]
    want = {("a", 1 + 6, 14), ("a", 15, 40), ("b", 9, 30), ("b", 30, None)}  # six hours are not yet a silence
    for name, order in {"in-time": sorted(rows, key=lambda r: r[1]), "late": sorted(rows, key=lambda r: (r[1] * 7919) % 101)}.items():
        folder = os.path.join(scratch, f"stream-silences-{name}")
        job = SilentCountersStream(spark, f"{folder}/tables", f"{folder}/checkpoint")
        assert job.read().collect() == []
        for k in range(0, len(order), 4):
            piece = spark.createDataFrame([(c, "", "", "", 0, t) for c, t in order[k : k + 4]], schemas.COUNTS)
            piece.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
            job.start(count_stream(spark, f"{folder}/landing")).awaitTermination()
        found = {(r.channel_id, r.silent_since // 3600, r.resumed_at and r.resumed_at // 3600) for r in job.read().collect()}
        assert found == want, name


def test_line_stream_binds_headers_from_earlier_batches(spark, scratch):
    folder = os.path.join(scratch, "stream-lines")
    job = CountLinesStream(spark, f"{folder}/tables", f"{folder}/checkpoint")
    lines = lines_df(spark, {"x_T.csv": CLEAN, "y_T.csv": REORDERED})
    landing = f"{folder}/landing"
    # The headers (line 1) come in the first file, every data line in the second.
    lines.filter("line_no = 1").coalesce(1).write.parquet(f"{landing}/first")
    lines.filter("line_no > 1").coalesce(1).write.parquet(f"{landing}/second")
    import glob
    import shutil
    os.makedirs(f"{landing}/in")
    for k, part in enumerate(["first", "second"]):
        for f in glob.glob(f"{landing}/{part}/*.parquet"):
            dst = f"{landing}/in/{k}-{os.path.basename(f)}"
            shutil.copy(f, dst)
            os.utime(dst, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
        job.start(line_stream(spark, f"{landing}/in", 1)).awaitTermination()
    assert same_rows(spark_rows(job.read()), spark_rows(good_rows(parse_count_lines(lines))))


def test_line_stream_starts_without_any_count_file(spark, scratch):
    folder = os.path.join(scratch, "stream-sites-first")
    job = CountLinesStream(spark, f"{folder}/tables", f"{folder}/checkpoint")
    lines = lines_df(spark, {"a_Locatie.csv": ["h", "x"], "b_T.csv": CLEAN})
    for piece in ("member LIKE '%Locatie.csv'", "member LIKE '%_T.csv'"):
        lines.filter(piece).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        job.start(line_stream(spark, f"{folder}/landing")).awaitTermination()
    assert job.read().count() == 3


def test_late_corrections_undo_a_peak_and_leave_other_months_alone(spark, scratch):
    from tests.helpers import epoch

    folder = os.path.join(scratch, "stream-corrections")
    job = PeakIntensityStream(spark, f"{folder}/tables", f"{folder}/checkpoint")
    rows = [("1-1", "30-06-15", "08:00", "a", 1), ("2-1", "01-07-15", "08:00", "a", 5)]
    late = [("1-1", "30-06-15", "08:00", "a", -1)]

    def files(month):
        return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/tables/totals/month={month}/**/*.parquet", recursive=True)}

    kept = {}
    for piece in (rows, late):
        table = spark.createDataFrame([(*r, epoch(r[1], r[2])) for r in piece], schemas.COUNTS)
        table.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        job.start(count_stream(spark, f"{folder}/landing")).awaitTermination()
        kept = kept or files("2015-07")
    assert [(r.channel_id, r.peak) for r in job.read().collect()] == [("2-1", 5)]
    assert files("2015-07") == kept and kept
    assert not glob.glob(f"{scratch}/checkpoints/**/scratch-*", recursive=True)


def _assert_batch_counts_once(spark, scratch, cls, want, **extra):
    """Rows are summed into tables, not into memory, and the last batch may run again."""
    folder = os.path.join(scratch, "stream-again-" + cls.__name__)
    job = cls(spark, f"{folder}/tables", f"{folder}/checkpoint", **extra)
    counts = golden.counts(spark)
    for _ in range(2):
        counts.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        job.start(count_stream(spark, f"{folder}/landing")).awaitTermination()
    assert not os.path.exists(f"{folder}/checkpoint/state")
    job._apply(counts, 1)
    assert same_rows(spark_rows(job.read()), spark_rows(want(counts.union(counts))))


def test_interval_totals_stream_counts_a_repeated_batch_once(spark, scratch):
    _assert_batch_counts_once(spark, scratch, IntervalTotalsStream, totals.interval_totals)


def test_network_balance_stream_counts_a_repeated_batch_once(spark, scratch):
    sites = dimension.build_sites(golden.raw_sites(spark))
    _assert_batch_counts_once(spark, scratch, NetworkBalanceStream, sites=sites, want=lambda counts: balance.overall_balance(
        balance.network_totals(flow.site_flow(counts, sites))))


def test_peak_intensity_stream_counts_a_repeated_batch_once(spark, scratch):
    _assert_batch_counts_once(spark, scratch, PeakIntensityStream, peaks.peak_intensity)


def test_site_flow_stream_counts_a_repeated_batch_once(spark, scratch):
    sites = dimension.build_sites(golden.raw_sites(spark))
    _assert_batch_counts_once(spark, scratch, SiteFlowStream, sites=sites, want=lambda counts: flow.site_flow(counts, sites))


def test_sums_in_parts_are_folded_and_a_repeated_batch_counts_once(spark, scratch):
    path = os.path.join(scratch, "sums-in-parts")
    want = {}
    for batch_id, month in enumerate(["a", "a", "b", None, "a", None, "a", None]):
        added = spark.createDataFrame([(1, month, 10**batch_id), (batch_id, month, 0)], "k int, month string, n long").groupBy("k", "month").sum("n")
        for _ in range(2):
            with Scratch(spark) as copies:
                add_into(spark, path, added.toDF("k", "month", "n"), ["k"], ["month"], batch_id, copies, parts=2)
        want[month] = want.get(month, 0) + 10**batch_id
        found = read_sums(spark, path, ["k"], ["month"]).filter("k = 1").collect()
        assert {r.month: r.n for r in found} == want and len(found) == len(want)


def test_only_the_groups_asked_for_are_added_up(spark, scratch):
    path = os.path.join(scratch, "sums-of-groups")
    for batch_id in range(2):
        added = spark.createDataFrame([("a", 1, "x", 5), ("b", 1, "x", 7), ("a", 2, "y", 9)], "k string, t int, month string, n long")
        with Scratch(spark) as copies:
            add_into(spark, path, added, ["k", "t"], ["month"], batch_id, copies)
    wanted = spark.createDataFrame([("a", "x")], "k string, month string")
    assert [(r.k, r.t, r.n) for r in read_sums(spark, path, ["k", "t"], ["month"], wanted).collect()] == [("a", 1, 10)]


def _assert_late_rows_leave_stored_sums_alone(spark, scratch, cls, table, want, **extra):
    """A late batch adds its own sums to a month; what the month held is not written again."""
    folder = os.path.join(scratch, "stream-late-" + cls.__name__)
    job = cls(spark, f"{folder}/tables", f"{folder}/checkpoint", **extra)
    counts = golden.counts(spark)
    job._apply(counts, 0)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/tables/{table}/**/*.parquet", recursive=True)}
    job._apply(counts, 1)
    assert before and before.items() <= {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/tables/{table}/**/*.parquet", recursive=True)}.items()
    assert same_rows(spark_rows(job.read()), spark_rows(want(counts.union(counts))))


def test_site_flow_stream_adds_late_rows_without_a_rewrite(spark, scratch):
    sites = dimension.build_sites(golden.raw_sites(spark))
    _assert_late_rows_leave_stored_sums_alone(spark, scratch, SiteFlowStream, "flow", sites=sites, want=lambda counts: flow.site_flow(counts, sites))


def test_peak_intensity_stream_adds_late_rows_without_a_rewrite(spark, scratch):
    _assert_late_rows_leave_stored_sums_alone(spark, scratch, PeakIntensityStream, "totals", peaks.peak_intensity)


def test_network_balance_stream_adds_late_rows_without_a_rewrite(spark, scratch):
    sites = dimension.build_sites(golden.raw_sites(spark))
    _assert_late_rows_leave_stored_sums_alone(spark, scratch, NetworkBalanceStream, "flow", sites=sites, want=lambda counts: balance.overall_balance(
        balance.network_totals(flow.site_flow(counts, sites))))


def test_network_balance_stream_adds_to_its_network_totals(spark, scratch):
    sites = dimension.build_sites(golden.raw_sites(spark))
    _assert_late_rows_leave_stored_sums_alone(spark, os.path.join(scratch, "totals"), NetworkBalanceStream, "network", sites=sites, want=lambda counts: balance.overall_balance(
        balance.network_totals(flow.site_flow(counts, sites))))
