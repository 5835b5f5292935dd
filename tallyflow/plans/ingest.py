"""Loads of archives into the stored counts and sites tables, with a report per archive.

:func:`ingest_archives` is a full refresh from a manifest. The stored tables
are replaced only if every listed archive arrived sound, so a failed fetch
never leaves a half-loaded store. :func:`ingest_deliveries` loads archives that
were delivered as bytes, some of them more than once or damaged, and uses the
latest sound copy of each.

Lines are unpacked once and parsed once. Both are kept as Parquet files in the
shared checkpoint folder while the load runs; the report, the stored tables
and the rejects are read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import presets, schemas
from tallyflow.operators.dimension import build_sites
from tallyflow.session import Scratch, broadcast_if_small, reliable_checkpoint
from tallyflow.sources import store
from tallyflow.sources.archives import unpack_with_outcomes, with_line_ids
from tallyflow.sources.counts import good_rows, parse_count_lines, rejected_lines
from tallyflow.sources.delimited import data_lines
from tallyflow.sources.manifest import clean_manifest, fetch_archives
from tallyflow.sources.sites import raw_site_rows

REPORT_COLUMNS = ("archive", "status", "count_rows", "site_records", "rejected_rows")


class _Parsed:
    """The member lines of a load, parsed once."""

    def __init__(self, lines: DataFrame, scratch: Scratch):
        self.counts = scratch.keep(parse_count_lines(lines))
        sites = data_lines(lines, presets.SITE_SUFFIX)
        self.sites = scratch.keep(sites.withColumn("short", F.size("fields") < presets.SITE_MIN_FIELDS))

    def short_site_lines(self) -> DataFrame:
        """Site-file lines with too few fields to be used."""
        return self.sites.filter("short")

    def tallies(self) -> DataFrame:
        """Per archive: parsed and rejected lines of both kinds, and the sum of the counts."""
        rejected = F.col("reason").isNotNull()
        counts = self.counts.select(
            "archive", (~rejected).cast("long").alias("count_rows"), F.lit(0).alias("site_records"),
            rejected.cast("long").alias("rejected_rows"), F.when(~rejected, F.col("intensity")).alias("intensity"),
        )
        sites = self.sites.select(
            "archive", F.lit(0).alias("count_rows"), (~F.col("short")).cast("long").alias("site_records"),
            F.col("short").cast("long").alias("rejected_rows"), F.lit(0).alias("intensity"),
        )
        return counts.union(sites).groupBy("archive").agg(
            F.sum("count_rows").alias("count_rows"), F.sum("site_records").alias("site_records"),
            F.sum("rejected_rows").alias("rejected_rows"), F.sum("intensity").alias("intensity_sum"),
        )

    def store(self, root: str) -> None:
        """Replace the stored counts, sites and rejects."""
        short = self.short_site_lines().withColumn("reason", F.lit("short_row"))
        store.write_counts(good_rows(self.counts), root)
        store.write_sites(build_sites(raw_site_rows(self.sites.filter("NOT short"))), root)
        store.write_rejects(rejected_lines(self.counts).union(short.select(*schemas.REJECTS.fieldNames())), root)


def _or_zero(*columns: str) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]


def ingest_lines(manifest: DataFrame, lines: DataFrame, root: str, corrupt: DataFrame | None = None) -> DataFrame:
    """Load the member lines of the manifest's archives into the store under ``root``.

    ``lines`` holds the unpacked members (columns line_id, archive, member,
    line_no, line). Only lines of archives that the manifest lists are loaded.
    ``corrupt`` names archives that arrived damaged.

    Returns one row per listed archive: ``loaded``, ``missing`` or
    ``corrupt``, with its parsed count rows, site records and rejected lines.
    The tables are replaced only if all are loaded.
    """
    uris = clean_manifest(manifest).select("archive")
    listed = lines.join(broadcast_if_small(uris), "archive", "left_semi")
    found = listed.select("archive").distinct().withColumn("status", F.lit("loaded"))
    if corrupt is not None:
        found = found.union(corrupt.select("archive", F.lit("corrupt")))
    with Scratch(lines.sparkSession) as scratch:
        parsed = _Parsed(listed, scratch)
        report = reliable_checkpoint(
            uris.join(found, "archive", "left").join(parsed.tallies(), "archive", "left")
            .select("archive", F.coalesce("status", F.lit("missing")).alias("status"), *_or_zero(*REPORT_COLUMNS[2:]))
        )
        if report.filter("status != 'loaded'").isEmpty():
            parsed.store(root)
    return report


def ingest_archives(manifest: DataFrame, root: str, timeout_s: float = 60.0) -> DataFrame:
    """Fetch, unpack and load every archive of the manifest as one full refresh; each is fetched once."""
    with Scratch(manifest.sparkSession) as scratch:
        unpacked = scratch.keep(unpack_with_outcomes(fetch_archives(manifest, timeout_s)))
        corrupt = unpacked.filter("member IS NULL AND line IS NOT NULL")
        return ingest_lines(manifest, with_line_ids(unpacked.filter("member IS NOT NULL")), root, corrupt)


def _unpacked_deliveries(deliveries: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The status of every delivery, and the lines of the loaded ones with the file id as their archive."""
    unpacked = scratch.keep(unpack_with_outcomes(deliveries.select(F.col("file_id").cast("string").alias("archive"), "content")))
    outcomes = unpacked.filter("member IS NULL").select(
        F.col("archive").cast("long").alias("file_id"), F.col("line").isNull().alias("sound")
    )
    known = deliveries.select("file_id", "archive").join(outcomes, "file_id", "left")
    latest = known.filter("sound").groupBy("archive").agg(F.max("file_id").alias("latest"))
    status = (
        F.when(~F.coalesce("sound", F.lit(False)), "corrupt").when(F.col("file_id") == F.col("latest"), "loaded").otherwise("replaced")
    )
    statuses = scratch.keep(known.join(latest, "archive", "left").select("file_id", "archive", status.alias("status")))
    loaded = statuses.filter("status = 'loaded'").select(F.col("file_id").cast("string").alias("archive"))
    lines = unpacked.filter("member IS NOT NULL").join(broadcast_if_small(loaded), "archive", "left_semi")
    return statuses, with_line_ids(lines)


def ingest_deliveries(deliveries: DataFrame, root: str) -> DataFrame:
    """Load delivered archives (file_id, archive, content) into the store under ``root``.

    A higher ``file_id`` came later. Returns one row per delivery: ``corrupt``,
    ``replaced`` by a later sound one, or ``loaded`` with its parsed count
    rows, site records, rejected lines and the sum of its counts. The stored
    tables then hold the loaded deliveries' rows and nothing else; the archive
    of a rejected line is its file id.
    """
    with Scratch(deliveries.sparkSession) as scratch:
        statuses, lines = _unpacked_deliveries(deliveries, scratch)
        parsed = _Parsed(lines, scratch)
        tallies = parsed.tallies().withColumn("file_id", F.col("archive").cast("long")).drop("archive")
        report = reliable_checkpoint(
            statuses.join(tallies, "file_id", "left")
            .select("file_id", "archive", "status", *_or_zero("count_rows", "site_records", "rejected_rows", "intensity_sum"))
        )
        parsed.store(root)
    return report


def bad_site_lines(deliveries: DataFrame, root: str) -> DataFrame:
    """Site-file lines of the loaded deliveries that have too few fields, written to the rejects table.

    Columns: file_id, archive, member, line_no, fields (their number), line.
    """
    with Scratch(deliveries.sparkSession) as scratch:
        statuses, lines = _unpacked_deliveries(deliveries, scratch)
        short = data_lines(lines, presets.SITE_SUFFIX).filter(F.size("fields") < presets.SITE_MIN_FIELDS)
        short = reliable_checkpoint(short)
        names = reliable_checkpoint(statuses)
    store.write_rejects(short.withColumn("reason", F.lit("short_row")), root)
    found = short.withColumn("file_id", F.col("archive").cast("long")).drop("archive").join(names, "file_id")
    return found.select("file_id", "archive", "member", "line_no", F.size("fields").alias("fields"), "line")


def delivery_changes(deliveries: DataFrame) -> DataFrame:
    """What each sound delivery changes against the latest earlier sound one of the same archive.

    Counts are summed per channel, time and category within a delivery; lines
    that do not parse are left out. A row is a sum that differs or that
    only one of the two deliveries has. A first delivery gives no rows.

    Columns: file_id, archive, channel_id, epoch_s, category, before, after.
    """
    with Scratch(deliveries.sparkSession) as scratch:
        unpacked = scratch.keep(unpack_with_outcomes(deliveries.select(F.col("file_id").cast("string").alias("archive"), "content")))
        sound = unpacked.filter("member IS NULL AND line IS NULL").select(F.col("archive").cast("long").alias("file_id"))
        in_order = Window.partitionBy("archive").orderBy("file_id")
        ordered = deliveries.select("file_id", "archive").join(sound, "file_id").select(
            "file_id", "archive", F.lag("file_id").over(in_order).alias("previous"), F.lead("file_id").over(in_order).alias("next")
        )
        again = reliable_checkpoint(ordered.filter("previous IS NOT NULL OR next IS NOT NULL"))
        compared = again.select(F.col("file_id").cast("string").alias("archive"))
        lines = unpacked.filter("member IS NOT NULL").join(broadcast_if_small(compared), "archive", "left_semi")
        counts = parse_count_lines(with_line_ids(lines)).filter("reason IS NULL")
        combination = ["channel_id", "epoch_s", "category"]
        sums = counts.groupBy(F.col("archive").cast("long").alias("file_id"), *combination).agg(F.sum("intensity").alias("sum"))
        # Each sum is the later side of its own delivery and the earlier side of the next one.
        sides = sums.join(broadcast_if_small(again), "file_id").select(*combination, "archive", "sum", F.inline(F.array(
            F.struct(F.when(F.col("previous").isNotNull(), F.col("file_id")).alias("later"), F.lit(True).alias("is_after")),
            F.struct(F.col("next").alias("later"), F.lit(False).alias("is_after")),
        ))).filter("later IS NOT NULL")
        changes = sides.groupBy(F.col("later").alias("file_id"), "archive", *combination).agg(
            F.sum(F.when(~F.col("is_after"), F.col("sum"))).alias("before"), F.sum(F.when(F.col("is_after"), F.col("sum"))).alias("after")
        )
        return reliable_checkpoint(changes.filter("NOT before <=> after"))
