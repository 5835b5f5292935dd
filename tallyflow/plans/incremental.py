"""Incremental maintenance of stored results as new batches arrive.

``SiteFlowTable`` keeps the stored site flow current batch by batch: each
batch of count rows is kept in a received-rows table (one partition per month
and batch, so re-running a batch replaces its own rows), the site intervals the
batch touches are recomputed from all rows received so far in their months,
and the flow table is merged by (site_id, epoch_s). Late rows thus update
earlier intervals, and an interval appears once both of its directions have
arrived.

``SiteDimension`` merges monthly site files into the stored dimension. The
dimension takes the code-point maximum of each column per channel, and a
maximum can be merged in any order and any number of times, so the stored
per-channel maxima absorb each file with one small aggregate; the clean
dimension is derived from them after every file. Both tables are replaced as
a whole, and a write that fails midway leaves the old version in force.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import presets, schemas
from tallyflow.functions.labels import month_label
from tallyflow.operators.dimension import (
    DIMENSION_TEXT, cast_coordinates, dedupe_sites, exclude_sites, override_coordinates,
)
from tallyflow.operators.flow import FLOW_COLUMNS, flow_measures, site_intervals
from tallyflow.functions.labels import with_labels
from tallyflow.plans.tables import merge_into, read_table
from tallyflow.session import Scratch, reliable_checkpoint
from tallyflow.sources.store import read_current, replace_table, slot_in_use


class SiteFlowTable:
    """The stored site flow under ``root``, merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str, sites: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        # The dimension is small; materialise it once for all batches.
        self.sites = reliable_checkpoint(sites)

    @property
    def received_path(self) -> str:
        return f"{self.root}/received"

    @property
    def flow_path(self) -> str:
        return f"{self.root}/flow"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of count rows; running the same batch again gives the same table."""
        rows = batch.select(*schemas.COUNTS.fieldNames()).withColumns(
            {"month": month_label("epoch_s"), "batch": F.lit(int(batch_id))}
        )
        with Scratch(self.spark) as scratch:
            self._merge(scratch.keep(rows), scratch)

    def _merge(self, rows: DataFrame, scratch: Scratch) -> None:
        (
            rows.hint("rebalance", "month").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch").parquet(self.received_path)
        )
        months = [r[0] for r in rows.select("month").distinct().collect()]
        if not months:
            return
        received = self.spark.read.parquet(self.received_path).filter(F.col("month").isin(months))
        touched = site_intervals(rows, self.sites).select("site_id", "epoch_s").distinct()
        recomputed = site_intervals(received, self.sites).join(touched, ["site_id", "epoch_s"], "left_semi")
        both = recomputed.filter((F.col("in_rows") > 0) & (F.col("out_rows") > 0))
        flow = with_labels(flow_measures(both)).select(*FLOW_COLUMNS)
        merge_into(
            self.spark, self.flow_path, flow.withColumn("month", month_label("epoch_s")),
            ["site_id", "epoch_s"], ["month"], scratch,
        )

    def read(self) -> DataFrame:
        """The stored flow table."""
        table = read_table(self.spark, self.flow_path)
        if table is None:
            return self.spark.createDataFrame([], schemas.FLOW)
        return table.select(*FLOW_COLUMNS)


class SiteDimension:
    """The stored site dimension under ``root``, merged one site file at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        excluded: Sequence[str] = presets.EXCLUDED_SITES,
        overrides: Mapping[str, tuple[int, int]] = presets.COORDINATE_OVERRIDES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.excluded = excluded
        self.overrides = overrides

    @property
    def maxima_path(self) -> str:
        return f"{self.root}/site_maxima"

    @property
    def dimension_path(self) -> str:
        return f"{self.root}/sites"

    def apply(self, site_records: DataFrame) -> None:
        """Merge the records of one site file (or several); re-applying one changes nothing."""
        incoming = dedupe_sites(exclude_sites(site_records, self.excluded))
        merged = incoming
        if slot_in_use(self.spark, self.maxima_path):
            merged = dedupe_sites(read_current(self.spark, self.maxima_path).unionByName(incoming))
        replace_table(merged, self.maxima_path)
        dimension = override_coordinates(
            cast_coordinates(read_current(self.spark, self.maxima_path)), self.overrides
        ).select("channel_id", *DIMENSION_TEXT)
        replace_table(dimension, self.dimension_path)

    def read(self) -> DataFrame:
        """The stored dimension."""
        return read_current(self.spark, self.dimension_path, schemas.SITES)


def apply_site_files(dimension: SiteDimension, site_rows: DataFrame, files: Sequence[str]) -> DataFrame:
    """Merge the given source files of ``site_rows`` one after another; return the stored dimension."""
    for name in files:
        dimension.apply(site_rows.filter(F.col("source_file") == F.lit(name)))
    return dimension.read()
