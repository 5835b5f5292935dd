"""Structured Streaming jobs that keep stored results current while rows arrive.

Every job reads a stream, keeps what it must remember in its own stored
tables, and merges each batch into them through ``foreachBatch``. Progress is
recorded in the job's checkpoint folder, so a stopped job resumes where it
left off; a batch that runs again after a failure leaves the same rows, so
nothing is lost or counted twice. Tables and checkpoint belong together: to
start over, give a job new folders for both.

A row that arrives late still counts, however late. Nothing is held in memory
between batches, so the tables may outgrow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyflow import presets, schemas
from tallyflow.functions.labels import day_number, month_label, with_labels
from tallyflow.operators.balance import overall_balance
from tallyflow.operators.flow import FLOW_COLUMNS, both_directions, flow_measures, site_intervals
from tallyflow.operators.peaks import peak_rows
from tallyflow.operators.rush import (
    RUSH_COLUMNS, channel_period_sums, period_filter, period_totals, rush_averages_from_sums,
)
from tallyflow.operators.totals import interval_totals, positive_totals
from tallyflow.plans.tables import (
    DEFAULT_BUCKETS, add_into, channel_bucket, in_partitions, merge_into, read_sums, read_table,
    stored_parts, write_partitions,
)
from tallyflow.session import DEFAULT_BROADCAST_ROWS, Scratch, reliable_checkpoint
from tallyflow.sources.counts import good_rows, parse_count_lines, rejected_lines
from tallyflow.sources.delimited import member_headers, select_members
from tallyflow.sources.store import read_current, replace_table, slot_in_use

TOTAL_COLUMNS = ("channel_id", "epoch_s", "date_text", "slot", "total")
PEAK_COLUMNS = ("channel_id", "epoch_s", "date_text", "slot", "peak")
# How tables keyed by channel are stored.
PARTITIONS = ("month", "bucket")


def count_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Count rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.COUNTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Member lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class _StreamJob:
    """A stream job with its stored tables under ``root`` and its progress under ``checkpoint``."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")

    def _plan(self, stream: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
        """Start the job on ``stream``; with ``available_now`` it stops once the input is read."""
        writer = (
            self._plan(stream).writeStream.outputMode("append")
            .foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()


class IntervalTotalsStream(_StreamJob):
    """Interval totals per channel, kept current as count rows arrive (late rows included).

    Stored by month and channel bucket, so a batch writes only to the months it holds rows of.
    """

    def __init__(self, spark, root, checkpoint, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, checkpoint)
        self.buckets = buckets

    @property
    def totals_path(self) -> str:
        return f"{self.root}/totals"

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("channel_id", "epoch_s", "intensity")

    def _merge_totals(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        added = interval_totals(batch, labels=False).withColumns(
            {"month": month_label("epoch_s"), "bucket": channel_bucket("channel_id", self.buckets)}
        )
        return add_into(self.spark, self.totals_path, added, ["channel_id", "epoch_s"], PARTITIONS, batch_id, scratch)

    def _stored_totals(self, groups: DataFrame | None = None) -> DataFrame | None:
        return read_sums(self.spark, self.totals_path, ["channel_id", "epoch_s"], PARTITIONS, groups)

    def _touched_totals(self, updates: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """The channel months that a batch touches, and all their stored totals."""
        touched = scratch.keep(updates.select("channel_id", *PARTITIONS).distinct())
        return touched, self._stored_totals(touched)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            self._merge_totals(batch, batch_id, scratch)

    def read(self) -> DataFrame:
        table = self._stored_totals()
        if table is None:
            return self.spark.createDataFrame([], schemas.TOTALS)
        return with_labels(table).select(*TOTAL_COLUMNS)


class PeakIntensityStream(IntervalTotalsStream):
    """Each channel's peak intervals, kept per month and combined when read.

    Every channel month that was ever touched has a row. Its peak is null
    while it has no positive total, so a peak that a late correction undoes
    is replaced too.
    """

    @property
    def peaks_path(self) -> str:
        return f"{self.root}/peaks"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            updates = self._merge_totals(batch, batch_id, scratch)
            if updates.isEmpty():
                return
            touched, totals = self._touched_totals(updates, scratch)
            peaks = peak_rows(positive_totals(totals), ("channel_id", "month")).drop("bucket")
            rows = with_labels(touched.join(peaks, ["channel_id", "month"], "left")).select(*PEAK_COLUMNS, *PARTITIONS)
            merge_into(self.spark, self.peaks_path, rows, ["channel_id", "month"], PARTITIONS, scratch)

    def read(self) -> DataFrame:
        table = read_table(self.spark, self.peaks_path)
        if table is None:
            return self.spark.createDataFrame([], schemas.PEAKS)
        monthly = table.filter("peak IS NOT NULL").withColumnRenamed("peak", "total")
        return peak_rows(monthly).select(*PEAK_COLUMNS)


class RushAveragesStream(IntervalTotalsStream):
    """The four rush means per site, kept current as count rows arrive (late rows included).

    Only rows of the rush slots are kept. Their interval totals are
    merged as in :class:`IntervalTotalsStream`; every channel month a batch
    touches gets its per-period sums and interval counts recomputed from its
    stored totals. The site means are read from those sums, a table of two
    rows per channel month.
    """

    def __init__(self, spark, root, checkpoint, buckets: int = DEFAULT_BUCKETS,
                 morning=presets.MORNING_SLOTS, evening=presets.EVENING_SLOTS):
        super().__init__(spark, root, checkpoint, buckets)
        self.morning, self.evening = tuple(morning), tuple(evening)

    @property
    def sums_path(self) -> str:
        return f"{self.root}/period_sums"

    def _plan(self, stream: DataFrame) -> DataFrame:
        return super()._plan(period_filter(stream, self.morning, self.evening))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            updates = self._merge_totals(batch, batch_id, scratch)
            if updates.isEmpty():
                return
            _, totals = self._touched_totals(updates, scratch)
            rows = with_labels(totals).select("channel_id", "epoch_s", "slot", F.col("total").alias("intensity"))
            named = period_totals(rows, self.morning, self.evening).withColumn("month", month_label("epoch_s"))
            sums = channel_period_sums(named, "month").withColumn("bucket", channel_bucket("channel_id", self.buckets))
            merge_into(self.spark, self.sums_path, sums, ["channel_id", "month"], PARTITIONS, scratch)

    def read(self) -> DataFrame:
        table = read_table(self.spark, self.sums_path)
        if table is None:
            return self.spark.createDataFrame([], schemas.RUSH)
        return rush_averages_from_sums(table).select("site_id", *RUSH_COLUMNS)


class SiteFlowStream(_StreamJob):
    """Per-site flow, kept current as count rows arrive, joined to the static dimension.

    The flow table also holds the intervals of which only one direction has
    arrived yet; they are left out when it is read.
    """

    def __init__(self, spark, root, checkpoint, sites: DataFrame,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        super().__init__(spark, root, checkpoint)
        self.sites = reliable_checkpoint(sites)
        self.broadcast_rows = broadcast_rows

    @property
    def flow_path(self) -> str:
        return f"{self.root}/flow"

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("channel_id", "epoch_s", "intensity")

    def _stored_flow(self) -> DataFrame | None:
        return read_sums(self.spark, self.flow_path, ["site_id", "epoch_s"], ["month"])

    def _merge_flow(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        added = site_intervals(batch, self.sites, self.broadcast_rows).withColumn("month", month_label("epoch_s"))
        return add_into(self.spark, self.flow_path, added, ["site_id", "epoch_s"], ["month"], batch_id, scratch)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            self._merge_flow(batch, batch_id, scratch)

    def read(self) -> DataFrame:
        table = self._stored_flow()
        if table is None:
            return self.spark.createDataFrame([], schemas.FLOW)
        return with_labels(flow_measures(both_directions(table))).select(*FLOW_COLUMNS)


class NetworkBalanceStream(SiteFlowStream):
    """The network's running overall balance, kept current as count rows arrive.

    The stored network totals are sums too: a batch adds what it changes in
    the flow of the site months it touches, and the other sites are not read
    again. A late row changes the balance of every later interval, so the
    running balance is rebuilt after each batch from the network totals,
    which have one row per interval.
    """

    @property
    def network_path(self) -> str:
        return f"{self.root}/network"

    @property
    def balance_path(self) -> str:
        return f"{self.root}/balance"

    def _changes(self, touched: DataFrame, batch_id: int) -> DataFrame:
        """What a stored batch changed in the network totals. Columns: epoch_s, month, net_flow, volume, sites."""
        parts = stored_parts(self.spark, self.flow_path, ["month"], touched).filter(F.col("batch") <= int(batch_id))
        earlier = F.col("batch") < int(batch_id)
        sides = ("inflow", "outflow", "in_rows", "out_rows")
        both = parts.groupBy("site_id", "epoch_s", "month").agg(
            F.struct(*(F.sum(c).alias(c) for c in sides)).alias("now"),
            F.struct(*(F.sum(F.when(earlier, F.col(c))).alias(c) for c in sides)).alias("before"),
            F.max(~earlier).alias("changed"),
        ).filter("changed")
        states = both.select("epoch_s", "month", F.inline(F.array(
            F.struct(F.lit(1).alias("sign"), "now.*"), F.struct(F.lit(-1).alias("sign"), "before.*"),
        )))
        return flow_measures(both_directions(states)).groupBy("epoch_s", "month").agg(
            F.sum(F.col("sign") * F.col("net_flow")).alias("net_flow"), F.sum(F.col("sign") * F.col("volume")).alias("volume"),
            F.sum("sign").alias("sites"),
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            updates = self._merge_flow(batch, batch_id, scratch)
            if updates.isEmpty():
                return
            touched = scratch.keep(updates.select("site_id", "month").distinct())
            add_into(self.spark, self.network_path, self._changes(touched, batch_id), ["epoch_s"], ["month"], batch_id, scratch)
        network = read_sums(self.spark, self.network_path, ["epoch_s"], ["month"])
        if network is not None:
            # An interval is part of the network while any site has both of its directions.
            replace_table(overall_balance(with_labels(network.filter("sites > 0"))), self.balance_path)

    def read(self) -> DataFrame:
        if slot_in_use(self.spark, self.balance_path) is None:
            return self.spark.createDataFrame([], schemas.BALANCE)
        return read_current(self.spark, self.balance_path).select(*schemas.BALANCE.fieldNames())


def _joined_runs(runs: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Runs (first, last) of the same ``keys`` joined where no more than ``limit`` seconds lie between them."""
    in_time = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("begins", F.coalesce((F.col("first") - before > limit).cast("long"), F.lit(0)))
    numbered = marked.withColumn("run", F.sum("begins").over(in_time))
    return numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


class SilentCountersStream(_StreamJob):
    """Stretches in which a channel sent nothing, reported while count rows arrive.

    What is stored of a channel are its runs: stretches without a silence.
    Readings that arrive late extend, join or split what lies between runs,
    and joining runs again changes nothing, so neither the order of arrival
    nor a repeated batch matters. A silence is open until the channel's next
    reading, and counts from when any other channel has passed its limit.
    """

    def __init__(self, spark, root, checkpoint, limit: int = 21_600, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, checkpoint)
        self.limit, self.buckets = limit, buckets

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("channel_id", "epoch_s")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            # Days first, so that a channel's readings are never sorted in one task.
            readings = batch.distinct().select("channel_id", day_number("epoch_s").alias("day"), F.col("epoch_s").alias("first"), F.col("epoch_s").alias("last"))
            daily = _joined_runs(readings, self.limit, "channel_id", "day").select("channel_id", "first", "last")
            arrived = scratch.keep(daily.withColumn("bucket", channel_bucket("channel_id", self.buckets)))
            stored = read_table(self.spark, self.runs_path)
            if stored is not None:
                known = in_partitions(stored, arrived.select("bucket")).join(arrived.select("channel_id").distinct(), "channel_id", "left_semi")
                arrived = arrived.unionByName(known.select(arrived.columns))
            runs = _joined_runs(arrived, self.limit, "channel_id", "bucket")
            merge_into(self.spark, self.runs_path, runs, ["channel_id"], ["bucket"], scratch)

    def read(self) -> DataFrame:
        """The silences so far. Columns: channel_id, silent_since, resumed_at (null while it lasts)."""
        runs = read_table(self.spark, self.runs_path)
        if runs is None:
            return self.spark.createDataFrame([], "channel_id string, silent_since long, resumed_at long")
        latest = runs.agg(F.max("last")).first()[0]
        after = F.lead("first").over(Window.partitionBy("channel_id").orderBy("first"))
        found = runs.select("channel_id", F.col("last").alias("silent_since"), after.alias("resumed_at"))
        return found.filter(F.col("resumed_at").isNotNull() | (F.lit(latest) - F.col("silent_since") > self.limit))


def _of_batches(schema: T.StructType) -> T.StructType:
    """The schema of a table with a partition for each batch."""
    return T.StructType(schema.fields + [T.StructField("batch", T.IntegerType())])


class CountLinesStream(_StreamJob):
    """Count-file lines parsed and appended to the counts table as they arrive.

    Each member's header is remembered in a headers table, so data lines that
    arrive in a later batch than their header are still bound by it; lines
    that arrive before their member's header wait in a pending table until it
    comes. Each batch writes its rows, rejects and pending lines into its own
    partition, so a batch that runs again replaces its earlier output instead
    of adding to it.
    """

    @property
    def headers_path(self) -> str:
        return f"{self.root}/headers"

    @property
    def pending_path(self) -> str:
        return f"{self.root}/pending"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(int(batch_id))
        arrived = select_members(batch, presets.COUNT_SUFFIX).select(*schemas.LINES.fieldNames())
        waiting = read_table(self.spark, self.pending_path, _of_batches(schemas.LINES))
        if waiting is not None:
            arrived = arrived.unionByName(
                waiting.filter(F.col("batch") == int(batch_id) - 1).select(*schemas.LINES.fieldNames())
            )
        with Scratch(self.spark) as scratch:
            lines = scratch.keep(arrived)
            own = member_headers(lines)
            write_partitions(own.withColumn("batch", tag), self.headers_path, "batch")
            known = read_table(self.spark, self.headers_path, _of_batches(own.schema))
            headers = scratch.keep(
                known.filter(F.col("batch") <= int(batch_id)).select("archive", "member", "header_text")
                .dropDuplicates(["archive", "member"])
            )
            ready = lines.join(headers.select("archive", "member"), ["archive", "member"], "left_semi")
            pending = lines.join(headers.select("archive", "member"), ["archive", "member"], "left_anti")
            write_partitions(pending.withColumn("batch", tag), self.pending_path, "batch")
            parsed = scratch.keep(parse_count_lines(ready, headers=headers))
            write_partitions(good_rows(parsed).withColumn("batch", tag), self.counts_path, "batch")
            write_partitions(rejected_lines(parsed).withColumn("batch", tag), self.rejects_path, "batch")

    def read(self) -> DataFrame:
        table = read_table(self.spark, self.counts_path, None)
        if table is None:
            return self.spark.createDataFrame([], schemas.COUNTS)
        return table.select(*schemas.COUNTS.fieldNames())

    def read_rejects(self) -> DataFrame:
        table = read_table(self.spark, self.rejects_path, None)
        if table is None:
            return self.spark.createDataFrame([], schemas.REJECTS)
        return table.select(*schemas.REJECTS.fieldNames())
