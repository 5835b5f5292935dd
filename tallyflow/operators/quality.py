"""Checks on the stored counts: summaries, previews, outliers, coverage and faults.

Every report that counts copies or distinct intervals does so in stacked
aggregates (rows to distinct rows, to intervals, to channels), each with a
partial aggregate before its shuffle, so a row delivered a million times is
collapsed on the task that read it.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import presets, schemas
from tallyflow.functions.keys import is_well_formed_key
from tallyflow.functions.labels import SECONDS_PER_DAY, date_label, day_number, event_date, slot_label
from tallyflow.functions.ranking import top_k

COUNT_COLUMNS = tuple(schemas.COUNTS.fieldNames())


def load_summary(counts: DataFrame) -> DataFrame:
    """One row: text-smallest date label, true first date (UTC) and largest raw count.

    Columns: min_date_text, first_date, max_intensity.
    """
    agg = counts.agg(
        F.min("date_text").alias("min_date_text"),
        F.min("epoch_s").alias("_first_epoch"),
        F.max("intensity").alias("max_intensity"),
    )
    return agg.select("min_date_text", event_date("_first_epoch").alias("first_date"), "max_intensity")


def channel_mean_ranking(counts: DataFrame, k: int = 34) -> DataFrame:
    """The ``k`` channels with the highest mean raw count per stored row.

    Columns: channel_id, mean_intensity, position.
    """
    means = counts.groupBy("channel_id").agg(F.avg("intensity").alias("mean_intensity"))
    return top_k(means, [F.col("mean_intensity").desc(), F.col("channel_id").asc()], k).select(
        "channel_id", "mean_intensity", "position"
    )


def within_month(counts: DataFrame, month: str) -> DataFrame:
    """Count rows whose event time, read as UTC, falls in the month ``yyyy-mm``.

    The bounds are whole numbers on the stored time, so the scan skips row
    groups of other months.
    """
    first = datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc)
    following = (first + timedelta(days=31)).replace(day=1)
    start, end = int(first.timestamp()), int(following.timestamp())
    return counts.filter((F.col("epoch_s") >= start) & (F.col("epoch_s") < end)).select(*COUNT_COLUMNS)


def preview(counts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in time order, then key, category and count."""
    order = [F.col(c).asc() for c in ("epoch_s", "channel_id", "category", "intensity")]
    return counts.orderBy(*order).limit(n).select(*COUNT_COLUMNS)


def top_readings(counts: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` largest raw counts, numbered. Columns: position, and the six count columns."""
    order = [
        F.col("intensity").desc(), F.col("epoch_s").asc(),
        F.col("channel_id").asc(), F.col("category").asc(),
    ]
    return top_k(counts, order, k).select("position", *COUNT_COLUMNS)


def interval_coverage(counts: DataFrame, slots_per_day: int = presets.SLOTS_PER_DAY) -> DataFrame:
    """Per channel and date: distinct intervals reported, their share of a full day, and rows.

    Columns: channel_id, date_text, intervals, coverage, rows.
    """
    per_interval = counts.groupBy("channel_id", "epoch_s").agg(F.count(F.lit(1)).alias("_rows"))
    per_day = per_interval.groupBy("channel_id", day_number("epoch_s").alias("_day")).agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("_rows").alias("rows")
    )
    return per_day.select(
        "channel_id",
        date_label(F.col("_day").cast("long") * 86400).alias("date_text"),
        "intervals",
        (F.col("intervals") / F.lit(float(slots_per_day))).alias("coverage"),
        "rows",
    )


def duplicate_readings_report(counts: DataFrame) -> DataFrame:
    """Rows stored more than once, equal in all six columns, with their number of copies."""
    return (
        counts.groupBy(*COUNT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def reading_fault_report(counts: DataFrame) -> DataFrame:
    """Per channel: rows, negative and zero rows, extra copies, distinct intervals and largest count.

    Columns: channel_id, rows, negative_rows, zero_rows, extra_copies, intervals, max_intensity.
    """
    # The labels always agree with the epoch, so rows equal in all six columns
    # are the rows equal in these four; the shuffle key stays small. Copies
    # collapse on the task that read them, before anything is shuffled.
    distinct_rows = counts.groupBy("channel_id", "epoch_s", "category", "intensity").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_interval = distinct_rows.groupBy("channel_id", "epoch_s").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.when(F.col("intensity") < 0, F.col("_copies")).otherwise(0)).alias("_negative"),
        F.sum(F.when(F.col("intensity") == 0, F.col("_copies")).otherwise(0)).alias("_zero"),
        F.sum(F.col("_copies") - 1).alias("_extra"),
        F.max("intensity").alias("_max"),
    )
    return per_interval.groupBy("channel_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_negative").alias("negative_rows"),
        F.sum("_zero").alias("zero_rows"),
        F.sum("_extra").alias("extra_copies"),
        F.count(F.lit(1)).alias("intervals"),
        F.max("_max").alias("max_intensity"),
    )


def channel_key_anomalies(counts: DataFrame) -> DataFrame:
    """Channel keys that do not split into site and direction, with their rows and summed counts.

    Columns: channel_id, rows, intensity_sum.
    """
    per_channel = counts.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("intensity").alias("intensity_sum")
    )
    return per_channel.filter(~is_well_formed_key("channel_id"))


def channel_gap_report(counts: DataFrame, slots_per_day: int = presets.SLOTS_PER_DAY) -> DataFrame:
    """Runs of consecutive missing intervals per channel, between its first and last reported one.

    Tells a dead counter (a run of days) from a quiet night (no rows at all is
    never reported as zero). Each channel's day is reduced to the sorted set
    of its reported slots, at most ``slots_per_day`` numbers however many rows
    were delivered, with a partial aggregate before the shuffle. Gaps inside a
    day come from neighbouring slots of that set; gaps that cross midnight
    from a window over the channel's days, one row per day with data, so no
    task ever holds more than a channel's calendar.

    Columns: channel_id, start_epoch_s, end_epoch_s, missing_intervals,
    start_date_text, start_slot.
    """
    interval_s = SECONDS_PER_DAY // slots_per_day
    slot = (F.pmod(F.col("epoch_s"), F.lit(SECONDS_PER_DAY)) / F.lit(interval_s)).cast("int")
    days = counts.groupBy("channel_id", day_number("epoch_s").alias("_day")).agg(
        F.array_sort(F.collect_set(slot)).alias("_slots")
    )
    slots, n = F.col("_slots"), F.size("_slots")
    base = F.col("_day").cast("long") * slots_per_day
    # Neighbouring reported slots of one day more than one apart.
    steps = F.zip_with(
        F.slice(slots, 1, n - 1), F.slice(slots, 2, n - 1),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )
    within = (
        days.select("channel_id", base.alias("_base"),
                    F.explode(F.filter(steps, lambda p: p["b"] - p["a"] > 1)).alias("_p"))
        .select("channel_id",
                (F.col("_base") + F.col("_p.a") + 1).alias("_first"),
                (F.col("_base") + F.col("_p.b") - 1).alias("_last"))
    )
    # From a day's last reported slot to the first one of the channel's next day with data.
    by_day = Window.partitionBy("channel_id").orderBy("_day")
    edges = days.select(
        "channel_id",
        (base + F.element_at(slots, -1)).alias("_end"),
        F.lead(base + F.element_at(slots, 1)).over(by_day).alias("_next"),
    )
    across = edges.filter(F.col("_next") - F.col("_end") > 1).select(
        "channel_id", (F.col("_end") + 1).alias("_first"), (F.col("_next") - 1).alias("_last")
    )
    runs = within.unionByName(across)
    start = F.col("_first") * interval_s
    return runs.select(
        "channel_id",
        start.alias("start_epoch_s"),
        (F.col("_last") * interval_s).alias("end_epoch_s"),
        (F.col("_last") - F.col("_first") + 1).alias("missing_intervals"),
        date_label(start).alias("start_date_text"),
        slot_label(start).alias("start_slot"),
    )


def stuck_channel_report(
    counts: DataFrame, min_intervals: int = presets.SLOTS_PER_DAY,
    slots_per_day: int = presets.SLOTS_PER_DAY,
) -> DataFrame:
    """Runs of at least ``min_intervals`` consecutive reported intervals whose total is zero.

    A counter that reports nothing but zeros for a day or more is stuck; a
    missing interval ends a run, as does any non-zero total. Interval totals
    come first (a partial aggregate before the shuffle); each channel's day is
    then reduced to the sorted set of its zero slots, at most
    ``slots_per_day`` numbers, and the runs inside it are read off that set.
    Only runs touching midnight are joined across days, by a window over at
    most two rows per channel and day.

    Columns: channel_id, start_epoch_s, end_epoch_s, intervals,
    start_date_text, start_slot.
    """
    interval_s = SECONDS_PER_DAY // slots_per_day
    last_slot = slots_per_day - 1
    totals = counts.groupBy("channel_id", "epoch_s").agg(F.sum("intensity").alias("_total"))
    slot = (F.pmod(F.col("epoch_s"), F.lit(SECONDS_PER_DAY)) / F.lit(interval_s)).cast("int")
    days = totals.filter(F.col("_total") == 0).groupBy(
        "channel_id", day_number("epoch_s").alias("_day")
    ).agg(F.array_sort(F.collect_list(slot)).alias("_zeros"))
    zeros, n = F.col("_zeros"), F.size("_zeros")
    # A run starts where the previous zero slot is not its neighbour, and ends likewise.
    starts = F.filter(zeros, lambda x, i: (i == 0) | (x - F.element_at(zeros, i) > 1))
    ends = F.filter(zeros, lambda x, i: (i == n - 1) | (F.element_at(zeros, i + 2) - x > 1))
    base = F.col("_day").cast("long") * slots_per_day
    runs = days.select(
        "channel_id", base.alias("_base"),
        F.explode(F.arrays_zip(starts.alias("s"), ends.alias("e"))).alias("_r"),
    ).select(
        "channel_id",
        (F.col("_base") + F.col("_r.s")).alias("_first"),
        (F.col("_base") + F.col("_r.e")).alias("_last"),
        ((F.col("_r.s") == 0) | (F.col("_r.e") == last_slot)).alias("_at_midnight"),
    )
    inner = runs.filter(~F.col("_at_midnight")).select("channel_id", "_first", "_last")
    # Runs touching midnight chain when one starts right after the previous one ends.
    by_start = Window.partitionBy("channel_id").orderBy("_first")
    edges = runs.filter("_at_midnight").withColumn(
        "_new", F.coalesce(F.lag("_last").over(by_start) + 1 != F.col("_first"), F.lit(True)).cast("int")
    )
    chained = (
        edges.withColumn("_chain", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("channel_id", "_chain")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .select("channel_id", "_first", "_last")
    )
    whole = inner.unionByName(chained).withColumn("intervals", F.col("_last") - F.col("_first") + 1)
    start = F.col("_first") * interval_s
    return whole.filter(F.col("intervals") >= min_intervals).select(
        "channel_id",
        start.alias("start_epoch_s"),
        (F.col("_last") * interval_s).alias("end_epoch_s"),
        "intervals",
        date_label(start).alias("start_date_text"),
        slot_label(start).alias("start_slot"),
    )
