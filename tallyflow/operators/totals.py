"""Interval totals: categories and partial records summed per channel and quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.presets import SLOTS_PER_DAY
from tallyflow.functions.labels import SECONDS_PER_DAY, day_number, with_labels

INTERVAL_SECONDS = 900


def interval_totals(counts: DataFrame, labels: bool = True) -> DataFrame:
    """One row per channel and interval with the summed intensity.

    All categories, repeated rows and ``-1`` fault values are summed as they
    are; zero and negative totals are kept. The aggregation is keyed by the
    channel and the integer epoch only, so the partial aggregate on each
    task collapses a hot channel's many partial records before the shuffle.
    The labels are derived from the epoch afterwards, on the far smaller
    result.

    Columns: channel_id, epoch_s, [date_text, slot,] total.
    """
    totals = counts.groupBy("channel_id", "epoch_s").agg(
        F.sum("intensity").alias("total")
    )
    if not labels:
        return totals
    return with_labels(totals).select("channel_id", "epoch_s", "date_text", "slot", "total")


def positive_totals(totals: DataFrame) -> DataFrame:
    """Keep interval totals above zero; must run after the categories are summed."""
    return totals.filter(F.col("total") > 0)


def quarter_hours(span: DataFrame, key: str) -> DataFrame:
    """Every 900 seconds from ``first`` to ``last`` of each row. Columns: key, epoch_s."""
    # Days first, so that no row makes its whole series at once.
    day, step = F.lit(SECONDS_PER_DAY).cast("long"), F.lit(INTERVAL_SECONDS).cast("long")
    days = span.withColumn("start", F.explode(F.sequence("first", "last", day)))
    series = days.withColumn("epoch_s", F.explode(F.sequence(F.col("start"), F.col("start") + day - step, step)))
    return series.filter("epoch_s <= last").select(key, "epoch_s")


def fill_interval_gaps(counts: DataFrame) -> DataFrame:
    """Each channel's whole series of quarter hours, missing totals estimated.

    The series runs every 900 seconds from the channel's first reading to its
    last. Totals at other times are kept between them. An estimate is the mean of the channel's counted totals in the same slot
    on the same day of the week, else in the same slot on any day, else null.

    Columns: channel_id, epoch_s, total, filled.
    """
    totals = interval_totals(counts, labels=False)
    second = F.pmod("epoch_s", F.lit(SECONDS_PER_DAY))
    weekday = F.pmod(day_number("epoch_s"), F.lit(7))
    span = totals.groupBy("channel_id").agg(F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"))
    series = quarter_hours(span, "channel_id")
    usual = totals.groupBy("channel_id", weekday.alias("weekday"), second.alias("second")).agg(
        F.sum("total").alias("sum"), F.count("*").alias("rows")
    )
    any_day = usual.groupBy("channel_id", "second").agg((F.sum("sum") / F.sum("rows")).alias("slot_mean"))
    joined = (
        series.join(totals, ["channel_id", "epoch_s"], "full").withColumns({"weekday": weekday, "second": second})
        .join(usual, ["channel_id", "weekday", "second"], "left").join(any_day, ["channel_id", "second"], "left")
    )
    estimate = F.coalesce(F.col("sum") / F.col("rows"), F.col("slot_mean"))
    return joined.select(
        "channel_id", "epoch_s", F.coalesce(F.col("total").cast("double"), estimate).alias("total"),
        F.col("total").isNull().alias("filled"),
    )


def average_daily_traffic(filled: DataFrame) -> DataFrame:
    """Mean traffic of each channel's complete days per month, from :func:`fill_interval_gaps`.

    A day is complete if each of its 96 quarter hours has a total, counted or
    estimated. ``estimated_share`` tells how many of them are estimates.

    Columns: channel_id, month, days, daily_mean, workday_mean (null without a Monday to Friday), estimated_share.
    """
    days = filled.filter("total IS NOT NULL").groupBy("channel_id", day_number("epoch_s").alias("day")).agg(
        F.sum("total").alias("traffic"), F.count("*").alias("rows"), F.count_if("filled").alias("estimated")
    ).filter(F.col("rows") >= SLOTS_PER_DAY)
    date = F.date_from_unix_date("day")
    months = days.groupBy("channel_id", F.date_format(date, "yyyy-MM").alias("month"))
    return months.agg(
        F.count("*").alias("days"), F.avg("traffic").alias("daily_mean"),
        F.avg(F.when(F.weekday(date) < 5, F.col("traffic"))).alias("workday_mean"),
        (F.sum("estimated") / F.sum("rows")).alias("estimated_share"),
    )
