"""Rush-hour averages: mean interval totals in the morning and evening, in and out.

The slot filter is pushed into the scan. Interval totals come from one
aggregate keyed by channel and epoch; every per-channel and per-site mean is
then a conditional average in one more aggregate, which replaces the joins
of morning to evening and inbound to outbound means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow import presets
from tallyflow.functions.keys import direction_of_key, site_of_key
from tallyflow.functions.labels import month_label, slot_label

RUSH_COLUMNS = ("morning_in", "evening_in", "morning_out", "evening_out")


def period_filter(
    counts: DataFrame,
    morning: Sequence[str] = presets.MORNING_SLOTS,
    evening: Sequence[str] = presets.EVENING_SLOTS,
) -> DataFrame:
    """Rows whose slot is one of the exact period labels."""
    return counts.filter(F.col("slot").isin(*morning, *evening))


def period_totals(
    counts: DataFrame,
    morning: Sequence[str] = presets.MORNING_SLOTS,
    evening: Sequence[str] = presets.EVENING_SLOTS,
) -> DataFrame:
    """Interval totals inside the rush periods, with the period named.

    Columns: channel_id, epoch_s, total, period.
    """
    totals = period_filter(counts, morning, evening).groupBy("channel_id", "epoch_s").agg(
        F.sum("intensity").alias("total")
    )
    slot = slot_label("epoch_s")
    period = (
        F.when(slot.isin(*morning), F.lit("morning"))
        .when(slot.isin(*evening), F.lit("evening"))
    )
    return totals.withColumn("period", period)


def channel_period_means(
    counts: DataFrame,
    morning: Sequence[str] = presets.MORNING_SLOTS,
    evening: Sequence[str] = presets.EVENING_SLOTS,
) -> DataFrame:
    """Mean interval total of every channel in each period, any key form.

    Columns: channel_id, period, mean_total, intervals.
    """
    return period_totals(counts, morning, evening).groupBy("channel_id", "period").agg(
        F.avg("total").alias("mean_total"), F.count(F.lit(1)).alias("intervals")
    )


def _site_means(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    keyed = totals.withColumns(
        {"site_id": site_of_key("channel_id"), "_direction": direction_of_key("channel_id")}
    ).filter(F.col("site_id").isNotNull())

    def mean_of(period: str, direction: str):
        cond = (F.col("period") == period) & (F.col("_direction") == direction)
        return F.avg(F.when(cond, F.col("total")))

    means = keyed.groupBy("site_id", *keys).agg(
        mean_of("morning", "1").alias("morning_in"),
        mean_of("evening", "1").alias("evening_in"),
        mean_of("morning", "2").alias("morning_out"),
        mean_of("evening", "2").alias("evening_out"),
    )
    return means.dropna(subset=list(RUSH_COLUMNS))


def rush_averages(
    counts: DataFrame,
    morning: Sequence[str] = presets.MORNING_SLOTS,
    evening: Sequence[str] = presets.EVENING_SLOTS,
) -> DataFrame:
    """Four rush means per site; a site needs all four to appear.

    Only well-formed keys ``<site>-<1|2>`` count; the dimension is not read.

    Columns: site_id, morning_in, evening_in, morning_out, evening_out.
    """
    means = _site_means(period_totals(counts, morning, evening), [])
    return means.select("site_id", *RUSH_COLUMNS)


def rush_averages_by_month(
    counts: DataFrame,
    morning: Sequence[str] = presets.MORNING_SLOTS,
    evening: Sequence[str] = presets.EVENING_SLOTS,
) -> DataFrame:
    """The four rush means per site and calendar month (UTC).

    Columns: site_id, month, morning_in, evening_in, morning_out, evening_out.
    """
    totals = period_totals(counts, morning, evening).withColumn("month", month_label("epoch_s"))
    return _site_means(totals, ["month"]).select("site_id", "month", *RUSH_COLUMNS)


def channel_period_sums(totals: DataFrame, *keys: str) -> DataFrame:
    """Per channel, period and further ``keys``: the summed interval totals and the number of intervals.

    ``totals`` is :func:`period_totals`. Sums rather than means, so that
    channels of one site can be combined exactly later on.

    Columns: channel_id, period, the keys, total_sum, intervals.
    """
    return totals.groupBy("channel_id", "period", *keys).agg(
        F.sum("total").alias("total_sum"), F.count(F.lit(1)).alias("intervals")
    )


def rush_averages_from_sums(sums: DataFrame) -> DataFrame:
    """The four rush means per site from :func:`channel_period_sums`.

    Each mean is the site's summed interval totals over its intervals, the
    same number :func:`rush_averages` gives by averaging the totals.

    Columns: site_id, morning_in, evening_in, morning_out, evening_out.
    """
    keyed = sums.withColumns(
        {"site_id": site_of_key("channel_id"), "_direction": direction_of_key("channel_id")}
    ).filter(F.col("site_id").isNotNull())

    def mean_of(period: str, direction: str):
        cond = (F.col("period") == period) & (F.col("_direction") == direction)
        return F.sum(F.when(cond, F.col("total_sum"))) / F.sum(F.when(cond, F.col("intervals")))

    means = keyed.groupBy("site_id").agg(
        mean_of("morning", "1").alias("morning_in"),
        mean_of("evening", "1").alias("evening_in"),
        mean_of("morning", "2").alias("morning_out"),
        mean_of("evening", "2").alias("evening_out"),
    )
    return means.dropna(subset=list(RUSH_COLUMNS)).select("site_id", *RUSH_COLUMNS)
