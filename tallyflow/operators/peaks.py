"""Each channel's busiest intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.labels import month_label, with_labels
from tallyflow.functions.ranking import number_rows
from tallyflow.operators.totals import interval_totals, positive_totals


def peak_rows(totals: DataFrame, group_cols: tuple[str, ...] = ("channel_id",)) -> DataFrame:
    """Rows whose total equals the largest total of their group; all ties are kept.

    ``rank() == 1`` is planned with a partial group limit before the shuffle,
    so each task forwards only its own tied leaders per group and a hot
    channel never arrives whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("total").desc())
    return (
        totals.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .withColumnRenamed("total", "peak")
    )


def peak_intensity(counts: DataFrame) -> DataFrame:
    """Each channel's intervals where its positive total reaches its maximum.

    Channels with no positive total are absent. The site dimension is not
    read, so every key appears as written.

    Columns: channel_id, epoch_s, date_text, slot, peak.
    """
    totals = positive_totals(interval_totals(counts, labels=False))
    peaks = peak_rows(totals)
    return with_labels(peaks).select("channel_id", "epoch_s", "date_text", "slot", "peak")


def monthly_peak_intensity(counts: DataFrame) -> DataFrame:
    """Each channel's peak intervals within each calendar month (UTC).

    Columns: channel_id, month, epoch_s, date_text, slot, peak.
    """
    totals = positive_totals(interval_totals(counts, labels=False)).withColumn(
        "month", month_label("epoch_s")
    )
    peaks = peak_rows(totals, ("channel_id", "month"))
    return with_labels(peaks).select(
        "channel_id", "month", "epoch_s", "date_text", "slot", "peak"
    )


def channel_maximum(counts: DataFrame) -> DataFrame:
    """The largest positive interval total per channel. Columns: channel_id, peak."""
    totals = positive_totals(interval_totals(counts, labels=False))
    return totals.groupBy("channel_id").agg(F.max("total").alias("peak"))


def channel_peak_ranking(counts: DataFrame) -> DataFrame:
    """All channels numbered by peak, highest first, then by key.

    Columns: channel_id, peak, position.
    """
    maxima = channel_maximum(counts)
    return number_rows(maxima, [F.col("peak").desc(), F.col("channel_id").asc()]).select(
        "channel_id", "peak", "position"
    )
