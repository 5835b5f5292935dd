"""The network balance: how many more have entered than left, interval by interval.

The running sum over all time is built in two levels so that no step sorts
the whole history in one task: a running sum within each day (windows
partitioned by day), plus an offset per day that is the sum of all earlier
days. The day table has one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.labels import day_number, slot_label, with_labels
from tallyflow.session import reliable_checkpoint

BALANCE_COLUMNS = ("epoch_s", "date_text", "slot", "net_flow", "volume", "balance")


def network_totals(flow: DataFrame) -> DataFrame:
    """Net flow and volume summed over all sites per interval, with labels.

    Columns: epoch_s, date_text, slot, net_flow, volume.
    """
    per_epoch = flow.groupBy("epoch_s").agg(
        F.sum("net_flow").alias("net_flow"), F.sum("volume").alias("volume")
    )
    return with_labels(per_epoch).select("epoch_s", "date_text", "slot", "net_flow", "volume")


def _within_day(network: DataFrame) -> DataFrame:
    day_window = (
        Window.partitionBy("_day").orderBy("epoch_s")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return network.withColumn("_day", day_number("epoch_s")).withColumn(
        "_day_balance", F.sum("net_flow").over(day_window)
    )


def daily_balance(network: DataFrame) -> DataFrame:
    """Running net flow restarting at each date. Columns as ``BALANCE_COLUMNS``."""
    return _within_day(network).withColumnRenamed("_day_balance", "balance").select(
        *BALANCE_COLUMNS
    )


def overall_balance(network: DataFrame) -> DataFrame:
    """Running net flow over all time, current interval included.

    Columns as ``BALANCE_COLUMNS``.
    """
    # The network table has one row per interval and feeds both the windowed
    # rows and the day offsets; the checkpoint keeps the site flow below it
    # from being computed twice.
    network = reliable_checkpoint(network)
    within = _within_day(network)
    # Each day's total is its last running value.
    days = within.groupBy("_day").agg(F.max_by("_day_balance", "epoch_s").alias("_day_net"))
    offsets = days.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_day_net").over(
                Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_day", "_offset")
    return (
        within.join(offsets, "_day")
        .withColumn("balance", F.col("_offset") + F.col("_day_balance"))
        .select(*BALANCE_COLUMNS)
    )


def daily_balance_extremes(balance: DataFrame) -> DataFrame:
    """Per date: highest and lowest daily balance, the slot first reaching each, and the end balance.

    One aggregate per date: ``min_by``/``max_by`` over (balance, -epoch) and
    (-balance, -epoch) pick the earliest slot on ties.

    Columns: date_text, max_balance, max_slot, min_balance, min_slot, end_balance.
    """
    day = day_number("epoch_s")
    per_day = balance.groupBy(day.alias("_day")).agg(
        F.max("balance").alias("max_balance"),
        F.min("balance").alias("min_balance"),
        F.max_by("epoch_s", F.struct(F.col("balance"), -F.col("epoch_s"))).alias("_max_epoch"),
        F.max_by("epoch_s", F.struct(-F.col("balance"), -F.col("epoch_s"))).alias("_min_epoch"),
        F.max_by("balance", "epoch_s").alias("end_balance"),
        F.max("epoch_s").alias("_last_epoch"),
    )
    return with_labels(per_day, "_last_epoch").select(
        "date_text",
        "max_balance",
        slot_label("_max_epoch").alias("max_slot"),
        "min_balance",
        slot_label("_min_epoch").alias("min_slot"),
        "end_balance",
    )
