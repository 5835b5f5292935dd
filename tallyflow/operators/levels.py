"""Dates on which a counter's level changed for good.

A channel's daily level is its traffic against its own usual traffic, divided
by the same ratio of the whole network, so that weather and holidays cancel
out. The dates are then split into the periods that explain the levels best
at the least number of changes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.labels import SECONDS_PER_DAY, day_number
from tallyflow.operators.totals import interval_totals

SHORTEST_PERIOD = 14


def daily_levels(counts: DataFrame) -> DataFrame:
    """Each channel's level on each day with traffic to compare. Columns: channel_id, day (since 1970), level."""
    slot = ["channel_id", "weekday", "second"]
    totals = interval_totals(counts, labels=False).withColumns({
        "day": day_number("epoch_s"), "weekday": F.pmod(day_number("epoch_s"), F.lit(7)), "second": F.pmod("epoch_s", F.lit(SECONDS_PER_DAY)),
    })
    usual = totals.groupBy(*slot).agg(F.avg("total").alias("usual"))
    days = totals.join(usual, slot).groupBy("channel_id", "day").agg(F.sum("total").alias("total"), F.sum("usual").alias("usual"))
    ratios = days.filter("usual > 0").select("channel_id", "day", (F.col("total") / F.col("usual")).alias("ratio"))
    network = ratios.groupBy("day").agg(F.median("ratio").alias("network")).filter("network > 0")
    return ratios.join(network, "day").select("channel_id", "day", (F.col("ratio") / F.col("network")).alias("level"))


def split_levels(levels: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where each period begins, at the least total cost.

    The cost is the squared differences from each period's mean plus, per
    period, 2 ln(n) times the noise: half the mean squared difference between
    successive levels. Of equal costs, fewer periods win.
    """
    n = len(levels)
    if n < 2 * shortest:
        return [0]
    centred = levels - levels.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    penalty = 2 * math.log(n) * np.mean(np.diff(levels) ** 2) / 2
    equal = 1e-9 * (squares[-1] + penalty) + 1e-12  # differences below this are rounding
    cost, periods, begins = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = cost[starts] + spread + penalty
        least = np.flatnonzero(costs <= costs.min() + equal)
        start = least[np.argmin(periods[least])]
        cost[end], periods[end], begins[end] = costs[start], periods[start] + 1, start
    found, end = [], n
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def channel_level_shifts(counts: DataFrame, shortest: int = SHORTEST_PERIOD) -> DataFrame:
    """Each channel's periods of steady level, none with fewer than ``shortest`` days.

    Days without a level are left out. A task holds one channel's days at a
    time, one number for each.

    Columns: channel_id, first_date, last_date, days, level (the period's mean).
    """

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        levels, dates = rows["level"].to_numpy(), pd.to_datetime(rows["day"], unit="D").dt.date.to_numpy()
        starts = split_levels(levels, shortest)
        parts = list(zip(starts, [*starts[1:], len(levels)]))
        return pd.DataFrame({
            "channel_id": key[0], "first_date": [dates[a] for a, _ in parts], "last_date": [dates[b - 1] for _, b in parts],
            "days": [b - a for a, b in parts], "level": [levels[a:b].mean() for a, b in parts],
        })

    schema = "channel_id string, first_date date, last_date date, days bigint, level double"
    return daily_levels(counts).groupBy("channel_id").applyInPandas(split, schema)
