"""By how many quarter hours the traffic at one site follows that at another nearby.

Counts are laid out as one short series per site and day, with an hour of the
days before and after. Sites are compared in blocks of those that share a
square cell: all pairs of two blocks, at all lags, are a few products of
matrices, so a pair costs no row for each of its counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.labels import SECONDS_PER_DAY
from tallyflow.operators.nearby import site_positions
from tallyflow.operators.totals import INTERVAL_SECONDS
from tallyflow.presets import SLOTS_PER_DAY
from tallyflow.session import broadcast_if_small, reliable_checkpoint

# Sites of a block and days of a matrix: both bound what a task holds at once.
BLOCK_SITES = 256
SPAN_DAYS = 16
LAGGED = ["site_id", "neighbour_id", "lag", "intervals", "sx", "sy", "xx", "yy", "xy"]


def _neighbouring_blocks(sites: DataFrame, metres: float) -> DataFrame:
    """Each site once for every two blocks to compare that it is in; neighbours are in the same cell or two that touch.

    ``side`` is 0 in the first of the two blocks and 1 in the second. Columns: site_id, x, y, place, one, two, side.
    """
    cell = {"column": F.floor(F.col("x") / metres), "row": F.floor(F.col("y") / metres)}
    number = F.row_number().over(Window.partitionBy("column", "row").orderBy("site_id")) - 1
    block = F.concat_ws(" ", "column", "row", F.floor(number / BLOCK_SITES))
    placed = reliable_checkpoint(site_positions(sites).withColumns(cell).withColumns({"block": block, "place": number % BLOCK_SITES}))
    blocks = placed.select("column", "row", "block").distinct()
    steps = F.sequence(F.lit(-1), F.lit(1))
    around = blocks.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps)).select(
        F.col("block").alias("two"), (F.col("column") + F.col("dx")).alias("column"), (F.col("row") + F.col("dy")).alias("row")
    )
    pairs = blocks.join(around, ["column", "row"]).filter("block <= two").select(F.col("block").alias("one"), "two")
    sides = pairs.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("block", F.when(F.col("side") == 0, F.col("one")).otherwise(F.col("two")))
    return placed.join(sides, "block").select("site_id", "x", "y", "place", "one", "two", "side")


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows that follow each other with the same whole numbers as ``keys``, one table for each run."""
    run, last = [], None
    for batch in batches:
        marks = np.stack([batch.column(key).to_numpy() for key in keys])
        starts = [0, *(np.flatnonzero((np.diff(marks) != 0).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if run and last != tuple(marks[:, start]):
                yield pa.Table.from_batches(run)
                run = []
            run.append(batch.slice(start, end - start))
            last = tuple(marks[:, start])
    if run:
        yield pa.Table.from_batches(run)


def _matrices(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sites' places, and their series as site x day x quarter hour: whether counted, the count and its square."""
    places, site = np.unique(rows["place"].to_numpy(), return_inverse=True)
    series = rows["series"].combine_chunks().flatten()
    day = rows["day"].to_numpy() % SPAN_DAYS
    laid = np.zeros((3, len(places), SPAN_DAYS, width), np.int64)
    laid[0, site, day] = series.is_valid().to_numpy(zero_copy_only=False).reshape(-1, width)
    laid[1, site, day] = series.fill_null(0).to_numpy().reshape(-1, width)
    largest = max(int(laid[1].max()), -int(laid[1].min()))
    # Doubles hold whole numbers up to 2^53; sums that may be larger are added up as Python's own.
    laid = laid.astype(np.float64 if largest**2 * SPAN_DAYS * width < 2**53 else object)
    laid[2] = laid[1] * laid[1]
    return places, laid


def _lagged_sums(reach: int, metres: float) -> Callable:
    """The function that adds up, for all neighbours in two blocks and every lag, what a correlation needs."""
    lags, width = range(-reach, reach + 1), SLOTS_PER_DAY + 2 * reach

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.full((2, BLOCK_SITES), "", object)
        at = np.full((2, BLOCK_SITES, 2), np.nan)
        # In this order: intervals, sx, xx, sy, xy, yy.
        sums = np.zeros((6, len(lags), BLOCK_SITES, BLOCK_SITES), np.int64)
        for run in _runs(batches, "span", "phase"):
            sides = [run.filter(pa.array(run["side"].to_numpy() == side)) for side in (0, 1)]
            for side, rows in enumerate(sides):
                place = rows["place"].to_numpy()
                names[side, place] = rows["site_id"].to_numpy()
                at[side, place] = np.stack([rows["x"].to_numpy(), rows["y"].to_numpy()], axis=1)
            if not all(rows.num_rows for rows in sides):
                continue
            (own, series), (others, other) = (_matrices(rows, width) for rows in sides)
            x = series[..., reach : reach + SLOTS_PER_DAY].reshape(3 * len(own), -1)
            for n, lag in enumerate(lags):
                known, y, squares = other[..., reach + lag : reach + lag + SLOTS_PER_DAY].reshape(3, len(others), -1)
                products = np.concatenate([x @ known.T, x[: 2 * len(own)] @ y.T, x[: len(own)] @ squares.T])
                sums[:, n, own[:, None], others] += products.reshape(6, len(own), len(others)).astype(np.int64)
        apart = at[0][:, None] - at[1][None]
        near = apart[..., 0] * apart[..., 0] + apart[..., 1] * apart[..., 1] <= metres * metres
        first = names[0][:, None] < names[1][None]
        # Two different blocks meet once, so there the smaller site_id may be on either side.
        for found, turned in ((near & first, False), (near & ~first & (key[0] != key[1]), True)):
            i, j = np.nonzero(found)
            ids = [pa.array(names[0][i], pa.string()), pa.array(names[1][j], pa.string())]
            for n, lag in enumerate(lags):
                intervals, sx, xx, sy, xy, yy = sums[:, n, i, j]
                both = [intervals, sy, sx, yy, xx, xy] if turned else [intervals, sx, sy, xx, yy, xy]
                lag_column = pa.array(np.full(len(i), -lag if turned else lag, np.int32))
                yield pa.RecordBatch.from_arrays([*(ids[::-1] if turned else ids), lag_column, *map(pa.array, both)], names=LAGGED)

    return compare


def _daily_series(flow: DataFrame, reach: int) -> DataFrame:
    """Inflow by quarter hour per site and day, from ``reach`` quarter hours before the day to as many after it.

    ``phase`` is the second at which the day's first quarter hour begins, 0
    for counts on the usual grid. Columns: site_id, day, phase, series.
    """
    margin = reach * INTERVAL_SECONDS
    day = F.explode(F.sequence(*(F.floor((F.col("epoch_s") + s) / SECONDS_PER_DAY) for s in (-margin, margin))))
    placed = flow.filter("inflow IS NOT NULL").select("site_id", "epoch_s", "inflow", day.alias("day")).withColumn(
        "place", F.floor((F.col("epoch_s") - F.col("day") * SECONDS_PER_DAY) / INTERVAL_SECONDS).cast("int")
    )
    days = placed.groupBy("site_id", "day", F.pmod("epoch_s", F.lit(INTERVAL_SECONDS)).alias("phase")).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "inflow"))).alias("known")
    )
    places = F.sequence(F.lit(-reach), F.lit(SLOTS_PER_DAY + reach - 1))
    return days.select("site_id", "day", "phase", F.transform(places, lambda p: F.try_element_at("known", p)).alias("series"))


def site_travel_lags(flow: DataFrame, sites: DataFrame, metres: float = 3000, reach: int = 4, least: int = SLOTS_PER_DAY) -> DataFrame:
    """The lag at which the inflow of two neighbouring sites correlates best.

    A positive lag means that the neighbour follows the site. Lags of up to
    ``reach`` quarter hours either way are tried. One counts if both sites have
    at least ``least`` intervals at that distance and neither is constant over
    them. Of equally good lags the one nearest 0 is taken, then the negative
    one. Neighbours without a lag that counts have no row.

    Columns: site_id, neighbour_id, lag, correlation, intervals.
    """
    blocks = broadcast_if_small(reliable_checkpoint(_neighbouring_blocks(sites, metres)))
    days = _daily_series(flow, reach).join(blocks, "site_id").withColumn("span", F.floor(F.col("day") / SPAN_DAYS))
    # Sums of whole numbers are exact, so equal correlations come out equal.
    sums = days.repartition("one", "two").sortWithinPartitions("one", "two", "span", "phase").groupBy("one", "two").applyInArrow(
        _lagged_sums(reach, metres), "site_id string, neighbour_id string, lag int, intervals long, sx long, sy long, xx long, yy long, xy long"
    )

    def spread(product: str, a: str, b: str):
        whole = [F.col(c).cast("decimal(19,0)") for c in ("intervals", product, a, b)]
        return (whole[0] * whole[1] - whole[2] * whole[3]).cast("double")

    spreads = sums.filter(F.col("intervals") >= least).withColumns(
        {"vx": spread("xx", "sx", "sx"), "vy": spread("yy", "sy", "sy"), "vxy": spread("xy", "sx", "sy")}
    ).filter("vx > 0 AND vy > 0")
    correlation = F.col("vxy") / F.sqrt("vx") / F.sqrt("vy")
    best = F.max(F.struct(correlation.alias("correlation"), -F.abs("lag"), -F.col("lag"), "lag", "intervals")).alias("best")
    return spreads.groupBy("site_id", "neighbour_id").agg(best).select(
        "site_id", "neighbour_id", "best.lag", "best.correlation", "best.intervals"
    )
