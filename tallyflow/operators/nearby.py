"""Which counting sites lie nearest to a point of the national grid.

Sites are laid into square cells of several levels; each level's cells are
twice as wide as those before. For the cell of a point, the lowest level is
taken on which the cell and its eight neighbours hold enough sites. No site that
is as near as those can lie more than three cells away, so the search stops
there, however far apart sites and points are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.dimension import located_only
from tallyflow.session import broadcast_if_small, reliable_checkpoint

CELL_METRES = 1000
# Sites that one task sorts by distance, counted once for every cell they may be near to.
TASK_ROWS = 1_000_000


def site_positions(sites: DataFrame) -> DataFrame:
    """The position of each site's inbound channel, where it has one. Columns: site_id, x, y."""
    inbound = located_only(sites).filter(F.col("channel_id") == F.concat("site_id", F.lit("-1")))
    return inbound.select("site_id", F.col("x_rd").cast("double").alias("x"), F.col("y_rd").cast("double").alias("y"))


def _distance(x: Column, y: Column) -> Column:
    return F.sqrt((F.col("x") - x) * (F.col("x") - x) + (F.col("y") - y) * (F.col("y") - y))


def _around(cells: DataFrame, reach: int) -> DataFrame:
    """Every cell up to ``reach`` cells away on the level of each row, as column and row."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    wide = cells.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
    return wide.withColumns({"column": F.expr("shiftright(cx, level) + dx"), "row": F.expr("shiftright(cy, level) + dy")}).drop("dx", "dy")


def _candidates(cells: DataFrame, sites: DataFrame, k: int, width: float) -> DataFrame:
    """For each cell (cx, cy) all sites that may be among the ``k`` nearest of a point in it."""
    edges = [f(c) for c in ("cx", "cy") for f in (F.min, F.max)]
    west, east, south, north = cells.select("cx", "cy").union(sites.select("cx", "cy")).agg(*edges).first() or (0,) * 4
    top = max((east or 0) - (west or 0), (north or 0) - (south or 0)).bit_length()
    levels = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")
    laid = sites.select("*", levels).withColumns({"column": F.expr("shiftright(cx, level)"), "row": F.expr("shiftright(cy, level)")}).drop("cx", "cy")
    laid = reliable_checkpoint(laid)
    place = ["level", "column", "row"]
    counts = laid.groupBy(*place).count()
    held = _around(cells.select("*", levels), 1).join(counts, place)
    enough = held.groupBy("cx", "cy", "level").agg(F.sum("count").alias("sites")).filter((F.col("sites") >= k) | (F.col("level") == top))
    chosen = reliable_checkpoint(enough.groupBy("cx", "cy").agg(F.min("level").alias("level")))
    # A cell takes few bytes but may meet every site, so cells are dealt out by the sites they meet.
    met = _around(chosen, 3).join(counts, place).agg(F.sum("count")).first()[0] or 0
    dealt = chosen.repartition(math.ceil(met / TASK_ROWS) or 1, "cx", "cy")
    found = _around(dealt, 3).join(broadcast_if_small(laid), place)
    # A point is at most half a diagonal from its cell's centre, and so is each way to a site.
    away = _distance((F.col("cx") + 0.5) * width, (F.col("cy") + 0.5) * width)
    whole = Window.partitionBy("cx", "cy").orderBy("away").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = found.withColumn("away", away).withColumn("limit", F.nth_value("away", k).over(whole) + 1.001 * math.sqrt(2) * width)
    return ranked.filter("limit IS NULL OR away <= limit").select("cx", "cy", "site_id", "x", "y")


def nearest_counters(points: DataFrame, sites: DataFrame, k: int = 3, cell_metres: float = CELL_METRES) -> DataFrame:
    """The ``k`` sites nearest to every point that has two finite coordinates.

    ``points`` has point_id, x_rd and y_rd; ``sites`` is the site dimension.
    Of equally near sites the smaller site_id comes first. Fewer than ``k``
    located sites give fewer rows.

    Columns: point_id, rank (from 1), site_id, distance_m.
    """
    def in_cells(table: DataFrame) -> DataFrame:
        return table.withColumns({"cx": F.floor(F.col("x") / cell_metres), "cy": F.floor(F.col("y") / cell_metres)})

    finite = (F.abs("x_rd") < float("inf")) & (F.abs("y_rd") < float("inf"))  # nulls and NaN are not
    placed = in_cells(points.filter(finite).select("point_id", F.col("x_rd").alias("px"), F.col("y_rd").alias("py"), F.col("x_rd").alias("x"), F.col("y_rd").alias("y"))).drop("x", "y")
    cells = reliable_checkpoint(placed.select("cx", "cy").distinct())
    near = _candidates(cells, in_cells(site_positions(sites)), k, cell_metres)
    lists = reliable_checkpoint(near.groupBy("cx", "cy").agg(F.collect_list(F.struct("site_id", "x", "y")).alias("near")))
    measured = F.transform("near", lambda s: F.struct(
        F.sqrt((s["x"] - F.col("px")) * (s["x"] - F.col("px")) + (s["y"] - F.col("py")) * (s["y"] - F.col("py"))).alias("distance_m"),
        s["site_id"].alias("site_id"),
    ))
    best = placed.join(broadcast_if_small(lists), ["cx", "cy"]).select(
        "point_id", F.posexplode(F.slice(F.sort_array(measured), 1, k)).alias("place", "site")
    )
    return best.select("point_id", (F.col("place") + 1).alias("rank"), "site.site_id", "site.distance_m")
