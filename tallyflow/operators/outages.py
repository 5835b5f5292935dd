"""What a site would have counted on a day, judged without its own counter.

The site's other days of the same kind give the shape of the day. The other
sites of its area tell whether that date was busier or quieter than usual,
as weather and holidays move them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.labels import SECONDS_PER_DAY, day_number, event_date
from tallyflow.operators.nearby import site_positions
from tallyflow.operators.totals import quarter_hours
from tallyflow.session import broadcast_if_small, reliable_checkpoint, stored_copy

AREA_METRES = 25_000
# Vehicles that a date must differ by before it counts as busy or quiet: few sites say little.
STEADY = 100
# Means are summed as whole thousandths, so that taking a site's own share away again leaves no trace of it.
SCALE = 1000


def _without(total: str, own: Column, rows: str, own_rows: Column) -> Column:
    """The mean of what remains of a sum and its rows, or null if nothing does."""
    left = F.col(rows) - own_rows
    return F.when(left > 0, (F.col(total) - own) / left)


def _or_none(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def expected_from_other_sites(flow: DataFrame, sites: DataFrame, area_metres: float = AREA_METRES) -> DataFrame:
    """Each site's quarter hours from its first to its last, with the volume to expect there.

    An expected volume does not depend on what the site counted on that
    date. It is the site's mean in that slot on its other weekdays or weekend
    days, times how busy the other sites of the same area were on that date.
    Where the site has no such days, its mean in the slot on any other date
    stands in, then its mean of all other dates, then the mean of all other
    sites in that slot, then 0.

    Columns: site_id, epoch_s, volume (null where nothing was counted), expected.
    """
    second = F.pmod("epoch_s", F.lit(SECONDS_PER_DAY)).alias("second")
    weekend = F.dayofweek(event_date("epoch_s")).isin(1, 7).alias("weekend")
    keys = ["site_id", "epoch_s", day_number("epoch_s").alias("day"), second, weekend]
    # Stored once, by column: what follows from the time is worked out again, which costs less than keeping it.
    flow = stored_copy(flow.select("site_id", "epoch_s", "volume"))
    counted = flow.filter("volume IS NOT NULL").select(*keys, "volume")

    def sums(name: str, *by: str, of: DataFrame = counted) -> DataFrame:
        return of.groupBy(*by).agg(F.sum("volume").alias(name), F.count("*").alias(f"{name}_rows"))

    kinds = reliable_checkpoint(sums("kind", "site_id", "second", "weekend"))
    slots = kinds.groupBy("site_id", "second").agg(F.sum("kind").alias("slot"), F.sum("kind_rows").alias("slot_rows"))
    everyone = slots.groupBy("second").agg(F.sum("slot").alias("all"), F.sum("slot_rows").alias("all_rows"))
    whole = slots.groupBy("site_id").agg(F.sum("slot").alias("site"), F.sum("slot_rows").alias("site_rows"))

    usual = F.round(F.col("kind") * SCALE / F.col("kind_rows")).cast("long")
    cell = [F.floor(F.col(c) / area_metres).alias(name) for c, name in (("x", "column"), ("y", "row"))]
    areas = broadcast_if_small(site_positions(sites).select("site_id", F.struct(*cell).alias("area")))
    days = counted.join(kinds, ["site_id", "second", "weekend"]).groupBy("site_id", "day").agg(
        F.sum("volume").alias("own"), F.count("*").alias("own_rows"), F.sum(usual).alias("own_usual")
    )
    days = reliable_checkpoint(days.join(areas, "site_id", "left"))
    around = days.filter("area IS NOT NULL").groupBy("area", "day").agg(F.sum("own").alias("near"), F.sum("own_usual").alias("near_usual"))

    span = flow.groupBy("site_id").agg(F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"))
    series = quarter_hours(span, "site_id").select(*keys)
    known = (
        series.join(counted.select("site_id", "epoch_s", "volume"), ["site_id", "epoch_s"], "left")
        .join(kinds, ["site_id", "second", "weekend"], "left").join(slots, ["site_id", "second"], "left")
        .join(everyone, "second", "left").join(whole, "site_id", "left").join(areas, "site_id", "left")
        .join(days.drop("area"), ["site_id", "day"], "left").join(around, ["area", "day"], "left")
    )
    here, once = _or_none("volume"), F.col("volume").isNotNull().cast("long")
    base = F.coalesce(
        _without("kind", here, "kind_rows", once), _without("slot", here, "slot_rows", once),
        _without("site", _or_none("own"), "site_rows", _or_none("own_rows")),
        _without("all", _or_none("slot"), "all_rows", _or_none("slot_rows")), F.lit(0.0),
    )
    # A site without a position has no area, so nothing is known about the date.
    others = F.greatest(_or_none("near") - F.when(F.col("near").isNotNull(), _or_none("own")).otherwise(0), F.lit(0))
    others_usual = F.greatest(_or_none("near_usual") - F.when(F.col("near").isNotNull(), _or_none("own_usual")).otherwise(0), F.lit(0))
    busy = (others + STEADY) / (others_usual / SCALE + STEADY)
    return known.select("site_id", "epoch_s", "volume", F.greatest(base * busy, F.lit(0.0)).alias("expected"))
