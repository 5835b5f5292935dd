"""Average days: per time-of-day slot, for one site, every site, or the whole network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import presets
from tallyflow.functions.labels import SECONDS_PER_DAY, event_date
from tallyflow.session import reliable_checkpoint

def _zero_minus(c):
    # 0 - x instead of -x, so a zero mean stays 0.0 and never becomes -0.0.
    return F.lit(0.0) - c


def site_slot_means(flow: DataFrame) -> DataFrame:
    """Per site and slot: mean net flow, mean inflow, negated mean outflow and latest epoch.

    Columns: site_id, slot, mean_net, mean_in, neg_mean_out, last_epoch_s.
    """
    return flow.groupBy("site_id", "slot").agg(
        F.avg("net_flow").alias("mean_net"),
        F.avg("inflow").alias("mean_in"),
        _zero_minus(F.avg("outflow")).alias("neg_mean_out"),
        F.max("epoch_s").alias("last_epoch_s"),
    )


def select_site(rows: DataFrame, site: str) -> DataFrame:
    """Rows of one site, compared exactly."""
    return rows.filter(F.col("site_id") == F.lit(site))


def order_profile(profile: DataFrame, clock_order: bool = False) -> DataFrame:
    """Sort slots by when they were last observed, or by clock time."""
    return profile.orderBy("slot" if clock_order else "last_epoch_s", "slot")


def site_profile(flow: DataFrame, site: str = presets.DEFAULT_SITE, clock_order: bool = False) -> DataFrame:
    """The average day at one site, slots in last-observed order.

    The site filter runs before the aggregate: it narrows the broadcast
    dimension, so only the chosen site's channels survive the join.

    Columns: slot, mean_net, mean_in, neg_mean_out, last_epoch_s.
    """
    profile = site_slot_means(select_site(flow, site))
    return order_profile(profile, clock_order).select(
        "slot", "mean_net", "mean_in", "neg_mean_out", "last_epoch_s"
    )


def all_site_profiles(flow: DataFrame) -> DataFrame:
    """The average day of every site. Columns: site_id, slot, mean_net, mean_in, neg_mean_out, last_epoch_s."""
    return site_slot_means(flow)


def network_profile(balance: DataFrame, clock_order: bool = False) -> DataFrame:
    """Per slot of the daily balance: mean, least and greatest net flow and mean balance.

    Columns: slot, mean_net, min_net, max_net, mean_balance, last_epoch_s.
    """
    profile = balance.groupBy("slot").agg(
        F.avg("net_flow").alias("mean_net"),
        F.min("net_flow").alias("min_net"),
        F.max("net_flow").alias("max_net"),
        F.avg("balance").alias("mean_balance"),
        F.max("epoch_s").alias("last_epoch_s"),
    )
    return order_profile(profile, clock_order)


def slot_site_flow(flow: DataFrame) -> DataFrame:
    """Mean net flow per slot and site, long form. Columns: slot, site_id, mean_net."""
    return flow.groupBy("slot", "site_id").agg(F.avg("net_flow").alias("mean_net"))


def list_slots(flow: DataFrame) -> DataFrame:
    """Distinct slots present in the flow. Columns: slot."""
    return flow.select("slot").distinct()


def flow_distribution(flow: DataFrame, site_ids: Sequence[str]) -> DataFrame:
    """Slot by site matrix of mean net flow: one ``flow_<site>`` column per given site.

    A site without flow gets a column of nulls. The matrix is the wide view
    of :func:`slot_site_flow`; its width is the number of sites.

    Columns: slot, flow_<site>...
    """
    site_ids = list(site_ids)
    wide = flow.groupBy("slot").pivot("site_id", site_ids).agg(F.avg("net_flow"))
    return wide.select("slot", *[F.col(f"`{s}`").alias(f"flow_{s}") for s in site_ids]).orderBy("slot")


def dimension_site_ids(sites: DataFrame) -> list[str]:
    """Site codes of the dimension in code-point order: the columns of the matrix.

    Only the distinct codes reach the driver; they are the result's column list.
    """
    rows = sites.select("site_id").distinct().orderBy("site_id").collect()
    return [r.site_id for r in rows]


def slot_net_flow_quantiles(flow: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of site net flow per slot, with the exact row count.

    ``percentile_approx`` keeps a bounded sketch per slot, so a slot with
    many rows never has to be held whole; its rank error is at most
    ``rows / accuracy``.

    Columns: slot, rows, p50, p90.
    """
    q = F.percentile_approx("net_flow", [0.5, 0.9], accuracy)
    per_slot = flow.groupBy("slot").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return per_slot.select(
        "slot",
        "rows",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def weekday_profile(network: DataFrame) -> DataFrame:
    """The network's average day, separately for weekdays and weekends.

    ``network`` has one row per interval (as :func:`balance.network_totals`
    gives). Saturdays and Sundays of the interval's date are the weekend.

    Columns: day_type ('weekday' or 'weekend'), slot, mean_net, mean_volume, days.
    """
    weekday = F.dayofweek(event_date("epoch_s"))
    day_type = F.when(weekday.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return network.groupBy(day_type.alias("day_type"), "slot").agg(
        F.avg("net_flow").alias("mean_net"),
        F.avg("volume").alias("mean_volume"),
        F.count(F.lit(1)).alias("days"),
    )


def site_busiest_slot(flow: DataFrame) -> DataFrame:
    """Each site's time-of-day slot with the highest mean volume; the earliest slot on ties.

    Columns: site_id, slot, mean_volume, intervals.
    """
    means = flow.groupBy("site_id", "slot").agg(
        F.avg("volume").alias("mean_volume"), F.count(F.lit(1)).alias("intervals")
    )
    w = Window.partitionBy("site_id").orderBy(F.col("mean_volume").desc(), F.col("slot").asc())
    return (
        means.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .select("site_id", "slot", "mean_volume", "intervals")
    )


def holiday_profile(network: DataFrame, calendar: DataFrame) -> DataFrame:
    """The network's average day for each kind of day that the calendar names.

    ``calendar`` has a date and a day_type; a date with several types counts
    in full under each, and one that is not listed is a weekday or a weekend.

    Columns: day_type, slot, mean_net, mean_volume, days.
    """
    day = event_date("epoch_s")
    listed = calendar.select("date", "day_type").distinct()
    ordinary = F.when(F.dayofweek("date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    typed = network.withColumn("date", day).join(listed, "date", "left").withColumn("day_type", F.coalesce("day_type", ordinary))
    return typed.groupBy("day_type", "slot").agg(
        F.avg("net_flow").alias("mean_net"), F.avg("volume").alias("mean_volume"), F.countDistinct("date").alias("days")
    )


def forecast_site_volume(flow: DataFrame, start: int, days: int = 31) -> DataFrame:
    """Expected volume of every site in each quarter hour of the ``days`` from ``start`` (epoch seconds).

    Only earlier flow is used. Weekdays resemble each other, and so do the
    days of a weekend: the forecast is the site's median volume in the same
    slot on that kind of day, which outages and spikes hardly move. Where there
    is none, the slot's median on any day or the site's median stands in.

    Columns: site_id, epoch_s, forecast.
    """
    weekend = F.dayofweek(event_date("epoch_s")).isin(1, 7)
    second = F.pmod("epoch_s", F.lit(SECONDS_PER_DAY))
    history = flow.filter(F.col("epoch_s") < start).select("site_id", weekend.alias("weekend"), second.alias("second"), "volume")

    def medians(name: str, *keys: str) -> DataFrame:
        return history.groupBy("site_id", *keys).agg(F.percentile_approx("volume", 0.5, 1000).alias(name))

    quarter_hours = F.sequence(*(F.lit(x).cast("long") for x in (start, start + days * SECONDS_PER_DAY - 900, 900)))
    wanted = medians("any_time").select("*", F.explode(quarter_hours).alias("epoch_s")).withColumns(
        {"weekend": weekend, "second": second}
    )
    joined = wanted.join(medians("usual", "weekend", "second"), ["site_id", "weekend", "second"], "left").join(
        medians("any_day", "second"), ["site_id", "second"], "left"
    )
    expected = F.coalesce("usual", "any_day", "any_time").cast("double")
    return joined.select("site_id", "epoch_s", F.greatest(expected, F.lit(0.0)).alias("forecast"))


def forecast_error_report(flow: DataFrame, start: int, days: int = 31) -> DataFrame:
    """How far the forecast for the ``days`` from ``start`` was from what was counted since, per site.

    The plain guess to compare it with is the site's earlier mean volume in
    the same slot, or in any slot if it has none there.

    Columns: site_id, intervals, counted, forecast, abs_error, relative_error
    (null if nothing was counted), plain_error, beats_plain.
    """
    history, second = flow.filter(F.col("epoch_s") < start), F.pmod("epoch_s", F.lit(SECONDS_PER_DAY)).alias("second")
    in_slot = history.groupBy("site_id", second).agg(F.avg("volume").alias("slot_mean"))
    any_time = history.groupBy("site_id").agg(F.avg("volume").alias("site_mean"))
    since = flow.filter(F.col("epoch_s").between(start, start + days * SECONDS_PER_DAY - 1)).select("site_id", "epoch_s", second, "volume")
    compared = (
        since.join(forecast_site_volume(flow, start, days), ["site_id", "epoch_s"])
        .join(any_time, "site_id").join(in_slot, ["site_id", "second"], "left")
    )
    plain = F.coalesce("slot_mean", "site_mean")
    errors = compared.groupBy("site_id").agg(
        F.count("*").alias("intervals"), F.sum("volume").alias("counted"), F.sum("forecast").alias("forecast"),
        F.sum(F.abs(F.col("volume") - F.col("forecast"))).alias("abs_error"), F.sum(F.abs(F.col("volume") - plain)).alias("plain_error"),
    )
    return errors.select(
        "site_id", "intervals", "counted", "forecast", "abs_error",
        F.when(F.col("counted") > 0, F.col("abs_error") / F.col("counted")).alias("relative_error"),
        "plain_error", (F.col("abs_error") < F.col("plain_error")).alias("beats_plain"),
    )


def unusual_days(flow: DataFrame) -> DataFrame:
    """How far each site's traffic on each day was from that of its other days of the same weekday.

    A volume is compared with the site's mean in the same slot on the other
    dates. ``relative_volume`` is the day's amount against the usual one,
    ``deviation`` the share of traffic that came at other times or not at all,
    and ``times_median`` compares it with the site's other days.

    Columns: site_id, date, intervals, relative_volume, deviation, times_median.
    """
    slot = ["site_id", "weekday", "second"]
    dated = flow.select(
        "site_id", event_date("epoch_s").alias("date"), F.weekday(event_date("epoch_s")).alias("weekday"),
        F.pmod("epoch_s", F.lit(SECONDS_PER_DAY)).alias("second"), "volume",
    )
    sums = dated.groupBy(*slot).agg(F.sum("volume").alias("sum"), F.count("*").alias("dates")).filter("dates > 1")
    others = (F.col("sum") - F.col("volume")) / (F.col("dates") - 1)
    days = dated.join(sums, slot).withColumn("usual", others).groupBy("site_id", "date").agg(
        F.count("*").alias("intervals"), F.sum("volume").alias("volume"), F.sum("usual").alias("usual"),
        F.sum(F.abs(F.col("volume") - F.col("usual"))).alias("apart"),
    ).filter("usual > 0").withColumn("deviation", F.col("apart") / F.col("usual"))
    middle = F.median("deviation").over(Window.partitionBy("site_id"))
    return days.withColumn("middle", middle).select(
        "site_id", "date", "intervals", (F.col("volume") / F.col("usual")).alias("relative_volume"), "deviation",
        F.when(F.col("middle") != 0, F.col("deviation") / F.col("middle")).alias("times_median"),
    )


def group_sites_by_profile(flow: DataFrame, k: int = 4) -> DataFrame:
    """Sites grouped by the shape of their average day, to tell commuter routes from leisure routes.

    A profile is the mean inflow and mean outflow of all slots, divided by
    their sum, so busy and quiet sites compare by shape alone. Sites without
    traffic are left out. With fewer than ``k`` distinct profiles each is a group.

    Columns: site_id, group_no from 1, distance from the group's mean profile.
    """
    minutes = F.pmod("epoch_s", F.lit(SECONDS_PER_DAY)) / (SECONDS_PER_DAY // presets.SLOTS_PER_DAY)
    means = flow.groupBy("site_id", minutes.cast("int").alias("slot")).agg(F.avg("inflow").alias("i"), F.avg("outflow").alias("o"))
    days = means.groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("i", "o")))).alias("day"), F.sum(F.col("i") + F.col("o")).alias("sum")
    ).filter("sum > 0")
    slots = F.sequence(F.lit(0), F.lit(presets.SLOTS_PER_DAY - 1))

    def side(name: str) -> Column:
        return F.transform(slots, lambda slot: F.coalesce(F.try_element_at("day", slot).getField(name), F.lit(0.0)) / F.col("sum"))

    shape = F.concat(side("i"), side("o"))
    shapes = reliable_checkpoint(days.select("site_id", shape.alias("shape")).withColumn("profile", array_to_vector("shape")))
    groups = min(k, shapes.select("shape").distinct().limit(k).count())
    if groups < 2:
        return _from_centre(shapes.withColumn("group", F.lit(0)))
    # Runs until no centre moves, so each is the mean of its group.
    model = KMeans(k=groups, featuresCol="profile", predictionCol="group", seed=1, maxIter=500, tol=0.0).fit(shapes)
    return _from_centre(model.transform(shapes))


def _from_centre(grouped: DataFrame) -> DataFrame:
    """Each site's distance from the mean of its group's profiles."""
    places = grouped.select("group", F.posexplode("shape").alias("at", "value"))
    centres = places.groupBy("group", "at").agg(F.avg("value").alias("mean")).groupBy("group").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "mean"))), lambda x: x["mean"]).alias("centre")
    )
    squares = F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b))
    return grouped.join(centres, "group").select(
        "site_id", (F.col("group") + 1).alias("group_no"), F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance")
    )
