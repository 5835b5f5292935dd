"""Flow per site and interval: inbound against outbound.

Counts join the site dimension on the channel key; the dimension's direction
says whether a channel counts inbound (1) or outbound (2). Both directions of
a site are summed in one conditional aggregate keyed by site and epoch, which
replaces a self-join of inbound to outbound rows and reads the counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.keys import usable_direction
from tallyflow.functions.labels import month_label, date_label, event_date, with_labels
from tallyflow.functions.ranking import number_rows, top_k
from tallyflow.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, reliable_checkpoint

FLOW_COLUMNS = (
    "site_id", "date_text", "slot", "epoch_s", "inflow", "outflow", "net_flow", "volume"
)


def channel_directions(sites: DataFrame) -> DataFrame:
    """Dimension channels with a usable direction. Columns: channel_id, site_id, direction int."""
    return (
        sites.select("channel_id", "site_id", usable_direction("direction").alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def enrich_counts(
    counts: DataFrame, sites: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Counts joined to their channel's site and direction; unknown channels drop out.

    The dimension is broadcast once its row count is checked, so the fact
    table is never shuffled for the join.
    """
    dims = broadcast_if_small(channel_directions(sites), broadcast_rows)
    return counts.select("channel_id", "epoch_s", "intensity").join(dims, "channel_id", "inner")


def site_intervals(
    counts: DataFrame, sites: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Both directions of each site and interval in one aggregate.

    Columns: site_id, epoch_s, inflow, outflow, in_rows, out_rows.
    """
    joined = enrich_counts(counts, sites, broadcast_rows)
    is_in = F.col("direction") == 1
    is_out = F.col("direction") == 2
    return joined.groupBy("site_id", "epoch_s").agg(
        F.sum(F.when(is_in, F.col("intensity"))).alias("inflow"),
        F.sum(F.when(is_out, F.col("intensity"))).alias("outflow"),
        F.count_if(is_in).alias("in_rows"),
        F.count_if(is_out).alias("out_rows"),
    )


def both_directions(intervals: DataFrame) -> DataFrame:
    """The site intervals that have rows for both directions."""
    return intervals.filter((F.col("in_rows") > 0) & (F.col("out_rows") > 0))


def flow_measures(pairs: DataFrame) -> DataFrame:
    """Net flow and volume of paired inflow and outflow."""
    return pairs.withColumns(
        {
            "net_flow": F.col("inflow") - F.col("outflow"),
            "volume": F.col("inflow") + F.col("outflow"),
        }
    )


def site_flow(
    counts: DataFrame, sites: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inflow, outflow, net flow and volume per site where both directions were counted.

    One-sided intervals are absent and no gaps are filled.

    Columns: site_id, date_text, slot, epoch_s, inflow, outflow, net_flow, volume.
    """
    both = both_directions(site_intervals(counts, sites, broadcast_rows))
    return with_labels(flow_measures(both)).select(*FLOW_COLUMNS)


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month


def flow_with_valid_records(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Site flow by the site records that were valid in each count's month.

    ``periods`` are those of :func:`~tallyflow.operators.dimension.site_history`.
    Each is laid out over its months, so counts find theirs by an equality of
    channel and month. Counts of a month without a record drop out. Street and
    position are those of the smallest inbound channel that was counted.

    Columns: site_id, epoch_s, street, x_rd, y_rd, inflow, outflow, net_flow, volume.
    """
    usable = periods.withColumn("direction", usable_direction("direction")).filter("direction IS NOT NULL")
    # Numbers in the order of the channels, so that the least one is that of the smallest channel.
    records = reliable_checkpoint(number_rows(usable, [F.col("channel_id"), F.col("valid_from")], "record", "long"))
    first, last = (
        _month_number(F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int")) for c in ("valid_from", "valid_to")
    )
    months = records.select("channel_id", "site_id", "direction", "record", F.explode(F.sequence(first, last)).alias("month"))
    day = event_date("epoch_s")
    dated = counts.select("channel_id", "epoch_s", "intensity", _month_number(F.year(day), F.month(day)).alias("month"))
    is_in, is_out = F.col("direction") == 1, F.col("direction") == 2
    sides = dated.join(broadcast_if_small(months), ["channel_id", "month"]).groupBy("site_id", "epoch_s").agg(
        F.sum(F.when(is_in, F.col("intensity"))).alias("inflow"), F.sum(F.when(is_out, F.col("intensity"))).alias("outflow"),
        F.min(F.when(is_in, F.col("record"))).alias("record"), F.count_if(is_out).alias("out_rows"),
    )
    both = sides.filter("record IS NOT NULL AND out_rows > 0")
    placed = both.join(broadcast_if_small(records.select("record", "street", "x_rd", "y_rd")), "record")
    return flow_measures(placed).select(
        "site_id", "epoch_s", "street", "x_rd", "y_rd", "inflow", "outflow", "net_flow", "volume"
    )


def one_sided_intervals(
    counts: DataFrame, sites: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Site intervals with rows for exactly one direction.

    Columns: site_id, epoch_s, side ('in' or 'out'), total.
    """
    intervals = site_intervals(counts, sites, broadcast_rows)
    only_in = (F.col("in_rows") > 0) & (F.col("out_rows") == 0)
    only_out = (F.col("out_rows") > 0) & (F.col("in_rows") == 0)
    return intervals.filter(only_in | only_out).select(
        "site_id",
        "epoch_s",
        F.when(only_in, F.lit("in")).otherwise(F.lit("out")).alias("side"),
        F.when(only_in, F.col("inflow")).otherwise(F.col("outflow")).alias("total"),
    )


def daily_site_volume(flow: DataFrame) -> DataFrame:
    """Per site and date: summed inflow, outflow, net flow, volume and the intervals summed.

    Grouped by site and day number, so the shuffle key stays an integer; the
    date label is derived afterwards.
    """
    day = (F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(86400)))
    per_day = flow.groupBy("site_id", day.alias("_day")).agg(
        F.sum("inflow").alias("inflow"),
        F.sum("outflow").alias("outflow"),
        F.sum("net_flow").alias("net_flow"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("intervals"),
    )
    return per_day.select(
        "site_id",
        date_label("_day").alias("date_text"),
        "inflow", "outflow", "net_flow", "volume", "intervals",
    )


def _inbound_share(inflow, volume):
    """Inflow over volume, or null when the volume is not positive."""
    return F.when(volume > 0, inflow / volume)


def site_direction_imbalance(daily: DataFrame, max_deviation: float = 0.2) -> DataFrame:
    """Per site and day, the share of volume that is inbound against the site's usual share.

    ``daily`` is :func:`daily_site_volume`. The usual share is the site's
    inflow over its volume across all its days; a day is ``unusual`` when its
    own share is more than ``max_deviation`` away from it (0.2 is twenty
    percentage points). Days with no positive volume have no share and are
    never unusual. The site's totals come from a window over its days, one row
    per day, so the daily table is not joined back to itself.

    Columns: site_id, date_text, inflow, outflow, volume, inbound_share,
    usual_share, deviation, unusual.
    """
    site = Window.partitionBy("site_id")
    shares = daily.select(
        "site_id", "date_text", "inflow", "outflow", "volume",
        _inbound_share(F.col("inflow"), F.col("volume")).alias("inbound_share"),
        _inbound_share(F.sum("inflow").over(site), F.sum("volume").over(site)).alias("usual_share"),
    )
    deviation = F.col("inbound_share") - F.col("usual_share")
    return shares.withColumns(
        {
            "deviation": deviation,
            "unusual": F.coalesce(F.abs(deviation) > F.lit(max_deviation), F.lit(False)),
        }
    )


def site_category_mix(
    counts: DataFrame, sites: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per site, calendar month (UTC) and vehicle category: the volume counted and its share.

    Channels reach a site as in the flow (a usable direction; both directions
    count). Fault values, negative counts, are left out. The aggregate is keyed
    by site, an integer month and category, with a partial aggregate before
    its shuffle; the share of the site's month comes from a window over that
    month's categories, a handful of rows.

    Columns: site_id, month, category, volume, share.
    """
    dims = broadcast_if_small(channel_directions(sites), broadcast_rows)
    day = event_date("epoch_s")
    rows = (
        counts.filter(F.col("intensity") >= 0)
        .select("channel_id", "category", "intensity",
                (F.year(day) * 100 + F.month(day)).alias("_month"))
        .join(dims, "channel_id", "inner")
    )
    mix = rows.groupBy("site_id", "_month", "category").agg(F.sum("intensity").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("site_id", "_month"))
    month = F.format_string("%04d-%02d", (F.col("_month") / 100).cast("int"), F.col("_month") % 100)
    return mix.select(
        "site_id", month.alias("month"), "category", "volume",
        F.when(total > 0, F.col("volume") / total).alias("share"),
    )


def busiest_sites_by_volume(flow: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the largest total volume. Columns: site_id, volume, position."""
    totals = flow.groupBy("site_id").agg(F.sum("volume").alias("volume"))
    return top_k(totals, [F.col("volume").desc(), F.col("site_id").asc()], k).select(
        "site_id", "volume", "position"
    )


def unmatched_channels(
    counts: DataFrame, sites: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Channels whose counts never reach the flow, with the reason.

    The counts are first reduced to one row per channel, so the join with the
    dimension runs over few rows. Columns: channel_id, reason, rows, intensity_sum.
    """
    per_channel = counts.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("intensity").alias("intensity_sum")
    )
    dims = broadcast_if_small(
        sites.select("channel_id", usable_direction("direction").alias("_direction"),
                     F.lit(True).alias("_known")),
        broadcast_rows,
    )
    joined = per_channel.join(dims, "channel_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_site"))
        .when(F.col("_direction").isNull(), F.lit("bad_direction"))
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("channel_id", "reason", "rows", "intensity_sum")
    )


def volume_by_district(flow: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Monthly traffic by district and road class, with all subtotals down to the grand total.

    A column that a subtotal leaves out is null.

    Columns: district, road_class, month, sites, inflow, outflow, volume.
    """
    places = site_rows.groupBy("site_id").agg(F.max("district").alias("district"), F.max("road_class").alias("road_class"))
    monthly = flow.groupBy("site_id", month_label("epoch_s").alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("inflow", "outflow", "volume")]
    )
    return monthly.join(places, "site_id").cube("district", "road_class", "month").agg(
        F.countDistinct("site_id").alias("sites"), *[F.sum(c).alias(c) for c in ("inflow", "outflow", "volume")]
    )
