"""Map markers: results placed at their channel's WGS84 position, graded and labelled.

The dimension is small, so it is turned into a lookup from result key to
channel first: a channel is found under its own key and, for an inbound
channel ``<site>-1``, also under the bare site code. The choice between the
candidates of a key and the reprojection both happen on this small side;
each result row then needs one equi-join against the broadcast lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow import presets
from tallyflow.functions.markers import classify_severity, label_metrics
from tallyflow.functions.geo import with_wgs84
from tallyflow.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

INBOUND_SUFFIX = "-1"


def location_lookup(sites: DataFrame, prefer_inbound: bool = False) -> DataFrame:
    """Lookup key to located channel, one row per key.

    With ``prefer_inbound`` a key is first matched as ``<key>-1`` and then as
    itself (site-level results); otherwise first as itself and then as
    ``<key>-1`` (channel-level results).

    Columns: lookup_key, channel_id, lat, lon.
    """
    channels = sites.select("channel_id", "x_rd", "y_rd")
    own = channels.select(
        F.col("channel_id").alias("lookup_key"), "channel_id", "x_rd", "y_rd",
        F.lit(1 if prefer_inbound else 0).alias("_choice"),
    )
    inbound = channels.filter(F.col("channel_id").endswith(INBOUND_SUFFIX)).select(
        F.expr(f"substring(channel_id, 1, length(channel_id) - {len(INBOUND_SUFFIX)})").alias("lookup_key"),
        "channel_id", "x_rd", "y_rd",
        F.lit(0 if prefer_inbound else 1).alias("_choice"),
    )
    best = own.unionByName(inbound).groupBy("lookup_key").agg(
        F.min_by(F.struct("channel_id", "x_rd", "y_rd"), "_choice").alias("_best")
    )
    chosen = best.select("lookup_key", "_best.channel_id", "_best.x_rd", "_best.y_rd")
    # A key whose chosen channel has no position gives no marker.
    located = with_wgs84(chosen.dropna(subset=["x_rd", "y_rd"]))
    return located.select("lookup_key", "channel_id", "lat", "lon")


def attach_locations(
    rows: DataFrame,
    key_col: str,
    sites: DataFrame,
    prefer_inbound: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows joined to their located channel; rows without one drop out.

    Adds ``location_channel``, ``lat`` and ``lon``.
    """
    lookup = broadcast_if_small(
        location_lookup(sites, prefer_inbound).withColumnRenamed("channel_id", "location_channel"),
        broadcast_rows,
    )
    return rows.join(lookup, rows[key_col] == lookup["lookup_key"], "inner").drop("lookup_key")


def peak_markers(
    peaks: DataFrame,
    sites: DataFrame,
    thresholds: tuple[float, float] = presets.PEAK_THRESHOLDS,
    caption: str = presets.PEAK_CAPTION,
) -> DataFrame:
    """Peak intervals as map markers.

    Columns: channel_id, epoch_s, peak, lat, lon, severity, label.
    """
    high, mid = thresholds
    placed = attach_locations(peaks, "channel_id", sites)
    return placed.select(
        "channel_id", "epoch_s", "peak", "lat", "lon",
        classify_severity(["peak"], high, mid).alias("severity"),
        label_metrics([caption], ["peak"]).alias("label"),
    )


def rush_markers(
    rush: DataFrame,
    sites: DataFrame,
    thresholds: tuple[float, float] = presets.RUSH_THRESHOLDS,
    captions: Sequence[str] = presets.RUSH_CAPTIONS,
) -> DataFrame:
    """Rush means per site as map markers, graded by the busiest mean.

    Label order: morning in, morning out, evening in, evening out.

    Columns: site_id, channel_id, lat, lon, severity, label.
    """
    high, mid = thresholds
    metrics = ["morning_in", "morning_out", "evening_in", "evening_out"]
    placed = attach_locations(rush, "site_id", sites, prefer_inbound=True)
    return placed.select(
        "site_id",
        F.col("location_channel").alias("channel_id"),
        "lat", "lon",
        classify_severity(metrics, high, mid).alias("severity"),
        label_metrics(list(captions), metrics).alias("label"),
    )
