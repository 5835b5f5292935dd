"""The site dimension: monthly site records collapsed to one clean row per channel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import presets
from tallyflow.functions.geo import with_wgs84
from tallyflow.functions.text import clean_text_columns

# Months as the names of site files abbreviate them.
MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

DIMENSION_TEXT = ("street", "site_id", "direction", "x_rd", "y_rd")

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def exclude_sites(raw_sites: DataFrame, excluded: Sequence[str] = presets.EXCLUDED_SITES) -> DataFrame:
    """Drop the records of excluded sites, before anything is collapsed."""
    return raw_sites.filter(~F.col("site_id").isin(*excluded))


def dedupe_sites(raw_sites: DataFrame) -> DataFrame:
    """One row per channel, each column the code-point maximum of that column.

    Columns are taken separately, so one row may mix values of different
    months; repeated records change nothing. Text stays text here.
    """
    return raw_sites.groupBy("channel_id").agg(
        *[F.max(c).alias(c) for c in DIMENSION_TEXT]
    )


def coordinate_value(text: Column | str) -> Column:
    """Coordinate text read as a number and truncated toward zero; null when unusable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double").try_cast("int"))


def cast_coordinates(sites: DataFrame) -> DataFrame:
    """Integer coordinates: blank, junk and out-of-range text give null."""
    return sites.withColumns(
        {"x_rd": coordinate_value("x_rd"), "y_rd": coordinate_value("y_rd")}
    )


def override_coordinates(
    sites: DataFrame,
    overrides: Mapping[str, tuple[int, int]] = presets.COORDINATE_OVERRIDES,
) -> DataFrame:
    """Give every channel of an overridden site its fixed position, null or not.

    The overrides are a handful of literals, so they become one ``CASE``
    expression instead of a join; no row is added or removed.
    """
    if not overrides:
        return sites
    x_case, y_case = None, None
    for site, (x, y) in overrides.items():
        cond = F.col("site_id") == F.lit(site)
        x_case = (F.when(cond, F.lit(x)) if x_case is None else x_case.when(cond, F.lit(x)))
        y_case = (F.when(cond, F.lit(y)) if y_case is None else y_case.when(cond, F.lit(y)))
    return sites.withColumns(
        {
            "x_rd": x_case.otherwise(F.col("x_rd")).cast("int"),
            "y_rd": y_case.otherwise(F.col("y_rd")).cast("int"),
        }
    )


def build_sites(
    raw_sites: DataFrame,
    excluded: Sequence[str] = presets.EXCLUDED_SITES,
    overrides: Mapping[str, tuple[int, int]] = presets.COORDINATE_OVERRIDES,
) -> DataFrame:
    """Raw site records to the clean dimension: one aggregate and two projections.

    Columns: channel_id, street, site_id, direction, x_rd int, y_rd int.
    """
    collapsed = dedupe_sites(exclude_sites(raw_sites, excluded))
    typed = override_coordinates(cast_coordinates(collapsed), overrides)
    return typed.select("channel_id", "street", "site_id", "direction", "x_rd", "y_rd")


def list_sites(sites: DataFrame) -> DataFrame:
    """Distinct site codes in code-point order."""
    return sites.select("site_id").distinct().orderBy("site_id")


def located_only(sites: DataFrame) -> DataFrame:
    """Channels that have both coordinates."""
    return sites.dropna(subset=["x_rd", "y_rd"])


def sites_missing_coordinates(sites: DataFrame) -> DataFrame:
    """Channels that cannot be placed on a map. Columns: channel_id, site_id, street."""
    return sites.filter(F.col("x_rd").isNull() | F.col("y_rd").isNull()).select(
        "channel_id", "site_id", "street"
    )


def reproject_sites(sites: DataFrame) -> DataFrame:
    """WGS84 position of every located channel. Columns: channel_id, x_rd, y_rd, lat, lon."""
    return with_wgs84(located_only(sites)).select("channel_id", "x_rd", "y_rd", "lat", "lon")


def reproject_points(points: DataFrame) -> DataFrame:
    """WGS84 position of every grid point that has both coordinates. Columns: point_id, lat, lon."""
    present = ~F.isnan("x_rd") & ~F.isnan("y_rd")
    return with_wgs84(points.dropna(subset=["x_rd", "y_rd"]).filter(present)).select("point_id", "lat", "lon")


def site_history(site_rows: DataFrame) -> DataFrame:
    """The periods in which each channel's street, site, direction and position stayed the same.

    A channel's version in a month is what :func:`build_sites` makes of that
    month's records alone. Months without a record neither end nor start a
    period; a version that returns later starts a new one.

    Columns: channel_id, valid_from, valid_to (``yyyy-mm``), street, site_id,
    direction, x_rd, y_rd, is_current.
    """
    year, month = (F.regexp_extract("source_file", r"_(\d{4})_([A-Za-z]{3})", k) for k in (1, 2))
    number = F.array_position(F.array(*map(F.lit, MONTH_NAMES)), F.lower(month))
    dated = exclude_sites(site_rows).withColumn("month", F.concat_ws("-", year, F.lpad(number.cast("string"), 2, "0")))
    monthly = dated.groupBy("channel_id", "month").agg(*[F.max(c).alias(c) for c in DIMENSION_TEXT])
    versions = override_coordinates(cast_coordinates(monthly)).withColumn("version", F.struct(*DIMENSION_TEXT))
    in_time = Window.partitionBy("channel_id").orderBy("month")
    changed = F.coalesce(~F.col("version").eqNullSafe(F.lag("version").over(in_time)), F.lit(True))
    numbered = versions.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_time))
    periods = numbered.groupBy("channel_id", "period").agg(
        F.min("month").alias("valid_from"), F.max("month").alias("valid_to"), F.first("version").alias("version")
    )
    last = F.max("period").over(Window.partitionBy("channel_id"))
    return periods.withColumn("is_current", F.col("period") == last).select(
        "channel_id", "valid_from", "valid_to", *[f"version.{c}" for c in DIMENSION_TEXT], "is_current"
    )


def site_record_conflicts(site_rows: DataFrame) -> DataFrame:
    """Channels whose monthly records disagree in any dimension column.

    The records are first reduced to their distinct value combinations, so the
    distinct counts below run over few rows.

    Columns: channel_id, streets, positions, months.
    """
    distinct_rows = site_rows.select(*("channel_id",) + DIMENSION_TEXT + ("source_file",)).distinct()
    per_channel = distinct_rows.groupBy("channel_id").agg(
        F.countDistinct("street").alias("streets"),
        F.countDistinct("x_rd", "y_rd").alias("positions"),
        F.countDistinct("source_file").alias("months"),
        F.countDistinct("site_id").alias("_sites"),
        F.countDistinct("direction").alias("_directions"),
        F.countDistinct("x_rd").alias("_xs"),
        F.countDistinct("y_rd").alias("_ys"),
    )
    disagree = (
        (F.col("streets") > 1) | (F.col("_sites") > 1) | (F.col("_directions") > 1)
        | (F.col("_xs") > 1) | (F.col("_ys") > 1)
    )
    return per_channel.filter(disagree).select("channel_id", "streets", "positions", "months")


def clean_site_text(site_rows: DataFrame) -> DataFrame:
    """Site records with every non-ASCII character and DEL removed from street and remark.

    Columns: channel_id, source_file, street, remark.
    """
    return clean_text_columns(
        site_rows.select("channel_id", "source_file", "street", "remark"), ["street", "remark"]
    )
