"""Site-file lines parsed into raw site records and wider site attributes, with no cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow import presets
from tallyflow.functions.labels import is_integer_text
from tallyflow.sources.delimited import drop_header_lines, field_at, field_named


def _site_data(lines: DataFrame, min_fields: int) -> DataFrame:
    data = drop_header_lines(lines, presets.SITE_SUFFIX)
    return data.filter(F.size("fields") >= min_fields)


def load_raw_sites(lines: DataFrame) -> DataFrame:
    """Raw site rows of every site-file line with at least 13 fields; all text, copied exactly.

    Columns: channel_id, street, site_id, direction, x_rd, y_rd.
    """
    return raw_site_rows(_site_data(lines, presets.SITE_MIN_FIELDS))


def raw_site_rows(data: DataFrame) -> DataFrame:
    """The columns of :func:`load_raw_sites` from data lines with their fields and header."""
    f, h = F.col("fields"), F.col("header")
    return data.select(
        field_named(f, h, presets.SITE_HEADER_CHANNEL).alias("channel_id"),
        field_named(f, h, presets.SITE_HEADER_STREET).alias("street"),
        field_named(f, h, presets.SITE_HEADER_SITE).alias("site_id"),
        field_named(f, h, presets.SITE_HEADER_DIRECTION).alias("direction"),
        field_at(f, presets.SITE_X_POSITION).alias("x_rd"),
        field_at(f, presets.SITE_Y_POSITION).alias("y_rd"),
    )


def _integer_field(fields, position: int):
    text = field_at(fields, position)
    return F.when(is_integer_text(text, "int"), text.try_cast("int"))


def load_site_attributes(lines: DataFrame) -> DataFrame:
    """The wider extract of site-file lines with at least 29 fields.

    Columns: record_code, channel_id, direction, x_rd, y_rd, installed_year int,
    lanes int, district, road_class, counter_kind, owner, remark.
    """
    data = _site_data(lines, presets.SITE_ATTRIBUTE_MIN_FIELDS)
    f, h = F.col("fields"), F.col("header")
    return data.select(
        field_at(f, 0).alias("record_code"),
        field_named(f, h, presets.SITE_HEADER_CHANNEL).alias("channel_id"),
        field_named(f, h, presets.SITE_HEADER_DIRECTION).alias("direction"),
        field_at(f, presets.SITE_X_POSITION).alias("x_rd"),
        field_at(f, presets.SITE_Y_POSITION).alias("y_rd"),
        _integer_field(f, 16).alias("installed_year"),
        _integer_field(f, 17).alias("lanes"),
        field_at(f, 18).alias("district"),
        field_at(f, 19).alias("road_class"),
        field_at(f, 20).alias("counter_kind"),
        field_at(f, 21).alias("owner"),
        field_at(f, 28).alias("remark"),
    )
