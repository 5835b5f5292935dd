"""Member lines split into ``;``-separated fields, and header lines removed.

Quotes are ordinary characters and nothing is trimmed. Each member file is
judged by its own header, its line 1, so files whose columns come in another
order are read correctly. The header table has one row per member file; it is
broadcast after a size check, so lines never shuffle to meet their header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow import presets
from tallyflow.functions.labels import strip_one_cr
from tallyflow.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

SEPARATOR = ";"


def select_members(lines: DataFrame, suffix: str = presets.COUNT_SUFFIX) -> DataFrame:
    """Lines of members whose name ends with ``suffix`` followed by ``.csv`` (case matters)."""
    return lines.filter(F.col("member").endswith(f"{suffix}.csv"))


def split_fields(text) -> "F.Column":
    """Fields of a line at every separator, empty ones kept, after one trailing CR is removed."""
    return F.split(strip_one_cr(text), SEPARATOR, -1)


def split_member_lines(lines: DataFrame, suffix: str = presets.COUNT_SUFFIX) -> DataFrame:
    """Every line of the chosen members with its fields, headers and empty lines included.

    Columns: line_id, archive, member, line_no, fields.
    """
    return select_members(lines, suffix).select(
        "line_id", "archive", "member", "line_no", split_fields("line").alias("fields")
    )


def member_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each member, one trailing CR removed. Columns: archive, member, header_text."""
    return lines.filter(F.col("line_no") == 1).select(
        "archive", "member", strip_one_cr("line").alias("header_text")
    )


def with_member_header(
    lines: DataFrame, headers: DataFrame | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Lines with their member's header text and a ``is_data`` flag.

    A line is not data when, one trailing CR removed (column ``text``), it
    equals its member's header (wherever it occurs) or is empty. ``headers`` defaults to line 1 of
    each member in ``lines``; a stream passes the headers it has seen so far.
    """
    if headers is None:
        headers = member_headers(lines)
    joined = lines.join(broadcast_if_small(headers, broadcast_rows), ["archive", "member"], "left")
    with_text = joined.withColumn("text", strip_one_cr("line"))
    is_header = F.coalesce(F.col("text") == F.col("header_text"), F.lit(False))
    return with_text.withColumn("is_data", ~is_header & (F.col("text") != F.lit("")))


def drop_header_lines(
    lines: DataFrame, suffix: str = presets.COUNT_SUFFIX, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Data lines of the chosen members with their fields and their member's header fields.

    Columns: line_id, archive, member, line_no, fields, header.
    """
    return data_lines(lines, suffix, broadcast_rows).drop("line")


def data_lines(lines: DataFrame, suffix: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """As :func:`drop_header_lines`, with the ``line`` itself too."""
    marked = with_member_header(select_members(lines, suffix), broadcast_rows=broadcast_rows)
    return marked.filter("is_data").select(
        "line_id", "archive", "member", "line_no", "line",
        F.split("text", SEPARATOR, -1).alias("fields"),
        F.split(F.col("header_text"), SEPARATOR, -1).alias("header"),
    )


def field_named(fields, header, name: str):
    """The field under ``name`` in the line's own header, or null when absent."""
    pos = F.array_position(header, F.lit(name))
    return F.when(
        (pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, pos.cast("int"))
    )


def field_at(fields, position: int):
    """The field at a 0-based position, or null when the line is shorter."""
    return F.when(F.size(fields) > position, F.try_element_at(fields, F.lit(position + 1)))
