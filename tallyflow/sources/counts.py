"""Count-file lines parsed into typed count rows, with a rejects table for bad lines.

Columns are bound by each member's own header names; the count is always
the fifth field. A line is rejected with the first reason that applies:

* ``short_row``: fewer than five fields;
* ``bad_count``: the fifth field is not an optional minus and digits, or
  does not fit a bigint;
* ``bad_date``: the date is not ``d-m-yy`` forming a real calendar date;
* ``bad_time``: the time is not ``H:MM`` with hour 0-23 and minute 0-59.

Good lines get zero-padded ``dd-mm-yy`` and ``HH:MM`` labels and the event
time in seconds, read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow import presets, schemas
from tallyflow.functions.labels import date_text_of, epoch_of, is_integer_text, label_parts, slot_text_of
from tallyflow.sources.delimited import member_headers, select_members, with_member_header
from tallyflow.session import DEFAULT_BROADCAST_ROWS, reliable_checkpoint, stored_copy
from tallyflow.sources.store import write_rejects

MIN_COUNT_FIELDS = 5


class BadLinesError(ValueError):
    """Raised when a load meets lines it cannot parse and no rejects table was requested."""


COUNT_HEADERS = {
    "_channel_pos": presets.COUNT_HEADER_CHANNEL,
    "_date_pos": presets.COUNT_HEADER_DATE,
    "_time_pos": presets.COUNT_HEADER_TIME,
    "_category_pos": presets.COUNT_HEADER_CATEGORY,
}


def count_header_positions(headers: DataFrame) -> DataFrame:
    """Per member, the 1-based position of each count column in its own header (0 when absent).

    Runs on the small header table, so each line only indexes its fields.
    """
    names = F.split(F.col("header_text"), ";", -1)
    return headers.withColumns(
        {col: F.array_position(names, F.lit(name)).cast("int") for col, name in COUNT_HEADERS.items()}
    )


def _field(position: str):
    fields, pos = F.col("fields"), F.col(position)
    return F.when((pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, pos))


def parse_count_fields(data: DataFrame) -> DataFrame:
    """Typed columns and a ``reason`` (null for good lines) for count data lines.

    ``data`` needs ``fields`` (the line's fields) and the position columns of
    :func:`count_header_positions`.
    """
    fields = F.col("fields")
    bound = data.withColumns(
        {
            "_count_text": F.when(F.size(fields) >= presets.COUNT_INTENSITY_FIELD,
                                  F.try_element_at(fields, F.lit(presets.COUNT_INTENSITY_FIELD))),
            "_date_text": _field("_date_pos"),
            "_time_text": _field("_time_pos"),
            "channel_id": _field("_channel_pos"),
            "category": _field("_category_pos"),
        }
    )
    typed = bound.withColumns(
        {f"_{name}": part for name, part in label_parts("_date_text", "_time_text").items()}
        | {"_count_ok": is_integer_text("_count_text", "long")}
    )
    reason = (
        F.when(F.size(fields) < MIN_COUNT_FIELDS, F.lit("short_row"))
        .when(~F.col("_count_ok"), F.lit("bad_count"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(~F.col("_time_valid"), F.lit("bad_time"))
    )
    day = F.col("_date")
    return typed.withColumns(
        {
            "reason": reason,
            "intensity": F.col("_count_text").try_cast("long"),
            "epoch_s": epoch_of(day, F.col("_hour"), F.col("_minute")),
            "date_text": date_text_of(F.dayofmonth(day), F.month(day), F.pmod(F.year(day), F.lit(100))),
            "slot": slot_text_of(F.col("_hour"), F.col("_minute")),
        }
    )


def parse_count_lines(lines: DataFrame, headers: DataFrame | None = None,
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Data lines of count members, each with its parse result and reason.

    Header and empty lines are left out; they are never rejected.
    ``headers`` (archive, member, header_text) defaults to line 1 of each
    member in ``lines``; a stream passes the headers it has seen so far.
    """
    chosen = select_members(lines, presets.COUNT_SUFFIX)
    if headers is None:
        headers = member_headers(chosen)
    headers = reliable_checkpoint(count_header_positions(headers))  # one row per member, read again to measure and join it
    marked = with_member_header(chosen.hint("rebalance"), headers, broadcast_rows)
    marked = marked.filter("is_data")
    parsed = parse_count_fields(marked.withColumn("fields", F.split("text", ";", -1)))
    return evaluated_once(parsed, PARSED_COLUMNS)


# What a parsed line carries: the rejects columns and the typed count columns.
PARSED_COLUMNS = tuple(dict.fromkeys(schemas.REJECTS.fieldNames() + schemas.COUNTS.fieldNames()))


def evaluated_once(df: DataFrame, columns) -> DataFrame:
    """``df`` reduced to ``columns``, each computed once per row.

    The optimizer moves a filter on a computed column below the projection
    that computes it, copying the column's whole expression into the filter;
    filtering on ``reason`` would split and parse each line twice over.
    Columns emitted by a generator stay above it, so the one-row ``inline``
    keeps the parse in one place.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Count rows of the lines that parse, with canonical labels."""
    good = parsed.filter(F.col("reason").isNull())
    return good.select(*schemas.COUNTS.fieldNames())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The rejects table: the lines that do not parse, as stored, with the first reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*schemas.REJECTS.fieldNames())


def quarantine_bad_count_lines(lines: DataFrame) -> DataFrame:
    """Count-file data lines that cannot be parsed, with the first reason.

    Columns: line_id, archive, member, line_no, line, reason.
    """
    return rejected_lines(parse_count_lines(lines))


def load_counts(lines: DataFrame, rejects_root: str | None = None) -> DataFrame:
    """Count rows of all count-file lines that parse.

    A line that does not parse fails the load. With ``rejects_root`` such
    lines are written to the rejects table under that folder instead. Lines
    are parsed once; both tables come from a stored copy, which keeps the text
    of rejected lines only.

    Columns: channel_id, date_text, slot, category, intensity, epoch_s.
    """
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = stored_copy(parse_count_lines(lines).withColumn("line", rejected_text))
    if rejects_root is not None:
        write_rejects(rejected_lines(parsed), rejects_root)
        return good_rows(parsed)
    bad = rejected_lines(parsed).limit(5).collect()
    if bad:
        sample = "; ".join(f"{r.member}:{r.line_no} {r.reason}" for r in bad)
        raise BadLinesError(f"count lines that do not parse: {sample}")
    return good_rows(parsed)
