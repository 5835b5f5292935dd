"""Event time and its text labels.

Counts carry a date label ``dd-mm-yy`` and a slot label ``HH:MM`` of local
wall-clock time. The event time ``epoch_s`` reads that wall-clock time as if it
were UTC, so it never depends on the session time zone; a repeated
daylight-saving hour keeps one epoch per label. All helpers below work on
integers and never go through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# d-m-yy with one or two digits for day and month and exactly two for the year.
DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})\z"
# H:MM with one or two hour digits and exactly two minute digits.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})\z"
# An optional minus sign followed by digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Two-digit years up to this value are 20xx, later ones 19xx.
CENTURY_PIVOT = 68


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, if there is one."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def day_number(epoch_s: Column | str) -> Column:
    """Whole days since 1970-01-01 of an epoch in seconds, rounding down."""
    e = _col(epoch_s)
    return ((e - F.pmod(e, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def event_date(epoch_s: Column | str) -> Column:
    """The UTC calendar date of an epoch, as a ``date``."""
    return F.date_from_unix_date(day_number(epoch_s))


def two_digits(n: Column) -> Column:
    """A number 0-99 as two digits."""
    return F.lpad(n.cast("string"), 2, "0")


def date_text_of(day: Column, month: Column, yy: Column) -> Column:
    """``dd-mm-yy`` from day, month and two-digit year numbers."""
    return F.concat_ws("-", two_digits(day), two_digits(month), two_digits(yy))


def slot_text_of(hour: Column, minute: Column) -> Column:
    """``HH:MM`` from hour and minute numbers."""
    return F.concat_ws(":", two_digits(hour), two_digits(minute))


def date_label(epoch_s: Column | str) -> Column:
    """``dd-mm-yy`` label of an epoch."""
    d = event_date(epoch_s)
    return date_text_of(F.dayofmonth(d), F.month(d), F.pmod(F.year(d), F.lit(100)))


def slot_label(epoch_s: Column | str) -> Column:
    """``HH:MM`` time-of-day label of an epoch."""
    second_of_day = F.pmod(_col(epoch_s), F.lit(SECONDS_PER_DAY))
    return slot_text_of(
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
    )


def month_label(epoch_s: Column | str) -> Column:
    """``yyyy-mm`` calendar month of an epoch read as UTC."""
    return F.substring(event_date(epoch_s).cast("string"), 1, 7)


def with_labels(df, epoch_col: str = "epoch_s"):
    """Add ``date_text`` and ``slot`` derived from the epoch column."""
    return df.withColumns({"date_text": date_label(epoch_col), "slot": slot_label(epoch_col)})


def label_parts(date_text: Column | str, time_text: Column | str) -> dict[str, Column]:
    """What a ``d-m-yy`` date label and an ``H:MM`` time label say.

    ``date`` is null unless it is a real calendar date, ``time_valid`` tells
    whether ``hour`` and ``minute`` form a time of day. Spark's own calendar
    validates the date; two-digit years 69-99 are then moved back a century,
    which never changes whether a day exists.
    """
    date_text, time_text = _col(date_text), _col(time_text)
    parsed = F.when(date_text.rlike(DATE_PATTERN), F.try_to_date(date_text, "d-M-yy"))
    yy = F.substring(date_text, -2, 2).try_cast("int")
    parts = F.split(time_text, ":")
    hour, minute = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    valid = time_text.rlike(TIME_PATTERN) & (hour <= 23) & (minute <= 59)
    return {
        "date": F.when(yy > CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed),
        "time_valid": F.coalesce(valid, F.lit(False)),
        "hour": hour,
        "minute": minute,
    }


def epoch_of(day: Column, hour: Column, minute: Column) -> Column:
    """Seconds since 1970 of a date and a time of day, read as UTC."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY + (hour * 3600 + minute * 60).cast("long")


def event_epoch(date_text: Column | str, time_text: Column | str) -> Column:
    """Seconds since 1970 of a date and time label read as UTC wall-clock time; null if either is not valid."""
    parts = label_parts(date_text, time_text)
    return F.when(parts["time_valid"], epoch_of(parts["date"], parts["hour"], parts["minute"]))


def with_event_time(df, date_col: str = "date_text", time_col: str = "slot"):
    """Add ``epoch_s`` and canonical zero-padded labels from raw date and time text.

    Unpadded labels such as ``1-7-15`` and ``8:00`` are accepted; the labels are
    rewritten as ``01-07-15`` and ``08:00``. Rows whose date or time is not
    valid get a null ``epoch_s``.
    """
    epoch = event_epoch(date_col, time_col)
    return df.withColumn("epoch_s", epoch).withColumns(
        {
            date_col: F.when(F.col("epoch_s").isNotNull(), date_label("epoch_s")),
            time_col: F.when(F.col("epoch_s").isNotNull(), slot_label("epoch_s")),
        }
    )


def is_integer_text(text: Column | str, as_type: str = "long") -> Column:
    """True when the text is an optional minus and digits that fit ``as_type``."""
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast(as_type).isNotNull(), F.lit(False))
