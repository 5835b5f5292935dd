"""Declared schemas of the stored and intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw text lines of archive members.
LINES = _struct(
    ("line_id", L), ("archive", S), ("member", S), ("line_no", L), ("line", S)
)

# The archive manifest: one URI per line as typed.
MANIFEST = _struct(("entry_id", L), ("line", S))

# The counts fact table: one row per channel, interval and category as delivered.
COUNTS = _struct(
    ("channel_id", S), ("date_text", S), ("slot", S), ("category", S),
    ("intensity", L), ("epoch_s", L),
)

# Site file records, all text.
SITE_ROWS = _struct(
    ("channel_id", S), ("street", S), ("site_id", S), ("direction", S),
    ("x_rd", S), ("y_rd", S), ("record_code", S), ("installed_year", S),
    ("lanes", S), ("district", S), ("road_class", S), ("counter_kind", S),
    ("owner", S), ("remark", S), ("source_file", S),
)

# Raw site rows as the site-file parser returns them.
RAW_SITES = _struct(
    ("channel_id", S), ("street", S), ("site_id", S), ("direction", S),
    ("x_rd", S), ("y_rd", S),
)

# The clean site dimension: one row per channel.
SITES = _struct(
    ("channel_id", S), ("street", S), ("site_id", S), ("direction", S),
    ("x_rd", I), ("y_rd", I),
)

# Per-site flow in each interval where both directions were counted.
FLOW = _struct(
    ("site_id", S), ("date_text", S), ("slot", S), ("epoch_s", L),
    ("inflow", L), ("outflow", L), ("net_flow", L), ("volume", L),
)

# Interval totals per channel.
TOTALS = _struct(
    ("channel_id", S), ("epoch_s", L), ("date_text", S), ("slot", S), ("total", L)
)

# Peak intervals per channel.
# The four rush means of a site.
RUSH = _struct(
    ("site_id", S), ("morning_in", D), ("evening_in", D), ("morning_out", D), ("evening_out", D),
)

PEAKS = _struct(
    ("channel_id", S), ("epoch_s", L), ("date_text", S), ("slot", S), ("peak", L)
)

# Network balance per interval.
BALANCE = _struct(
    ("epoch_s", L), ("date_text", S), ("slot", S), ("net_flow", L),
    ("volume", L), ("balance", L),
)

# Rejected count-file lines of a load.
REJECTS = _struct(
    ("line_id", L), ("archive", S), ("member", S), ("line_no", L), ("line", S),
    ("reason", S),
)
