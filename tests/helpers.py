"""Row comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

INPUT_TABLES = ("readings", "site_rows", "csv_lines", "source_list", "grid_points")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()]


def same_rows(a, b) -> bool:
    return Counter(a) == Counter(b)


def epoch(date_text: str, slot: str) -> int:
    """Seconds since 1970 of a dd-mm-yy label and HH:MM slot read as UTC."""
    d = datetime.strptime(f"{date_text} {slot}", "%d-%m-%y %H:%M").replace(tzinfo=timezone.utc)
    return int(d.timestamp())
