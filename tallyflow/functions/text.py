"""Text cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every code point from 127 (DEL) upwards.
NON_ASCII_OR_DEL = r"[^\x00-\x7E]"


def ascii_only(text: Column | str) -> Column:
    """Remove every code point of 127 or above; tabs, spaces and other controls stay."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, NON_ASCII_OR_DEL, "")


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`ascii_only` to the chosen text columns, leaving the rest as they are."""
    return df.withColumns({name: ascii_only(name) for name in columns})
