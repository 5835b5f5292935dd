"""Severity grades and labels of map markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_severity(metrics: Sequence[Column | str], high: float, mid: float) -> Column:
    """``red`` if any metric is above ``high``, else ``orange`` if any is above ``mid``, else ``green``.

    Equality does not raise the grade. Works for one metric or many.
    """
    cols = [_col(m) for m in metrics]
    if not cols:
        raise ValueError("classify_severity needs at least one metric")
    busiest = cols[0] if len(cols) == 1 else F.greatest(*cols)
    return (
        F.when(busiest > F.lit(high), F.lit("red"))
        .when(busiest > F.lit(mid), F.lit("orange"))
        .otherwise(F.lit("green"))
    )


def label_metrics(captions: Sequence[str], metrics: Sequence[Column | str]) -> Column:
    """``caption: value`` pairs joined by ``, ``; each value truncated toward zero."""
    if len(captions) != len(metrics):
        raise ValueError("label_metrics needs one caption per metric")
    parts = [
        F.concat(F.lit(f"{caption}: "), _col(metric).cast("long").cast("string"))
        for caption, metric in zip(captions, metrics)
    ]
    return F.concat_ws(", ", *parts)
