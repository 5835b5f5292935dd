"""Positions in a global order, computed without moving all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import reliable_checkpoint

# monotonically_increasing_id keeps the row's index within its partition in the low 33 bits.
_LOCAL_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1 to ``k``.

    ``orderBy(...).limit(k)`` is planned as a distributed top-k: each task keeps
    its own ``k`` best rows and only those are merged, so the numbering window
    runs over at most ``k`` rows. ``order`` must make rows distinct or ties are
    numbered in an arbitrary order.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(
        position_col, F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column], position_col: str = "position", position_type: str = "int"
) -> DataFrame:
    """Number all rows 1, 2, 3... in ``order``, spread over all tasks.

    The rows are range-partitioned and sorted, each row takes its index within
    its partition, and each partition's offset comes from the row counts of the
    partitions before it (one small row per partition). The sorted rows are
    checkpointed first so that the counts and the rows come from the same
    partitioning. ``order`` must make rows distinct. Tables that may exceed two
    billion rows take ``long`` as ``position_type``.
    """
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    ordered = ordered.withColumns(
        {
            "_part": F.shiftright(F.col("_row_id"), _LOCAL_BITS),
            "_local": F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition of the sorted rows.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        position_col, (F.col("_offset") + F.col("_local") + 1).cast(position_type)
    ).drop("_row_id", "_part", "_local", "_offset")
