"""Keyed merges into partitioned Parquet tables.

A merge replaces the rows of the given keys (or whole key groups) in the
partitions the updates touch, and leaves every other partition alone. The
touched partitions are read, the replaced rows are dropped, the updates are
added, and the result is copied to scratch storage before it is written back
with dynamic partition overwrite, so a partition is never read and overwritten
by the same job. Updates that carry absolute values make a merge idempotent:
running it again after a failure gives the same table. The scratch copies are
gone when the merge's caller is done.

Sums are stored in parts: :func:`add_into` writes what a batch brings as a part
of its own, and :func:`read_sums` adds the parts up. So no job has to hold all
sums in memory between batches, and a few late rows don't cause a whole month
to be written again. Now and then the parts are folded into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyflow.session import Scratch, broadcast_if_small, hadoop_path

# Channels are spread over this many partitions in each month of a channel-keyed table.
DEFAULT_BUCKETS = 8
# Batches that a partition of sums takes before its parts are folded into one.
MOST_PARTS = 16


def channel_bucket(channel_id: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable partition number for a channel key."""
    c = F.col(channel_id) if isinstance(channel_id, str) else channel_id
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    files, place = hadoop_path(spark, path)
    if not files.exists(place):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        # A table whose every write was empty has no files to take a schema from.
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df``.

    Rows are rebalanced by the partition columns, so each task writes to few
    partitions, and adaptive execution splits a partition that one hot key
    made large over several tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def in_partitions(table: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows of ``table`` in the given partitions; the scan leaves the other folders alone."""
    names = partitions.columns
    listed = [tuple(row) for row in partitions.distinct().collect()]
    if not listed:
        return table.limit(0)
    kinds = [table.schema[name].dataType for name in names]
    return table.filter(F.struct(*names).isin([F.struct(*(F.lit(v).cast(t).alias(n) for v, t, n in zip(row, kinds, names))) for row in listed]))


def merge_into(
    spark: SparkSession, path: str, updates: DataFrame, replace_cols: Sequence[str], partition_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Replace, in the partitions ``updates`` touches, every row sharing ``replace_cols`` with an update.

    ``updates`` must hold ``partition_cols``, and rows with equal
    ``replace_cols`` must fall in the same partition. Returns the updates as
    copied to ``scratch``, for callers that read them again.
    """
    updates = scratch.keep(updates)
    if updates.isEmpty():
        return updates
    existing = read_table(spark, path)
    merged = updates
    if existing is not None:
        current = in_partitions(existing, updates.select(*partition_cols))
        kept = current.join(updates.select(*replace_cols).distinct(), list(replace_cols), "left_anti")
        merged = scratch.keep(kept.unionByName(updates.select(*existing.columns)))
    write_partitions(merged, path, *partition_cols)
    return updates


def _unfolded(table: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """The rows of a table of sums that count: part 0, and the parts of batches later than those folded into it."""
    folded = table.filter("part = 0").groupBy(*(F.col(c).alias(f"_{c}") for c in partition_cols)).agg(F.max("batch").alias("_folded"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_cols]
    marked = table.join(F.broadcast(folded), same, "left")  # one row per partition
    return marked.filter("part = 0 OR _folded IS NULL OR batch > _folded").select(*table.columns)


def _summed(rows: DataFrame, partition_cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    groups = [*keys, *partition_cols]
    return rows.groupBy(*groups).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in (*groups, "part", "batch")))


def stored_parts(spark: SparkSession, path: str, partition_cols: Sequence[str], groups: DataFrame | None = None) -> DataFrame | None:
    """The stored parts that count, not yet added up; only those of ``groups`` when given.

    ``groups`` has one row for each group of keys that is wanted, with all of
    ``partition_cols`` and any of the keys. It is applied before anything is
    added up, so the other groups cost no more than being read.
    """
    table = read_table(spark, path)
    if table is None:
        return None
    if groups is None:
        return _unfolded(table, partition_cols)
    parts = _unfolded(in_partitions(table, groups.select(*partition_cols)), partition_cols)
    return parts.join(broadcast_if_small(groups), groups.columns, "left_semi")


def read_sums(
    spark: SparkSession, path: str, keys: Sequence[str], partition_cols: Sequence[str], groups: DataFrame | None = None,
) -> DataFrame | None:
    """The sums stored by :func:`add_into`, one row per key; only those of ``groups`` when given (see :func:`stored_parts`)."""
    parts = stored_parts(spark, path, partition_cols, groups)
    return None if parts is None else _summed(parts, partition_cols, keys)


def add_into(
    spark: SparkSession, path: str, added: DataFrame, keys: Sequence[str], partition_cols: Sequence[str],
    batch_id: int, scratch: Scratch, parts: int = MOST_PARTS,
) -> DataFrame:
    """Add the sums of a numbered batch to those stored under the same ``keys``.

    Every column of ``added`` besides ``keys`` and ``partition_cols`` is a sum.
    A batch takes one of ``parts`` places in each partition it touches. Where
    an earlier batch still holds that place, all earlier ones are first
    folded into part 0, which remembers the last of them. So a stored row is
    written again once in ``parts`` batches, and the latest batch can run
    again after a failure and still counts once. Batches must be numbered
    upwards over the life of the table. Returns the rows of ``added`` as stored.
    """
    place, batch = int(batch_id) % parts + 1, F.lit(int(batch_id)).cast("long")
    existing = read_table(spark, path)
    if existing is not None:
        earlier = existing.filter(F.col("batch") < batch)
        full = _unfolded(earlier.filter(F.col("part").isin(0, place)), partition_cols).filter(F.col("part") == place)
        full = full.select(*partition_cols).distinct()
        if not full.isEmpty():
            added = scratch.keep(added)
            full = scratch.keep(in_partitions(full, added.select(*partition_cols)))
            whole = _summed(_unfolded(in_partitions(earlier, full), partition_cols), partition_cols, keys)
            # The new files take the place of the old ones only once all of them are written.
            write_partitions(whole.withColumns({"batch": batch - 1, "part": F.lit(0)}), path, *partition_cols, "part")
    write_partitions(added.withColumns({"batch": batch, "part": F.lit(place)}), path, *partition_cols, "part")
    stored = read_table(spark, path)
    if stored is None:
        return added.limit(0)
    return stored.filter((F.col("part") == place) & (F.col("batch") == batch)).select(*added.columns)
