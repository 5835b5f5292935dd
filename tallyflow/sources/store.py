"""Stored tables: the counts fact table, the site dimension, rejects and named results.

A stored table has slots. A new version is written to a slot that is neither
in use nor being written by another job, and readers take the slot that was
completed last, so a write that fails midway leaves the old version in force
and jobs that replace a table at the same time don't disturb each other. Two
slots serve as long as they don't. A DataFrame read from a table
stays valid until the table has been replaced twice.

The counts table is partitioned by calendar month (``yyyy-mm`` of the event
time read as UTC), so a monthly report reads only its own folder. Writers
replace the table they are given; named results take any save mode.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow.functions.labels import month_label
from tallyflow.session import hadoop_path, store_root

MONTH_COLUMN = "month"
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def read_input(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


SLOTS = tuple("abcdefgh")
_claiming = threading.Lock()


def _completed(spark: SparkSession, slot: str) -> int | None:
    """When the last write to a slot was completed, or None if it holds no complete table."""
    files, marker = hadoop_path(spark, f"{slot}/_SUCCESS")
    return files.getFileStatus(marker).getModificationTime() if files.exists(marker) else None


def slot_in_use(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the current version of the table at ``path``, or None."""
    done = [(when, slot) for s in SLOTS if (when := _completed(spark, slot := f"{path}/{s}")) is not None]
    return max(done)[1] if done else None


@contextmanager
def _free_slot(spark: SparkSession, path: str) -> Iterator[str]:
    """A slot to write the next version to, marked as taken until the ``with`` block ends."""
    with _claiming:
        for name in SLOTS:
            files, mark = hadoop_path(spark, f"{path}/_{name}.writing")
            try:
                files.create(mark, False).close()
            except Py4JJavaError:
                if files.exists(mark):
                    continue
                raise
            # Asked only now: whoever held the slot before may just have completed it.
            if slot_in_use(spark, path) != f"{path}/{name}":
                break
            files.delete(mark, False)
        else:
            raise RuntimeError(f"every slot of {path} is being written; marks of jobs that died can be deleted")
    try:
        yield f"{path}/{name}"
    finally:
        files.delete(mark, False)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new version of the table at ``path``; it comes into force once it is complete."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with _free_slot(df.sparkSession, path) as slot:
        writer.parquet(slot)


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of the table at ``path``."""
    used = slot_in_use(spark, path)
    if used is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(used)


def counts_path(root: str) -> str:
    return f"{root.rstrip('/')}/counts"


def sites_path(root: str) -> str:
    return f"{root.rstrip('/')}/sites"


def rejects_path(root: str) -> str:
    return f"{root.rstrip('/')}/rejects"


def write_counts(counts: DataFrame, root: str) -> None:
    """Replace the counts table under ``root``, partitioned by month.

    Rows are clustered by month and channel before writing, so each task
    writes few files. The clustering is a rebalance: adaptive execution splits
    the share of a channel that holds much of a month over several tasks and
    merges small shares, so file sizes stay even under skew.
    """
    rows = (
        counts.select(*schemas.COUNTS.fieldNames())
        .withColumn(MONTH_COLUMN, month_label("epoch_s"))
        .hint("rebalance", MONTH_COLUMN, "channel_id")
    )
    replace_table(rows, counts_path(root), MONTH_COLUMN)


def write_sites(sites: DataFrame, root: str) -> None:
    """Replace the site dimension under ``root``."""
    replace_table(sites.select(*schemas.SITES.fieldNames()), sites_path(root))


def write_rejects(rejects: DataFrame, root: str) -> None:
    """Replace the rejects table beside the counts table."""
    replace_table(rejects.select(*schemas.REJECTS.fieldNames()), rejects_path(root))


def write_base_tables(counts: DataFrame, sites: DataFrame, root: str) -> None:
    """Replace both base tables under ``root``."""
    write_counts(counts, root)
    write_sites(sites, root)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scan the counts table with its declared schema; the month folder is not returned."""
    schema = T.StructType(schemas.COUNTS.fields + [T.StructField(MONTH_COLUMN, T.StringType())])
    return read_current(spark, counts_path(root), schema).select(*schemas.COUNTS.fieldNames())


def read_sites(spark: SparkSession, root: str) -> DataFrame:
    """Scan the site dimension with its declared schema."""
    return read_current(spark, sites_path(root), schemas.SITES)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scan the rejects table with its declared schema."""
    return read_current(spark, rejects_path(root), schemas.REJECTS)


def read_counts_month(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Rows of one calendar month ``yyyy-mm``; only that month's folder is scanned."""
    schema = T.StructType(schemas.COUNTS.fields + [T.StructField(MONTH_COLUMN, T.StringType())])
    return (
        read_current(spark, counts_path(root), schema)
        .filter(F.col(MONTH_COLUMN) == F.lit(month))
        .select(*schemas.COUNTS.fieldNames())
    )


def result_path(spark: SparkSession, name: str) -> str:
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"not a result name: {name!r}")
    return f"{store_root(spark)}/results/{name}"


def save_result(spark: SparkSession, data, name: str, mode: str = "overwrite") -> None:
    """Save a table of rows under ``name``.

    ``data`` may be a DataFrame or an RDD of rows; anything else is refused.
    ``mode`` is one of Spark's save modes: overwrite, append, ignore, error.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {mode!r}")
    from pyspark import RDD

    if isinstance(data, RDD):
        data = spark.createDataFrame(data)
    if not isinstance(data, DataFrame):
        raise ValueError(f"cannot save {type(data).__name__} under {name!r}: not a table of rows")
    path = result_path(spark, name)
    used = slot_in_use(spark, path)
    if mode == "overwrite" or used is None:
        replace_table(data, path)
    else:
        data.write.mode(mode).parquet(used)


def read_result(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    """Scan the result saved under ``name`` (at ``path`` when given, as another session saw it)."""
    return read_current(spark, path or result_path(spark, name))


def save_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the result ``name`` with ``df`` and return the saved rows, read back."""
    save_result(spark, df, name, "overwrite")
    return read_result(spark, name)
