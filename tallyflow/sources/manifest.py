"""The archive manifest and fetching the archives it lists.

A manifest is a table of lines, one archive URI per line as typed. Lines are
trimmed of spaces, tabs, CR and LF; blank lines are skipped and a URI listed
twice is fetched once. Fetching runs on the executors, one archive per task
slot, and reports success or the error per archive instead of stopping at
the first failure.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing spaces, tabs, CR and LF.
EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

FETCHED = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


def clean_manifest(manifest: DataFrame) -> DataFrame:
    """Distinct trimmed archive URIs with the position of their first mention.

    Columns: archive, entry_id.
    """
    trimmed = manifest.select(
        F.regexp_replace("line", EDGE_WHITESPACE, "").alias("archive"), "entry_id"
    ).filter(F.col("archive") != "")
    return trimmed.groupBy("archive").agg(F.min("entry_id").alias("entry_id"))


def _fetch_batches(timeout_s: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.request

        for batch in batches:
            # One archive per output batch: a task holds one download at a time.
            for uri in batch["archive"]:
                content, error = None, None
                try:
                    with urllib.request.urlopen(uri, timeout=timeout_s) as response:
                        content = response.read()
                except Exception as exc:  # every failure is reported per archive
                    error = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({"archive": [uri], "content": [content], "error": [error]})

    return fetch


def fetch_archives(manifest: DataFrame, timeout_s: float = 60.0, parallelism: int | None = None) -> DataFrame:
    """Fetch every archive of the manifest once, on the executors.

    Archives are spread over the cluster's cores so that large downloads run
    side by side, and each is handed on as soon as it is read, so a task holds
    one archive at a time. ``urllib`` handles ``http``, ``https`` and ``file``
    URIs.

    Columns: archive, content binary (null on failure), error (null on success).
    """
    uris = clean_manifest(manifest).select("archive")
    if parallelism is None:
        parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    spread = uris.repartition(parallelism, "archive")
    return spread.mapInPandas(_fetch_batches(timeout_s), FETCHED)


def fetch_report(fetched: DataFrame) -> DataFrame:
    """Per archive: status ``fetched`` or ``failed``, size in bytes and the error.

    Columns: archive, status, bytes, error.
    """
    return fetched.select(
        "archive",
        F.when(F.col("error").isNull(), F.lit("fetched")).otherwise(F.lit("failed")).alias("status"),
        F.length("content").cast("long").alias("bytes"),
        "error",
    )


def read_stored_archives(spark, paths) -> DataFrame:
    """Archives already in shared storage, read by Spark's binary file source.

    Columns: archive (the file's path), content, error (always null).
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.col("path").alias("archive"), "content", F.lit(None).cast("string").alias("error"))
