"""Where the library keeps its tables, and size-checked broadcasting.

The caller owns the session. Stored tables live under a store folder, taken
from the ``tallyflow.store.dir`` setting, else a ``tallyflow`` folder inside
``spark.sql.warehouse.dir``. Lineage cuts and streaming progress go to the
cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SETTING = "tallyflow.store.dir"

# A side larger than this many rows or bytes is joined by shuffle, not broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

log = logging.getLogger(__name__)


def store_root(spark: SparkSession) -> str:
    """The folder under which stored tables and named results are kept."""
    configured = spark.conf.get(STORE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tallyflow"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session: the context's checkpoint directory if one was set,
    else the ``spark.checkpoint.dir`` setting. Only when neither is set does
    the library name its own, inside the store folder, which lives in the
    warehouse and so in storage every executor reaches.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            directory = store_root(spark) + "/_checkpoints"
            log.warning("spark.checkpoint.dir is not set; checkpointing under %s", directory)
        sc.setCheckpointDir(directory)
        directory = sc.getCheckpointDir()
    return directory.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in it; works for any store Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def stored_copy(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as Parquet files in the shared checkpoint folder, and read it from there.

    Unlike a checkpoint, a copy is read by column. It stays until the folder is cleaned.
    """
    path = f"{checkpoint_root(df.sparkSession)}/copy-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Copies of tables in the shared checkpoint folder, deleted when the ``with`` block ends.

    For work that writes its result before it ends, such as a stream's batch:
    a long-running job leaves nothing behind. The copies survive lost executors.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/scratch-{uuid.uuid4().hex}"
        self.copies = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        files, place = hadoop_path(self.spark, self.folder)
        files.delete(place, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once and read it from the copy."""
        self.copies += 1
        path = f"{self.folder}/{self.copies}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and the bytes they take as Spark's binary rows, in one pass.

    A binary row holds the null bits, an 8-byte slot per column, and the
    bytes of each text or binary value rounded up to 8; nested values are
    measured by their JSON text.
    """
    fields = df.schema.fields
    fixed = 8 * ((len(fields) + 63) // 64) + 8 * len(fields)
    variable = [F.lit(0)]
    for field in fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            n = F.octet_length(c)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            n = F.octet_length(F.to_json(c))
        else:
            continue
        variable.append(F.coalesce(F.ceil(n / 8) * 8, F.lit(0)))
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.lit(fixed) + sum(variable[1:], variable[0])).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it.

    The measure is the proof of size: a side with more than ``max_rows`` rows
    or more than ``max_bytes`` bytes (see :func:`table_size`) is returned
    unmarked, and Spark joins it by shuffle instead.
    """
    rows, size = table_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    log.warning("not broadcasting a side of %d rows, %d bytes (limits %d rows, %d bytes)",
                rows, size, max_rows, max_bytes)
    return df
