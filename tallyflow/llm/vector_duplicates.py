"""Near-duplicate vectors by the signs of random projections, in several tables.

In each table a vector's bucket is the pattern of signs of its projections on
random directions. Vectors that point almost the same way mostly share their
pattern, and with enough tables they share one of them nearly always. Inside a
bucket short sketches of further signs tell which vectors may have a partner
there. Only those vectors are fetched, and all their cosines are computed
exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import id_type
from tallyflow.llm.components import connected_components
from tallyflow.session import reliable_checkpoint

LEAST_COSINE = 0.95
# Chance that a pair at the least cosine shares no bucket.
MISSED = 1e-4
# Rows of an average bucket, and the most that one side of a comparison holds.
BUCKET_ROWS = 128
BLOCK_ROWS = 2048
BUCKET = ["table", "size", "pattern"]
# Signs by which rows of a bucket are compared before their vectors are fetched.
SKETCH_SIGNS = 128


def table_layout(rows: int, cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """Signs per table, so that buckets stay small, and tables, so that few pairs are missed."""
    bits = min(30, max(4, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS + 1))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components, not all zero, with a known id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def most_differing_signs(cosine: float) -> int:
    """How many of the sketch's signs may differ for a pair at the least cosine, but for one pair in a million."""
    differs = math.acos(cosine) / math.pi
    more = 1.0
    for count in range(SKETCH_SIGNS + 1):
        more -= math.comb(SKETCH_SIGNS, count) * differs**count * (1 - differs) ** (SKETCH_SIGNS - count)
        if more <= MISSED / 100:
            return count
    return SKETCH_SIGNS


def _signs(classes: DataFrame, bits: int, tables: int, kind: str, seed: int = 8) -> DataFrame:
    """Each vector's patterns in all tables, and a sketch of further signs in two whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                sizes = part.column(1).value_lengths().to_numpy()
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                ends = np.cumsum(sizes)
                patterns = np.zeros((part.num_rows, tables), dtype=np.int32)
                sketches = np.zeros((part.num_rows, SKETCH_SIGNS // 64), dtype=np.int64)
                for size in np.unique(sizes):  # vectors of different lengths never share a pattern's directions
                    rows = np.flatnonzero(sizes == size)
                    matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
                    directions = np.random.default_rng([seed, size]).standard_normal((size, tables * bits + SKETCH_SIGNS))
                    signs = matrix @ directions > 0
                    patterns[rows] = signs[:, : tables * bits].reshape(len(rows), tables, bits) @ (1 << np.arange(bits, dtype=np.int32))
                    sketches[rows] = np.packbits(signs[:, tables * bits :], axis=1).view(np.int64)
                offsets = pa.array(np.arange(part.num_rows + 1) * tables, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(patterns.ravel())),
                     pa.array(sketches[:, 0]), pa.array(sketches[:, 1])],
                    names=["id", "size", "patterns", "low", "high"],
                )

    return classes.select("id", "vector").mapInArrow(run, f"id {kind}, size int, patterns array<int>, low long, high long")


def _in_blocks(buckets: DataFrame) -> DataFrame:
    """Rows of buckets that hold more than one, laid out so that any two of a bucket meet.

    A large bucket is cut into blocks. Each pair of its blocks, ``one`` and
    ``two``, is a group of its own; ``side`` tells which of them a row is in.
    """
    sizes = buckets.groupBy(BUCKET).count().where("count > 1")
    placed = buckets.join(sizes.select(*BUCKET, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), BUCKET)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.select(
        *buckets.columns, F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
    )


def _likely(most: int):
    """Keeps the rows of two blocks whose sketch differs from another's in at most ``most`` signs."""

    def compare(table: pa.Table) -> pa.Table:
        low, high = (table[name].to_numpy().view(np.uint64) for name in ("low", "high"))  # bits of signed numbers count otherwise
        side = table["side"].to_numpy()
        within = table["one"][0].as_py() == table["two"][0].as_py()
        one = np.flatnonzero(side == 0)
        against = one if within else np.flatnonzero(side == 1)
        likely = np.zeros(len(side), dtype=bool)
        for start in range(0, len(one), 256):
            rows = one[start : start + 256]
            apart = np.bitwise_count(low[rows][:, None] ^ low[against]) + np.bitwise_count(high[rows][:, None] ^ high[against])
            close = apart <= most
            if within:
                close[np.arange(len(rows)), np.arange(start, start + len(rows))] = False
            likely[rows] |= close.any(axis=1)
            likely[against] |= close.any(axis=0)
        return table.select(["id", *BUCKET]).filter(pa.array(likely))

    return compare


def _linked_blocks(cosine: float):
    """Compares two blocks of one bucket; gives each linked vector its new links and the smallest id of its group here."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        side = table["side"].to_numpy()
        vectors, patterns = (table[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for name in ("vector", "patterns"))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        one, two = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        links, least = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(ids))
        left, right = [], []
        within = table["one"][0].as_py() == table["two"][0].as_py()
        for start in range(0, len(one), 256):
            rows = one[start : start + 256]
            against = one if within else two
            close = vectors[rows] @ vectors[against].T / (norms[rows][:, None] * norms[against]) >= cosine
            a, b = np.nonzero(close)
            a, b = rows[a], against[b]
            if within:
                a, b = a[a < b], b[a < b]
            # a pair that shares an earlier table's bucket was found there
            first = ~(patterns[a, : table["table"][0].as_py()] == patterns[b, : table["table"][0].as_py()]).any(axis=1)
            left.append(a[first])
            right.append(b[first])
        a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (left, right))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        least = rank.copy()
        while len(a):
            low = np.minimum(least[a], least[b])
            if (least[a] == low).all() and (least[b] == low).all():
                break
            np.minimum.at(least, a, low)
            np.minimum.at(least, b, low)
        found = np.flatnonzero(links)
        return pa.table({
            "id": table["id"].take(pa.array(found)), "links": links[found],
            "least": table["id"].take(pa.array(order[least[found]])),
        })

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = LEAST_COSINE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns for each row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that can be reached, itself included)
    and ``kept`` (whether the row has that id). Vectors that are null or zero
    or hold null or non-finite components link with nothing, nor do vectors
    of different lengths or rows with a null id. Ids should be unique; rows that
    repeat one share its group.

    Equal vectors count as one that stands for all its copies. A bucket with
    many rows is cut into blocks that are compared pair by pair in separate
    tasks, so no task holds more than two blocks.
    """
    kind = id_type(vectors, id_column)
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    classes = reliable_checkpoint(
        _usable(rows).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    bits, tables = table_layout(classes.count(), cosine)
    signs = reliable_checkpoint(_signs(classes, bits, tables, kind))
    buckets = signs.select("id", "size", "low", "high", F.posexplode("patterns").alias("table", "pattern"))
    blocks = [*BUCKET, "one", "two"]
    likely = _in_blocks(buckets).groupBy(*blocks).applyInArrow(
        _likely(most_differing_signs(cosine)), f"id {kind}, table int, size int, pattern int"
    )
    likely = reliable_checkpoint(likely.distinct())
    fetched = likely.join(signs.select("id", "patterns"), "id").join(classes, "id")
    found = reliable_checkpoint(
        _in_blocks(fetched).groupBy(*blocks).applyInArrow(_linked_blocks(cosine), f"id {kind}, links long, least {kind}")
    )
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = (
        classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", F.col("id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component")
    )
    answer = rows.join(labelled, "vector", "left").select(
        "id", F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"),
    )
    return answer.select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
