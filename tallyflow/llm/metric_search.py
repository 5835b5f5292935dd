"""Exact search for the vectors with the highest inner products, over paged metric nodes.

One more component makes all stored vectors equally long, so that the highest
inner product is the least distance and the triangle inequality applies. The
vectors are dealt over shelves of bounded size, each an M-tree of two levels:
vectors belong to the nearest of a set of routing vectors, and each such region
is cut into pages by their distance to it, the parent distance. A page keeps its
routing vector and its least and greatest parent distance, the covering radius.

Vectors stay on their shelf and queries travel to it, in blocks of queries that
are near each other. The root page, a bounded sample of vectors, gives each
query a first bound on the distances that can still matter. A block reads only
the pages that reach within that bound, nearest first, and of their members it
computes only those whose parent distance allows a better result. The bound
shrinks as results come in. The best of all shelves are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import id_type
from tallyflow.session import reliable_checkpoint

NEIGHBOURS = 20
# Routing vectors, vectors of a page and of the root page; they decide the time taken, never a result.
REGIONS = 16
PAGE_ROWS = 1024
ROOT_ROWS = 2048
# Queries that read pages together, and queries that one copy of a shelf serves.
BLOCK_QUERIES = 1024
SHELF_QUERIES = 200_000
# The most that a shelf's vectors take, and the number of shelves that a smaller table is dealt over.
SHELF_BYTES = 64 << 20
SHELVES = 64
SHELF_ROWS = 8192


def _lengthened(matrix: np.ndarray, longest: int) -> np.ndarray:
    """The vectors with one more component that makes the squared length of each ``longest``."""
    rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", matrix, matrix), 0))
    return np.column_stack([matrix, rest])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype=np.int64).reshape(len(rows), -1).astype(np.float64) if rows else np.zeros((0, 1))


def _distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", one, one)[:, None] + np.einsum("ij,ij->i", two, two) - 2 * one @ two.T
    return np.sqrt(np.maximum(squares, 0))


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """Whole-number vectors as bytes, which travel faster than arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            data = [values[end - size : end].tobytes() for end, size in zip(ends, sizes)]
            squares = [int(values[end - size : end] @ values[end - size : end]) for end, size in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(data, pa.binary()), pa.array(squares, pa.int64())], names=["id", "data", "square"]
            )

    return vectors.mapInArrow(run, f"id {kind}, data binary, square long")


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, equal ones by smaller id."""
    return np.lexsort((ids, -scores))[:count]


class _Block:
    """Queries that read pages together, and the best results of each so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, routing: np.ndarray, longest: int, count: int) -> None:
        self.ids, self.queries, self.bounds, self.count = ids, queries, bounds, count
        self.squares = np.einsum("ij,ij->i", queries, queries) + longest
        self.to_routes = _distances(np.column_stack([queries, np.zeros(len(queries))]), routing)
        self.found = [(np.zeros(0), ids[:0]) for _ in ids]

    def reach(self) -> np.ndarray:
        """Per query the distance beyond which no vector can be among its results."""
        return np.sqrt(np.maximum(self.squares - 2 * self.bounds, 0)) + 1e-6 * np.sqrt(self.squares)  # more than rounding can add

    def read(self, region: int, ids: np.ndarray, members: np.ndarray, parents: np.ndarray) -> None:
        """Take in some members of a region's page."""
        near = np.abs(self.to_routes[:, region, None] - parents) <= self.reach()[:, None]  # the triangle inequality rules out the rest
        asking, used = near.any(axis=1), near.any(axis=0)
        scores = self.queries[asking] @ members[used].T
        good = (scores >= self.bounds[asking, None]) & (ids[used] != self.ids[asking, None])
        for row, at in zip(np.flatnonzero(asking), range(len(scores))):
            hits = np.flatnonzero(good[at])
            if len(hits):
                score = np.concatenate([self.found[row][0], scores[at, hits]])
                id_ = np.concatenate([self.found[row][1], ids[used][hits]])
                best = _best(score, id_, self.count)
                self.found[row] = score[best], id_[best]
                if len(best) == self.count:
                    self.bounds[row] = max(self.bounds[row], score[best[-1]])


class _Shelf:
    """Vectors in order of region and parent distance, cut into pages."""

    def __init__(self, ids: np.ndarray, members: np.ndarray, regions: np.ndarray, parents: np.ndarray) -> None:
        self.ids, self.members, self.parents = ids, members, parents
        edges = np.flatnonzero(np.diff(regions)) + 1
        starts = [at for a, b in zip([0, *edges], [*edges, len(ids)]) for at in range(a, b, PAGE_ROWS)]
        self.starts, self.ends = np.array(starts), np.array([*starts[1:], len(ids)])
        self.regions, self.low, self.high = regions[self.starts], parents[self.starts], parents[self.ends - 1]

    def answer(self, block: _Block) -> None:
        """Let a block of queries read the pages that may hold better results, nearest first."""
        to_pages = block.to_routes[:, self.regions]
        gaps = np.maximum(np.maximum(to_pages - self.high, self.low - to_pages), 0)
        for page in np.argsort(gaps.min(axis=0), kind="stable"):
            if (gaps[:, page] <= block.reach()).any():
                own = slice(self.starts[page], self.ends[page])
                block.read(self.regions[page], self.ids[own], self.members[own], self.parents[own])


def highest_inner_products(
    queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query the ``count`` vectors with the highest inner product, without the query's own id.

    Both tables hold an id and an array of whole numbers of one length. Returns
    ``query_id``, ``rank`` from 1, the id and ``score``; equal scores are
    ranked by the smaller id, and all vectors are returned if there are fewer.
    Rows whose id or vector is null or holds a null take no part; ids must be
    whole numbers and unique. Every answer is exact.
    """
    kind = id_type(vectors, id_column)
    id_, vector = F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<long>").alias("vector")

    def usable(table: DataFrame) -> DataFrame:
        return table.select(id_, vector).where("id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")

    packed = reliable_checkpoint(_packed(usable(vectors), kind))
    rows, longest = packed.agg(F.count("*"), F.max("square")).first()
    answer = f"query_id {kind}, rank int, `{id_column}` {kind}, score long"
    if not rows:
        return vectors.sparkSession.createDataFrame([], answer)
    root = packed.orderBy(F.xxhash64("id"), "id").limit(ROOT_ROWS).toArrow()
    root_ids, root_vectors = root["id"].to_numpy(), _matrix(root["data"])
    routing = _lengthened(root_vectors[:REGIONS], longest)

    shelves = max(min(SHELVES, -(-rows // SHELF_ROWS)), -(-rows * root_vectors.shape[1] * 8 // SHELF_BYTES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each stored vector's region and parent distance."""
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lengthened(_matrix(batch.column(1)), longest), routing)
                region = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(region), pa.array(away[np.arange(len(away)), region])], names=names
                )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's nearest region, and its first bound."""
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_QUERIES):
                batch = whole.slice(start, BLOCK_QUERIES)
                ids, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
                scores = np.where(root_ids == ids[:, None], -np.inf, matrix @ root_vectors.T)
                known = np.sort(scores, axis=1)[:, -count] if scores.shape[1] >= count else np.full(len(ids), -np.inf)
                home = _distances(np.column_stack([matrix, np.zeros(len(matrix))]), routing).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(home), pa.array(known)], names=names)

    names, placed = ["id", "data", "region", "value"], f"id {kind}, data binary, region long, value double"
    asked = reliable_checkpoint(_packed(usable(queries), kind).select("id", "data").mapInArrow(ask, placed))
    copies = max(1, -(-asked.count() // SHELF_QUERIES))

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int, asks: bool) -> DataFrame:
        """Rows at one place of their own side and at every place of the other."""
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)
        spread = table.select("*", F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own), everywhere)
        return spread.select("shelf", "copy", F.lit(asks).alias("asks"), "region", "value", "id", "data")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive by copy of a shelf: its vectors in order, then the queries, near ones together."""
        now, shelf, held = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)] if len(keys) else []):
                part = batch.slice(start, end - start)
                region, value, ids = (part.column(k).to_numpy() for k in (3, 4, 5))
                if tuple(keys[start, :2]) != now:
                    now, shelf, held = tuple(keys[start, :2]), None, []
                if not keys[start, 2]:
                    held.append((ids, _matrix(part.column(6)), region, value))
                    continue
                if held:
                    shelf, held = _Shelf(*(np.concatenate(x) for x in zip(*held))), []
                if shelf is None:
                    continue
                for at in range(0, len(ids), BLOCK_QUERIES):
                    some = slice(at, at + BLOCK_QUERIES)
                    block = _Block(ids[some], _matrix(part.column(6)[some]), value[some].copy(), routing, longest, count)
                    shelf.answer(block)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(block.ids, [len(x) for _, x in block.found])), pa.array(np.concatenate([x for _, x in block.found])),
                         pa.array(np.concatenate([x for x, _ in block.found]).astype(np.int64))],
                        names=["query_id", "id", "score"],
                    )

    stored = dealt(packed.select("id", "data").mapInArrow(place, placed), "shelf", shelves, "copy", copies, False)
    together = stored.union(dealt(asked, "copy", copies, "shelf", shelves, True)).repartition("shelf", "copy")
    found = together.sortWithinPartitions("shelf", "copy", "asks", "region", "value").mapInArrow(
        search, f"query_id {kind}, id {kind}, score long"
    )
    place_ = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place_).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
