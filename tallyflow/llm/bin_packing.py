"""Packing of tokenized documents into the fewest sequences, by minimum bin slack.

A document longer than a sequence is cut into full sequences and a shorter
first piece. How pieces fit together depends only on their lengths, of which
there are no more than a sequence has tokens. So the plan is made from the
number of pieces of each length: per sequence, a bitset of subset sums finds
the fullest combination of the lengths that are left. The combination is then
taken as often as they last. Each piece finds its place in the plan by its
number among the pieces of its length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import id_type, slices
from tallyflow.llm.tokens import token_ids
from tallyflow.session import broadcast_if_small, checkpoint_root, reliable_checkpoint

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that the longest one is in and the sum comes closest to ``capacity``.

    Short lengths are used only where longer ones cannot fill the sequence,
    as they are the easiest to place later.
    """
    longest = max(counts)
    room = capacity - longest
    sums, steps, all_sums = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        before, left, step = sums, min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            step = min(step, left)
            sums |= sums << step * length & all_sums
            left, step = left - step, 2 * step
        steps.append((length, before))
        if sums >> room:
            break
    used, rest = {longest: 1}, sums.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> rest & 1:
            used[length] = used.get(length, 0) + 1
            rest -= length
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, and how many sequences each of them fills, until all pieces are placed."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        used = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in used.items())
        plan.append((used, times))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """The plan by length: from which to which piece, how many go in a sequence, the first sequence and the offset."""
    rows, sequence, placed = [], 0, {}
    for used, times in plan:
        offset = 0
        for length, n in used.items():
            first = placed.get(length, 0)
            placed[length] = first + n * times
            rows.append((length, first, placed[length], n, sequence, offset))
            offset += n * length
        sequence += times
    return rows


def _pieces(docs: DataFrame, ranks: str, tokenizer_dir: str | None, limit: int, id_column: str, text_column: str) -> DataFrame:
    """All pieces with their tokens, numbered by length within the task (``part``) that cut them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (limit + 1)
        for batch in batches:
            for cut in slices(batch):
                rows, columns = [], [[] for _ in range(5)]
                for row, ids in enumerate(token_ids(cut.column(1).to_pylist(), ranks, tokenizer_dir)):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    first = len(ids) % limit
                    edges = [*([0] if first else []), *range(first, len(ids) + 1, limit)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        length = end - start
                        for column, value in zip(columns, (piece, start, length, ids[start:end].tobytes(), seen[length])):
                            column.append(value)
                        seen[length] += 1
                        rows.append(row)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [cut.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds), pa.array([part] * len(rows), pa.int32())],
                    names=["id", "piece", "start", "length", "token_ids", "nth", "part"],
                )

    schema = f"id {id_type(docs, id_column)}, piece int, start long, length long, token_ids binary, nth long, part int"
    return docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")).mapInArrow(run, schema)


def pack_tightly(
    docs: DataFrame,
    ranks: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
    limit: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, end it with token 2 and pack all into few sequences of at most ``limit`` tokens.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (its tokens before the piece), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (the piece's place
    there). Documents within the limit stay whole. A null or empty text is the
    single token 2. Rows with equal ids are packed separately; a null id is
    carried along. An empty table gives no rows.

    Tokens are written once to the shared checkpoint folder and read from there.
    """
    if limit < 1:
        raise ValueError(f"a sequence must hold a token at least, not {limit}")
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/pieces-{uuid.uuid4().hex}"
    cut = _pieces(docs, ranks, tokenizer_dir, limit, id_column, text_column)
    cut.write.parquet(folder)
    pieces = spark.read.schema(cut.schema).parquet(folder)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = reliable_checkpoint(pieces.groupBy("length", "part").count())
    bases = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    # one row per length, so no more than ``limit``, and a few places for each
    counts = {row["length"]: row["sum(count)"] for row in parts.groupBy("length").sum("count").collect()}
    places = spark.createDataFrame(
        _places(plan_sequences(counts, limit)), "length long, first long, last long, together long, sequence long, place long"
    )
    numbered = pieces.join(broadcast_if_small(reliable_checkpoint(bases)), ["length", "part"]).withColumn("nth", F.col("base") + F.col("nth"))
    found = numbered.join(F.broadcast(places), "length").where("nth >= first AND nth < last")
    within = F.col("nth") - F.col("first")
    return found.select(
        F.col("id").alias(id_column), "piece", "start", "length", "token_ids",
        (F.col("sequence") + F.floor(within / F.col("together"))).alias("sequence_id"),
        (F.col("place") + within % F.col("together") * F.col("length")).alias("offset"),
    )
