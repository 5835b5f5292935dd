"""Token counts of texts by a two-tier lookup.

The first tier is a small table of the lengths, in tokens, of the words that are
most frequent in all documents. Each task sums up its words in a sketch of fixed
size; only sketches are shuffled and merged. The table is broadcast. Words it lacks are encoded by the worker
that meets them and remembered there. Which words the first tier holds decides
only how much is encoded again, so counts do not depend on it.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import id_type, map_texts
from tallyflow.llm.pieces import LONGEST_KEPT, PieceTable, tokenizer_file

# The tokenizer drops white space, so every space and newline ends a word.
_WORDS = re.compile(r"[^ \n]+")

FREQUENT_WORDS = 10_000
# Words that a sketch keeps apart; what it counts beyond them is approximate.
SKETCHED_WORDS = 20_000
# Sketches of so many groups of tasks are merged at the same time.
SKETCH_GROUPS = 64
CONTEXT_TOKENS = 2048


@functools.cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _lengths(path: str, words: list[str]) -> list[int]:
    return [len(x) for x in _tokenizer(path).encode_batch_fast(words, add_special_tokens=False)]


@functools.cache
def _length_table(path: str) -> PieceTable:
    return PieceTable(functools.partial(_lengths, path), split=list, mark="")


def frequent_lengths(
    docs: DataFrame, tokenizer: str, tokenizer_dir: str | None = None, text_column: str = "text",
    words: int = FREQUENT_WORDS,
) -> dict[str, int]:
    """Token lengths of about the ``words`` most frequent short words in all documents.

    The table holds at most ``words`` entries of 48 characters.
    """
    found = (
        docs.select(F.explode(F.split(F.col(f"`{text_column}`"), "[ \n]+")).alias("word"), F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("tasks"))
        .where(F.length("word").between(1, LONGEST_KEPT))
        .groupBy("tasks").agg(F.expr(f"approx_top_k_accumulate(word, {SKETCHED_WORDS})").alias("sketch"))
        .groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCHED_WORDS})").alias("sketch"))
        .select(F.expr(f"approx_top_k_estimate(sketch, {words})").alias("words"))
    )
    listed = [word["item"] for row in found.collect() for word in row["words"]]
    return dict(zip(listed, _lengths(tokenizer_file(tokenizer, tokenizer_dir), listed)))


def count_tokens(
    docs: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    limit: int = CONTEXT_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count each text's UTF-8 bytes and tokens, and say whether it has more than ``limit`` tokens.

    ``tokenizer`` must be one that splits at white space and drops it. A null
    text counts as empty. Every row of ``docs`` gives one row, null and
    repeated ids included.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        frequent_lengths(docs, tokenizer, tokenizer_dir, text_column)
    )

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        rest = _length_table(tokenizer_file(tokenizer, tokenizer_dir))
        frequent, counts, misses = table.value.get, [], []
        for text in texts:
            found = [(frequent(word), word) for word in _WORDS.findall(text or "")]
            counts.append(sum(length for length, _ in found if length is not None))
            misses.append([word for length, word in found if length is None])
        counts = [n + sum(more) for n, more in zip(counts, rest.of(misses))]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len((text or "").encode()) for text in texts], pa.int64()), pa.array(counts, pa.int64())],
            names=[id_column, "n_bytes", "n_tokens"],
        )

    schema = f"`{id_column}` {id_type(docs, id_column)}, n_bytes long, n_tokens long"
    return map_texts(docs, work, schema, id_column, text_column).withColumn("over_limit", F.col("n_tokens") > limit)
