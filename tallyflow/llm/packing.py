"""Packing of tokenized documents into training sequences without padding.

A document's token count is written as a sum of powers of two, none above the
sequence limit, and the document is cut into pieces of those lengths. Each
piece is a sequence of its own: no sequence crosses documents and none needs
padding. Sequences of one length form a bucket, from which batches of equal
shape can be drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import id_type, map_texts
from tallyflow.llm.tokens import token_ids

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def piece_lengths(tokens: int, limit: int = SEQUENCE_TOKENS) -> list[int]:
    """``tokens`` as falling powers of two, none above ``limit`` (a power of two itself)."""
    full, rest = divmod(tokens, limit)
    return [limit] * full + [1 << bit for bit in range(limit.bit_length() - 2, -1, -1) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    ranks: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
    limit: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, end it with token 0 and cut it into sequences of binary length.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``token_ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0, as a piece fills
    its sequence). ``length`` is also the bucket. A null or empty text gives
    the single token 0. Rows with equal ids are packed separately; a null id
    is carried along.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError(f"the sequence limit must be a power of two, not {limit}")
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        rows, starts, lengths, pieces, totals = [], [], [], [], []
        for row, found in enumerate(token_ids(texts, ranks, tokenizer_dir)):
            tokens = found.tobytes() + end
            total, start = len(tokens) // 4, 0
            for length in piece_lengths(total, limit):
                rows.append(row)
                starts.append(start)
                lengths.append(length)
                pieces.append(tokens[4 * start : 4 * (start + length)])
                totals.append(total)
                start += length
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
            names=[id_column, "start", "length", "token_ids", "doc_tokens"],
        )

    kind = id_type(docs, id_column)
    schema = f"`{id_column}` {kind}, start long, length long, token_ids binary, doc_tokens long"
    packed = map_texts(docs, work, schema, id_column, text_column)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
