"""Running a function over the texts of a table in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
# For work on whole arrays, which is fastest when they fit the processor's cache.
ARRAY_BYTES = 128 << 10


def slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one column holds about ``limit`` bytes per slice, a row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.Array, list[str | None]], Iterable[pa.RecordBatch]],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work(ids, texts)`` to slices of a table's texts.

    Only the two named columns are read, so other columns of ``docs`` can
    neither clash with the result nor cost anything. A slice holds about
    ``slice_bytes`` of text, or one row where a single text is longer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=slice_bytes):
                yield from work(part.column(0), part.column(1).to_pylist())

    return docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")).mapInArrow(run, schema)


def id_type(docs: DataFrame, id_column: str) -> str:
    """The SQL type of a table's id column."""
    return docs.select(F.col(f"`{id_column}`")).schema[0].dataType.simpleString()
