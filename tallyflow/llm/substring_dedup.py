"""Removal of long passages that repeat anywhere in a corpus.

A byte is removed if a 100-byte window over it also starts earlier in the
corpus. Three steps keep the work close to what really repeats:

1. Each window is represented by its least 32-byte gram under a hash, its
   anchor. Neighbouring windows with one anchor form a strip of 100 to 168 bytes.
   Equal windows have equal anchors, so only strips whose anchor occurs more
   than once matter, and only their fingerprints are shuffled.
2. Of strips that are equal as a whole, all but the first are removed.
3. First strips that share an anchor but differ are indexed together. The
   index is a run-length compressed Burrows-Wheeler transform that keeps
   positions and match lengths only where runs begin. Streaming through the text gives all
   other match lengths, and from these the windows that start earlier too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import ARRAY_BYTES, id_type, map_texts, slices
from tallyflow.session import Scratch, reliable_checkpoint

WINDOW = 100
GRAM = 32
# Size of each filter of repeated anchors; when it fills up, more strips pass, and results stay the same.
FILTER_BITS = 26
SEGMENT_BITS = 20
# Text that is indexed together, and the most strips that one anchor may bring to it.
BLOCK_BYTES = 1 << 20
ANCHOR_STRIPS = 4_000

_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))


def _gram_hashes(data: np.ndarray, size: int, hashes: np.ndarray | None = None, known: int = 1) -> np.ndarray:
    """Polynomial hashes of all runs of ``size`` bytes, ``size`` a power of two."""
    hashes = _BYTES[data] if hashes is None else hashes
    while known < size:
        hashes = hashes[:-known] * np.uint64(pow(_BASE, known, _WORD)) + hashes[known:]
        known *= 2
    return hashes


def strips(texts: list[bytes], prints: bool = True) -> tuple[np.ndarray, ...]:
    """The strips of several texts: row, start in it, length, anchor and, if wanted, fingerprint."""
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    total = int(sizes.sum())
    if total < WINDOW:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    grams = _gram_hashes(data, GRAM)
    anchors = _mix(grams)
    least = anchors & np.uint64(0xFFFFFFFF00000000) | np.arange(len(anchors), dtype=np.uint64)
    span = WINDOW - GRAM + 1
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)  # of each window, its anchor's place
    ends = np.repeat(np.cumsum(sizes), sizes)[: len(at)]
    whole = np.arange(len(at)) + WINDOW <= ends
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    if not len(starts):
        return strips([])
    lengths = np.add.reduceat(whole, starts, dtype=np.int64) + WINDOW - 1
    rows = np.searchsorted(np.cumsum(sizes), starts, side="right")
    whole_print = lengths.astype(np.uint64)
    if prints:
        wide = _gram_hashes(data, 2 * GRAM, grams, GRAM)
        last = lengths - 2 * GRAM
        for shift in (0, np.minimum(2 * GRAM, last), last):
            whole_print = _mix(whole_print * np.uint64(_BASE) + wide[starts + shift])
    return rows, starts - (np.cumsum(sizes) - sizes)[rows], lengths, anchors[at[starts]], whole_print


class RunLengthIndex:
    """The Burrows-Wheeler transform of several short texts, compressed into runs."""

    def __init__(self, texts: list[bytes]) -> None:
        """Sort all suffixes and keep, for each run of the transform, where it begins.

        Each text ends in a sign of its own, smaller than any byte, so no
        match goes beyond a text.
        """
        sizes = np.array([len(text) + 1 for text in texts])
        data = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + len(texts) + 1
        data[np.cumsum(sizes) - 1] = np.arange(1, len(texts) + 1)
        self.size = size = len(data)
        # Ranks of all strings of 4 signs, then 8, 16 and so on; a string that leaves the text goes first.
        padded = np.concatenate([data, np.zeros(3, dtype=np.int64)])
        base = len(texts) + 257
        pairs = ((padded[:size] * base + padded[1 : size + 1]) * base + padded[2 : size + 2]) * base + padded[3:]
        reach, levels = 4, []
        while True:
            order = np.argsort(pairs)
            ranked = pairs[order]
            rank = np.empty(size, dtype=np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
            levels.append((reach, rank))
            if rank[order[-1]] == size - 1:
                break
            pairs = rank * (size + 1)
            pairs[: size - reach] += rank[reach:] + 1
            reach *= 2
        self.order = order
        before = data[order - 1]
        begins = np.concatenate([[True], before[1:] != before[:-1]])
        rows = np.flatnonzero(begins)
        self.run_signs = before[rows]
        self.run_rows = rows
        self.run_positions = order[rows]
        # how far each run's first suffix agrees with the suffix sorted before it
        one, two = order[rows[1:]].copy(), order[rows[1:] - 1].copy()
        agree = np.zeros(len(one), dtype=np.int64)
        for length, rank in [*reversed(levels), (1, data), (1, data), (1, data)]:
            equal = length * (rank[one] == rank[two])  # no suffix ends before its own last sign
            for side in (one, two, agree):
                side += equal
        self.run_matches = np.concatenate([[0], agree])

    def matching_statistics(self) -> np.ndarray:
        """For each position how far its suffix agrees with the one sorted before it.

        Only run beginnings are stored. Inside a run the suffix one sign
        further on agrees one sign less, so lengths fall by one from each stored position to the next.
        """
        stored = np.full(self.size, -1, dtype=np.int64)
        stored[self.run_positions] = np.arange(len(self.run_positions))
        known = np.flatnonzero(stored >= 0)
        nearest = known[np.searchsorted(known, np.arange(self.size), side="right") - 1]
        return self.run_matches[stored[nearest]] - (np.arange(self.size) - nearest)

    def repeated(self, length: int) -> np.ndarray:
        """Positions where a string of ``length`` bytes starts that starts earlier too."""
        same = self.matching_statistics()[self.order] >= length
        groups = np.flatnonzero(~same)
        first = np.minimum.reduceat(self.order, groups)[np.cumsum(~same) - 1]
        found = np.zeros(self.size, dtype=bool)
        found[self.order[self.order != first]] = True
        return np.flatnonzero(found)


def repeats_in_strips(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """Spans (text, start, end) of the texts that an earlier text holds too, in windows of 100 bytes."""
    if len(texts) < 2:
        return []
    at = RunLengthIndex(texts).repeated(WINDOW)
    ends = np.cumsum([len(text) + 1 for text in texts])
    breaks = np.flatnonzero(np.diff(at) > 1)
    firsts, lasts = at[np.concatenate([[0], breaks + 1])] if len(at) else at, at[np.concatenate([breaks, [-1]])] if len(at) else at
    rows = np.searchsorted(ends, firsts, side="right")
    offsets = np.concatenate([[0], ends])[rows]
    return list(zip(rows.tolist(), (firsts - offsets).tolist(), (lasts - offsets + WINDOW).tolist()))


def _anchor_filter(anchors: DataFrame) -> bytes:
    """A bit for each hashed anchor; of fixed size however many there are."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for part in np.unique(bits >> SEGMENT_BITS).tolist():
                own = bits[bits >> SEGMENT_BITS == part] & (1 << SEGMENT_BITS) - 1
                parts.setdefault(part, np.zeros(1 << SEGMENT_BITS, dtype=bool))[own] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int64()), pa.array([np.packbits(x).tobytes() for x in parts.values()], pa.binary())],
            names=["part", "bits"],
        )

    bit = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1).alias("bit")
    dealt = anchors.select(bit).distinct().repartition(F.shiftright("bit", SEGMENT_BITS))
    found = {row["part"]: row["bits"] for row in dealt.mapInArrow(fill, "part long, bits binary").collect()}
    empty = bytes(1 << SEGMENT_BITS - 3)
    return b"".join(found.get(part, empty) for part in range(1 << FILTER_BITS - SEGMENT_BITS))


def _passes(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = anchors & np.uint64((1 << FILTER_BITS) - 1)
    return bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1 > 0


def _first_here(rows: np.ndarray, starts: np.ndarray, anchors: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which strips are the earliest of their kind among those at hand; of a repeated row both are."""
    order = np.lexsort((starts, ids[rows], prints, anchors))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (anchors[order[1:]] != anchors[order[:-1]]) | (prints[order[1:]] != prints[order[:-1]])
    leader = order[new][np.cumsum(new) - 1] if len(order) else order
    first = np.empty(len(order), dtype=bool)
    first[order] = (ids[rows[order]] == ids[rows[leader]]) & (starts[order] == starts[leader])
    return first


def _joined(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order of row and start, joined where they overlap or touch."""
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(rows) - 1]]) if len(rows) else new.nonzero()[0]
    return rows[new], starts[new], ends[last]


def _numbered(strips_: DataFrame) -> DataFrame:
    """Strips with their place among those that are equal as a whole, earliest first."""
    kinds = Window.partitionBy("anchor", "print").orderBy("id", "start")
    return strips_.withColumn("place", F.rank().over(kinds))


def _later(numbered: DataFrame) -> DataFrame:
    """The spans of strips that are not the first of their kind."""
    return numbered.where("place > 1").select("id", "start", (F.col("start") + F.col("length")).alias("end"))


def _with_texts(strips_: DataFrame, docs: DataFrame, kind: str) -> DataFrame:
    """Strips (anchor, id, start, length, crowd) with their bytes, read from the documents again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                anchors, rows, starts, texts, crowds = [], [], [], [], []
                for row, (text, own) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                    data = text.encode()
                    for x in own:
                        anchors.append(x["anchor"])
                        rows.append(row)
                        starts.append(x["start"])
                        crowds.append(x["crowd"])
                        texts.append(data[x["start"] : x["start"] + x["length"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array(starts, pa.int64()), pa.array(texts, pa.binary()), pa.array(crowds, pa.bool_())],
                    names=["anchor", "id", "start", "text", "crowd"],
                )

    own = strips_.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "length", "crowd")).alias("own"))
    return docs.join(own, "id").select("id", "text", "own").mapInArrow(
        run, f"anchor long, id {kind}, start long, text binary, crowd boolean"
    )


def repeated_spans(docs: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans (id, start, end) in bytes that repeat earlier text; spans may overlap or touch.

    The result is read from ``scratch``.
    """
    kind = id_type(docs, id_column)
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    docs = docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= WINDOW))

    def anchors(ids: pa.Array, texts: list[str]) -> Iterator[pa.RecordBatch]:
        found = strips([text.encode() for text in texts], prints=False)[3]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["anchor"])

    counted = map_texts(docs, anchors, "anchor long", "id", "text", ARRAY_BYTES).groupBy("anchor").count()
    filters = docs.sparkSession.sparkContext.broadcast(_anchor_filter(counted.where("count > 1")))

    def candidates(ids: pa.Array, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Strips that may repeat; those that already do among the texts at hand come as finished spans, without an anchor."""
        bits, parts, at = np.frombuffer(filters.value, dtype=np.uint8), [], 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and size < ARRAY_BYTES:
                size, end = size + len(texts[end]), end + 1
            found = strips([text.encode() for text in texts[at:end]])
            kept = _passes(bits, found[3])
            parts.append([x[kept] for x in (found[0] + at, *found[1:])])
            at = end
        rows, starts, lengths, anchor, prints = (np.concatenate(x) for x in zip(*parts))
        places = np.unique(np.array(ids.to_pylist()), return_inverse=True)[1]
        first = _first_here(rows, starts, anchor, prints, places)
        done = _joined(rows[~first], starts[~first], (starts + lengths)[~first])
        none = np.ones(len(done[0]), dtype=bool)
        mask = np.concatenate([np.zeros(first.sum(), dtype=bool), none])

        def column(strip: np.ndarray) -> pa.Array:
            return pa.array(np.concatenate([strip[first].view(np.int64), np.zeros(len(none), dtype=np.int64)]), mask=mask)

        yield pa.RecordBatch.from_arrays(
            [column(anchor), column(prints), ids.take(pa.array(np.concatenate([rows[first], done[0]]))),
             pa.array(np.concatenate([starts[first], done[1]])), pa.array(np.concatenate([lengths[first], done[2] - done[1]]))],
            names=["anchor", "print", "id", "start", "length"],
        )

    schema = f"anchor long, print long, id {kind}, start long, length long"
    found = scratch.keep(map_texts(docs, candidates, schema, "id", "text"))
    done = found.where("anchor IS NULL").select("id", "start", (F.col("start") + F.col("length")).alias("end"))
    numbered = scratch.keep(_numbered(found.where("anchor IS NOT NULL")))
    first = numbered.where("place = 1")
    crowds = first.groupBy("anchor").count().where("count > 1")
    differing = first.join(crowds, "anchor").select("anchor", "id", "start", "length", (F.col("count") > ANCHOR_STRIPS).alias("crowd"))
    texts = scratch.keep(_with_texts(differing, docs, kind))
    windows = _numbered(_single_windows(texts.where("crowd"), kind))
    return scratch.keep(done.union(_later(numbered)).union(_indexed(texts.where("NOT crowd"), kind)).union(_later(windows)))


def _indexed(firsts: DataFrame, kind: str) -> DataFrame:
    """Repeats among differing strips of one anchor, found in indexes of about a megabyte."""

    def spans(ids: list, starts: list[int], texts: list[bytes]) -> pa.RecordBatch:
        found = repeats_in_strips(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[row] for row, _, _ in found], ids_type[0]), pa.array([starts[row] + a for row, a, _ in found], pa.int64()),
             pa.array([starts[row] + b for row, _, b in found], pa.int64())],
            names=["id", "start", "end"],
        )

    ids_type: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, texts, size, last = [], [], [], 0, None
        for whole in batches:
            ids_type[:] = [whole.schema.field("id").type]
            for batch in slices(whole, 3):
                for anchor, id_, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                    if size > BLOCK_BYTES and anchor != last:
                        yield spans(ids, starts, texts)
                        ids, starts, texts, size = [], [], [], 0
                    ids.append(id_)
                    starts.append(start)
                    texts.append(text)
                    size, last = size + len(text), anchor
        if texts:
            yield spans(ids, starts, texts)

    dealt = firsts.select("anchor", "id", "start", "text").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    return dealt.mapInArrow(run, f"id {kind}, start long, end long")


def _single_windows(firsts: DataFrame, kind: str) -> DataFrame:
    """The windows of strips whose anchor is too frequent for one index, each as a strip of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 2, BLOCK_BYTES):
                texts = batch.column(2).to_pylist()
                sizes = np.array([len(text) - WINDOW + 1 for text in texts])
                if not len(sizes):
                    continue
                grams = _gram_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), 2 * GRAM)
                rows = np.repeat(np.arange(len(texts)), sizes)
                inside = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = inside + (np.cumsum(sizes + WINDOW - 1) - sizes - WINDOW + 1)[rows]
                one, two = grams[at], grams[at + WINDOW - 2 * GRAM]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_mix(one * np.uint64(_BASE) + two).view(np.int64)), pa.array(_mix(one ^ _mix(two)).view(np.int64)),
                     batch.column(0).take(pa.array(rows)), pa.array(batch.column(1).to_numpy()[rows] + inside),
                     pa.array(np.full(len(rows), WINDOW))],
                    names=["anchor", "print", "id", "start", "length"],
                )

    return firsts.select("id", "start", "text").mapInArrow(run, f"anchor long, print long, id {kind}, start long, length long")


def _spans_by_document(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document with repeats the runs to cut, still unmerged, as ``spans`` beside ``id``."""
    with Scratch(docs.sparkSession) as scratch:
        found = repeated_spans(docs, scratch, id_column, text_column)
        gathered = found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        return reliable_checkpoint(gathered)


def _cut(text: Column | str, spans: Column | str) -> Column:
    """A text's size, its bytes outside the spans, and the merged spans."""
    kind = "struct<n_bytes: long, kept: binary, removed: array<struct<start: long, end: long>>>"
    return F.arrow_udf(_cut_texts, kind)(text, spans)


def _cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes, kept, removed = [], [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        data, parts, runs, at = (text or "").encode(), [], [], 0
        for start, end in sorted((x["start"], x["end"]) for x in found or ()):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        for run in runs:
            parts.append(data[at : run["start"]])
            at = run["end"]
        sizes.append(len(data))
        kept.append(b"".join([*parts, data[at:]]))
        removed.append(runs)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
        names=["n_bytes", "kept", "removed"],
    )


def _whole_characters(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text outside its spans, without characters that a span cuts into; null where there are no spans."""
    left: list[str | None] = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text is None or found is None:
            left.append(None)
            continue
        data, parts, at = text.encode(), [], 0
        for start, end in sorted((x["start"], x["end"]) for x in found):
            parts.append(data[at:start])
            at = max(at, end)
        left.append("".join(part.decode(errors="ignore") for part in [*parts, data[at:]]))
    return pa.array(left, pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte out that lies in a 100-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    one; strings are judged on the texts as given. Returns the id, ``n_bytes``,
    ``kept`` (the remaining bytes) and ``removed`` (the maximal runs cut out, as
    start and end). A null text counts as empty. Rows with a null id are left
    whole. Ids must be unique; a row repeated as a whole counts as one document.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    cut = rows.join(_spans_by_document(docs, id_column, text_column), "id", "left").select("id", _cut("text", "spans").alias("cut"))
    return cut.select(F.col("id").alias(id_column), "cut.*")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The table with :func:`remove_repeats` applied to its texts, all other columns as they were.

    A character at the edge of a cut goes too if only some of its bytes are
    left. Null texts stay null.
    """
    text = F.col(f"row.`{text_column}`")
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_column}`").alias("id"))
    cut = rows.join(_spans_by_document(docs, id_column, text_column), "id", "left")
    whole = F.arrow_udf(_whole_characters, "string")(text.cast("string"), "spans")
    return cut.select("row", F.when(F.col("spans").isNotNull(), whole).otherwise(text).alias("left")).select(
        *[F.col("left").alias(name) if name == text_column else F.col(f"row.`{name}`") for name in docs.columns]
    )
