"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A document's word shingles give a signature of 60 symbols of 16 bits. It is
split into 10 chunks of 6 symbols. If two signatures differ in fewer than 20
symbols, some chunk differs in one symbol at most, so both documents own an
equal key among the chunk's symbols with one left out. Two documents that
share 80 % of their shingles miss each other once in some 40,000 cases. Links
are confirmed on the full shingle sets.

Documents with equal sets count as one from the start. The others are compared
in three steps, none of which lists the pairs of a large group:

1. Each document with a few hubs, the smallest documents of the keys it shares.
   This joins almost all of a large group.
2. Documents that share a key with such a group but are outside it with all of
   its members and with each other, in blocks; only links that join two groups
   leave a task.
3. What shares a key without such a group pair by pair, as far as the
   signatures' distance allows a link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import ARRAY_BYTES, id_type, map_texts
from tallyflow.llm.components import connected_components
from tallyflow.session import broadcast_if_small, reliable_checkpoint

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
CHUNKS = 10
CHUNK_SYMBOLS = 6
# Hubs that a document is compared with before anything else.
HUBS = 2
# Documents on either side of a comparison in blocks.
BLOCK_DOCUMENTS = 1024


def farthest_bits(percent: int) -> int:
    """The distance in bits between two signatures beyond which a link has a chance below about 1 in 10,000."""
    share = percent / 100
    symbols = CHUNKS * CHUNK_SYMBOLS
    differing = symbols * (1 - share) + 4 * math.sqrt(symbols * share * (1 - share))
    return math.ceil(8 * differing + 3 * math.sqrt(4 * differing))  # half of a differing symbol's 16 bits agree


_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _fold(columns: list[np.ndarray], start: int) -> np.ndarray:
    """One 64-bit hash of several columns of numbers, in order."""
    folded = np.full(columns[0].shape, start, dtype=np.uint64)
    for column in columns:
        folded = (folded ^ column) * _STEP
        folded ^= folded >> np.uint64(29)
    return folded


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text with fewer words is one shingle; one without words has none.
    """
    split = [text.encode().lower().split() if text else [] for text in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [word for part in split for word in part]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype=np.uint64)
    runs = len(hashes) - words + 1
    rolled = _fold([hashes[k : k + runs] for k in range(words)], words) if runs > 0 else hashes
    sets, start = [], 0
    for part in split:
        n = len(part)
        if n >= words:
            sets.append(np.unique(rolled[start : start + n - words + 1]))
        else:
            sets.append(_fold([hashes[k : k + 1] for k in range(start, start + n)], n) if n else hashes[:0])
        start += n
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit MinHash symbols for each of the sets, none of which is empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    return np.stack(
        [np.minimum.reduceat((values ^ mask) * factor, starts).astype(np.uint16) for factor, mask in zip(_FACTORS, _MASKS)],
        axis=1,
    )


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """For each signature its keys: every chunk with each of its symbols left out once."""
    wide = symbols.astype(np.uint64)
    keys = []
    for chunk in range(CHUNKS):
        columns = range(chunk * CHUNK_SYMBOLS, (chunk + 1) * CHUNK_SYMBOLS)
        keys += [_fold([wide[:, k] for k in columns if k != out], out + 1) for out in columns]
    return np.stack(keys, axis=1)


def _sketches(docs: DataFrame, words: int, kind: str, id_column: str, text_column: str) -> DataFrame:
    """Per row its set's size, a digest of the set, and the signature."""

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(texts, words)
        filled = [k for k, found in enumerate(sets) if len(found)]
        digests: list[bytes | None] = [None] * len(sets)
        symbols: list[np.ndarray | None] = [None] * len(sets)
        for k, row in zip(filled, signatures([sets[k] for k in filled]) if filled else ()):
            digests[k], symbols[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest(), row.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(symbols, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "same", "symbols"],
        )

    schema = f"id {kind}, n_shingles long, same binary, symbols array<long>"
    return map_texts(docs, work, schema, id_column, text_column, ARRAY_BYTES)


def _keys(classes: DataFrame, kind: str) -> DataFrame:
    """A row for each key of each class of equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                symbols = batch.column(1).flatten().to_numpy().view(np.uint16)
                keys = chunk_keys(symbols.reshape(batch.num_rows, -1))
                rows = pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(rows)], names=["key", "id"]
                )

    return classes.select("id", "symbols").mapInArrow(run, f"key long, id {kind}")


def _sets(docs: DataFrame, words: int, kind: str, id_column: str, text_column: str) -> DataFrame:
    """Each row's id and shingle set."""

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        sets = [found.view(np.int64) for found in shingle_sets(texts, words)]
        yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return map_texts(docs, work, f"id {kind}, shingles array<long>", id_column, text_column, ARRAY_BYTES)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)
    return pairs.join(one, "a").join(two, "b").where(similar).select("a", "b")


def _outsiders_linked(
    outside: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, kind: str
) -> DataFrame:
    """Links (a, b) that join documents outside a group (target) to it or to each other.

    ``outside`` has id, component and target. Both sides are dealt into
    blocks, and every two blocks of a target meet in one task. Documents that
    a task knows to be joined already are not compared again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, members, labels, flat, joined = None, [], [], [], None, {}
        for batch in batches:
            a, b = [], []
            shingles, ends = batch.column(6).flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(batch.column(6)).to_pylist()])
            for row, (target, one, two, partner, component, id_) in enumerate(zip(*(column.to_pylist() for column in batch.columns[:6]))):
                if (target, one, two) != now:
                    now, ids, members, labels, flat, joined = (target, one, two), [], [], [], None, {}
                own = shingles[ends[row] : ends[row + 1]].view(np.uint64)
                if not partner:
                    ids.append(id_)
                    members.append(own)
                    labels.append(component)
                    continue
                if not ids:
                    continue
                if flat is None:
                    sizes, labels = np.array([len(x) for x in members]), np.array(labels)
                    flat, starts = np.concatenate(members), np.cumsum(sizes) - sizes
                while component in joined:
                    component = joined[component]
                apart = labels != component
                if not apart.any():
                    continue
                place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                common = np.add.reduceat(own[place] == flat, starts, dtype=np.int64)
                close = apart & (100 * common >= percent * (sizes + len(own) - common))
                for member in np.flatnonzero(close):
                    if (old := labels[member]) != component:
                        a.append(ids[member])
                        b.append(id_)
                        joined[old.item()] = component
                        labels[labels == old] = component
            yield pa.RecordBatch.from_arrays([pa.array(a, batch.column(5).type), pa.array(b, batch.column(5).type)], names=["a", "b"])

    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("target").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias(name))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = groups.select("id", "component", F.col("component").alias("target")).join(outside.select("target").distinct(), "target", "left_semi")
    partners = members.unionByName(outside)
    sizes = parts(partners, "ones").join(parts(outside, "twos"), "target")
    columns = ["target", "one", "two", "partner", "component", "id"]
    one, two = F.pmod(F.xxhash64("id"), "ones"), F.pmod(F.xxhash64("id"), "twos")
    inside = partners.join(sizes, "target").withColumns({"one": one, "partner": F.lit(True)}).withColumn("two", every("twos"))
    beside = outside.join(sizes, "target").withColumns({"two": two, "partner": F.lit(False)}).withColumn("one", every("ones"))
    dealt = beside.select(columns).union(inside.select(columns)).join(sets, "id").repartition("target", "one", "two")
    ordered = dealt.sortWithinPartitions("target", "one", "two", "partner").select(*columns, "shingles")
    return ordered.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns for each row the id, ``n_shingles``, ``component_id`` (the smallest
    id that can be reached over links, itself included) and ``kept`` (whether
    the row has that id). Null texts and texts without words have no shingles
    and link with nothing; neither do rows with a null id, which are kept.
    Rows that repeat an id are versions of one document and share its group.
    """
    kind = id_type(docs, id_column)
    sketches = reliable_checkpoint(_sketches(docs, words, kind, id_column, text_column))
    linked = sketches.where("id IS NOT NULL AND same IS NOT NULL")
    classes = linked.groupBy("same").agg(F.min(F.struct("id", "n_shingles", "symbols")).alias("first")).select("same", "first.*")
    keys = _keys(classes, kind)
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    shared = reliable_checkpoint(keys.join(hubs.select("key", "hub"), "key"))

    wanted = broadcast_if_small(shared.select("id").distinct())
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).join(wanted, "id", "left_semi")
    sets = reliable_checkpoint(_sets(texts, words, kind, "id", "text"))
    nearest = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    to_hubs = (
        shared.where("id != hub").groupBy(F.col("id").alias("a"), F.col("hub").alias("b")).count()
        .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= HUBS).select("a", "b")
    )
    links = reliable_checkpoint(_confirmed(to_hubs, sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "id")

    placed = shared.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"), F.col("component").alias("group"))
    apart = placed.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.mode("group").alias("target")
    ).where("least < most").select("key", "target")
    left = reliable_checkpoint(placed.join(apart, "key").where("target IS NULL OR component != target"))
    outside = left.where("target IS NOT NULL").select("id", "component", "target").distinct()
    more = reliable_checkpoint(_outsiders_linked(outside, groups, sets, percent, kind))

    signed = left.where("target IS NULL").join(classes.select("id", "n_shingles", "symbols"), "id")
    one = signed.select("key", F.col("id").alias("a"), F.col("component").alias("own"), F.col("n_shingles").alias("size_a"), F.col("symbols").alias("bits_a"))
    two = signed.select("key", F.col("id").alias("b"), F.col("component").alias("other"), F.col("n_shingles").alias("size_b"), F.col("symbols").alias("bits_b"))
    distance = sum((F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(CHUNKS * CHUNK_SYMBOLS // 4)), F.lit(0))
    near = (distance <= farthest_bits(percent)) & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    pairs = one.join(two, (one["key"] == two["key"]) & (F.col("own") < F.col("other")) & near).select("a", "b").distinct()
    rest = _confirmed(pairs, sets, percent)
    groups = connected_components(links.union(more).union(rest)).withColumnRenamed("node", "first")

    found = (
        sketches.join(classes.select("same", F.col("id").alias("first")), "same", "left")
        .join(groups, "first", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    )
    return found.select(
        F.col("id").alias(id_column), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
