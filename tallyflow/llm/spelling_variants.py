"""Grouping of words that are spelling variants of more frequent ones.

Two words are near if one inserted, deleted or replaced letter separates them.
Each word's edits are generated where the word lies and looked up in Bloom
filters of the whole vocabulary, one filter per word length. Only edits that
a filter knows are shuffled, to a join with the vocabulary itself that drops
the filters' false positives.

A filter consists of blocks of 512 bits, and all bits of a word lie in one
block. It is built as an aggregate of bitmaps, and sent to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.session import reliable_checkpoint

# Runs of the letters of western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
TIMES_MORE_FREQUENT = 5

BITS_PER_WORD = 16
BITS_SET = 6
BLOCK_BITS = 512
# Spark's bitmaps hold so many bits each.
SEGMENT_BITS = 32768
# Words of this length or more share a filter.
LONGEST_SHARD = 64
# Words whose filters are sent to the executors at a time; they take 32 MB.
FILTER_WORDS = 1 << 24
WORDS_PER_TASK = 10_000
# Edits that are looked up together.
PROBES = 1 << 18


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = MIN_LETTERS) -> DataFrame:
    """Each run of at least ``least`` letters in each text, with A-Z in lower case, as ``word`` beside the id."""
    found = docs.select(
        F.col(f"`{id_column}`"), F.explode(F.regexp_extract_all(F.col(f"`{text_column}`").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word")
    )
    ascii_only = F.octet_length("word") == F.length("word")
    word = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", CAPITALS, SMALL))
    return found.where(F.length("word") >= least).select(id_column, word.alias("word"))


def vocabulary(words: DataFrame, least: int = MIN_LETTERS, occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """The distinct words that are long and frequent enough, with their number of occurrences ``n``."""
    counted = words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= occurrences)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _sign(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to its word's hash."""
    return _mix((places.astype(np.uint64) << np.uint64(21) | letters.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as rows of code points, and their places in the list."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join([words[k] for k in rows]).encode("utf-32-le"), dtype=np.uint32)
        yield rows, letters.reshape(len(rows), length)


def _bits(hashes: np.ndarray, blocks: int) -> Iterator[np.ndarray]:
    """The places in a filter of ``blocks`` blocks of each of a word's bits."""
    first, within = hashes % np.uint64(blocks) * np.uint64(BLOCK_BITS), _mix(hashes + np.uint64(1))
    for k in range(BITS_SET):
        yield (first + (within >> np.uint64(9 * k) & np.uint64(BLOCK_BITS - 1))).astype(np.int64)


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """The Bloom filter of each word length, as bytes."""
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    counts = {row["shard"]: row["count"] for row in words.groupBy(shard.alias("shard")).count().collect()}
    segments = {length: math.ceil(n * BITS_PER_WORD / SEGMENT_BITS) for length, n in counts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                length = min(letters.shape[1], LONGEST_SHARD)
                hashes = _sign(np.arange(letters.shape[1]), letters).sum(axis=1, dtype=np.uint64)
                for bits in _bits(hashes, segments[length] * SEGMENT_BITS // BLOCK_BITS):
                    yield pa.RecordBatch.from_arrays([pa.array([length] * len(bits), pa.int32()), pa.array(bits)], names=["length", "bit"])

    bits = words.select("word").mapInArrow(run, "length int, bit long")
    parts = bits.groupBy("length", F.floor(F.col("bit") / SEGMENT_BITS).alias("segment")).agg(
        F.bitmap_construct_agg(F.col("bit") % SEGMENT_BITS).alias("bitmap")
    )
    filters = {length: np.zeros(n * SEGMENT_BITS // 8, dtype=np.uint8) for length, n in segments.items()}
    for row in parts.toLocalIterator():
        start = row["segment"] * SEGMENT_BITS // 8
        filters[row["length"]][start : start + SEGMENT_BITS // 8] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return filters


def _known(hashes: np.ndarray, found: np.ndarray | None) -> np.ndarray:
    """Which of the hashes a filter may hold, as their places in the flat array."""
    kept = np.arange(hashes.size if found is not None else 0)
    if len(kept):
        hashes = hashes.ravel()
        for k, bits in enumerate(_bits(hashes, len(found) * 8 // BLOCK_BITS)):
            bits = bits[kept]
            kept = kept[found[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1]
    return kept


def edits_in_filters(words: list[str], alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Each word's place in the list with each of its edits that the filters may hold.

    Edits are words without one letter and words with one letter replaced by a
    later one. An insertion is the other word's deletion, and an earlier letter
    the other word's later one, so each near pair is found once.
    """
    for rows, letters in _by_length(words):
        count, length = letters.shape
        same, shorter = (filters.get(min(n, LONGEST_SHARD)) for n in (length, length - 1))
        places = np.arange(length)
        signs = _sign(places, letters)
        whole = signs.sum(axis=1, dtype=np.uint64)
        moved = _sign(np.maximum(places - 1, 0), letters)
        # letters before the deleted one stay, those after it move up by one
        without = np.cumsum(signs, axis=1) - signs + moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1)
        for at in _known(without, shorter):
            row, k = divmod(int(at), length)
            if k == 0 or letters[row, k] != letters[row, k - 1]:  # of equal neighbours only the first
                word = words[rows[row]]
                yield rows[row], word[:k] + word[k + 1 :]
        block = max(1, PROBES // (count * len(alphabet)))
        for start in range(0, length, block):
            part = places[start : start + block]
            other = _sign(part[:, None], alphabet[None, :])
            changed = (whole[:, None] - signs[:, part])[:, :, None] + other
            later = np.flatnonzero(alphabet > letters[:, part][:, :, None])
            for at in later[_known(changed.ravel()[later], same)]:
                row, k, letter = np.unravel_index(at, changed.shape)
                word, k = words[rows[row]], start + int(k)
                yield rows[row], word[:k] + chr(alphabet[letter]) + word[k + 1 :]


def near_pairs(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """All pairs of near words of a vocabulary (word, n), each once: word, n, other, other_n."""
    spark = words.sparkSession
    total = words.count()
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters if row["letter"]), dtype=np.uint32)
    dealt = words.repartition(max(1, math.ceil(total / WORDS_PER_TASK)), "word")
    passes, found = max(1, math.ceil(total / filter_words)), None
    for k in range(passes):
        held = spark.sparkContext.broadcast(_filters(words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k)))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    edits = list(edits_in_filters(part.column(0).to_pylist(), alphabet, held.value))
                    own = part.take(pa.array([row for row, _ in edits], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array([edit for _, edit in edits], pa.string())], names=["word", "n", "other"])

        probed = dealt.select("word", "n").mapInArrow(run, "word string, n long, other string")
        found = probed if found is None else found.union(probed)
    # an edit may be a false positive of several filters
    exact = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (found.distinct() if passes > 1 else found).join(exact, "other").select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """From each word that has a form to the last one that forms lead to; each pass doubles the reach."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = reliable_checkpoint(roots.join(further, "root", "left"))
        done = roots.where("next IS NOT NULL").isEmpty()
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))
        if done:
            return roots


def group_variants(words: DataFrame, times: int = TIMES_MORE_FREQUENT, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Lead each word of a vocabulary (word, n) to the more frequent word that it is a variant of.

    Returns word, ``form`` (its most frequent near word, the first in
    code-point order among equals, if that is at least ``times`` as frequent,
    else null), ``root`` (the last word that forms lead to, the word itself if
    it has none), ``n``, ``n_near`` (its near words) and ``form_n``.

    Words must be distinct, and not null or empty. An empty vocabulary gives no rows.
    """
    words = reliable_checkpoint(words.select("word", "n"))
    pairs = near_pairs(words, filter_words)
    sides: list[Column] = [
        F.struct(F.col(a).alias("word"), (-F.col(f"{b}_n" if b == "other" else "n")).alias("less"), F.col(b).alias("near"))
        for a, b in (("word", "other"), ("other", "word"))
    ]
    near = pairs.select(F.inline(F.array(*sides))).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best")
    )
    is_form = -F.col("best.less") >= times * F.col("n")
    found = reliable_checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
