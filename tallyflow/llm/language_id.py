"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, over
hashed byte trigrams, says which half of the languages a text looks like. The
answers are compared with all codewords, each bit weighted by how reliable its
classifier proved, so a few wrong bits do not change the language. A text that
lies about as near to two codewords is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import ARRAY_BYTES, id_type, map_texts

BUCKET_BITS = 16
ROWS_PER_LANGUAGE = 1_000
UNKNOWN = "und"
# A text whose best codeword leads by less than this share is ambiguous.
LEAST_LEAD = 0.1


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; any two rows differ in at least half of the bits, less one.

    The rows are those of a Hadamard matrix of twice the size needed, without
    the first column, which is the same for all, and without columns that
    do not tell the given languages apart.
    """
    matrix = np.array([[1]])
    while len(matrix) < 2 * languages:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    rows = matrix[:languages]
    return rows[:, np.abs(rows.sum(axis=0)) < languages] if languages > 1 else rows[:, :1]


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-cased UTF-8 bytes of all texts in a row, and where each text starts."""
    encoded = [text.lower().encode() + b"\0\0" for text in texts]
    starts = np.cumsum([0, *map(len, encoded)])[:-1]
    data = np.frombuffer(b"".join(encoded) + b"\0\0", dtype=np.uint8).astype(np.uint32)
    joined = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), starts


@dataclass
class LanguageModel:
    """Languages, their codewords, and for each bit its trigram weights and its reliability."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        """For each text and bit the mean evidence per trigram, positive for +1."""
        buckets, starts = trigram_buckets(texts)
        sizes = np.diff([*starts, len(buckets)])
        return np.stack([np.add.reduceat(w[buckets], starts) / sizes for w in self.weights], axis=1)

    def decode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest codeword of each text, its share (0 to 1) and its lead over the second."""
        agreement = self.margins(texts)[:, None, :] * self.codes[None] * 20
        loss = (np.logaddexp(0, -agreement) * self.reliability).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        return share.argmax(axis=1), ranked[:, -1], lead


def fit_languages(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel | None:
    """Learn a model from labelled texts, or None if there are none.

    About ``rows_per_language`` rows of each language are used, chosen by a
    hash of the text; this bounds what is fitted and held by the driver.
    """
    rows = labelled.select(
        F.col(f"`{text_column}`").cast("string").alias("text"), F.col(f"`{language_column}`").alias("lang")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    place = {language: k for k, language in enumerate(languages)}
    share = F.coalesce(*[
        F.when(F.col("lang") == language, F.lit(min(1.0, rows_per_language / n))) for language, n in counts.items()
    ])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), 1 << BUCKET_BITS))
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(trigram_buckets([text])[0], minlength=1 << BUCKET_BITS)
                sums[place[language]] += found / found.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(languages)), pa.int32()), pa.array([x.tobytes() for x in sums], pa.binary())],
            names=["place", "sums"],
        )

    sums = np.zeros((len(languages), 1 << BUCKET_BITS))
    for row in chosen.mapInArrow(count, "place int, sums binary").toLocalIterator():
        sums[row["place"]] += np.frombuffer(row["sums"])
    each = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)  # languages weigh alike, however many rows each has
    codes = codewords(len(languages))
    smooth = 0.1 / (1 << BUCKET_BITS)
    weights = np.stack([
        np.log((each[code > 0].mean(axis=0) if (code > 0).any() else 0) + smooth)
        - np.log((each[code < 0].mean(axis=0) if (code < 0).any() else 0) + smooth)
        for code in codes.T
    ]).astype(np.float32)
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(codes.shape[1]), 0
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                right += model.margins([text])[0] * codes[place[language]] > 0
                seen += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([seen], pa.int64()), pa.array([right.tobytes()], pa.binary())], names=["seen", "right"]
        )

    judged = chosen.mapInArrow(judge, "seen long, right binary").collect()
    right = sum(np.frombuffer(row["right"]) for row in judged) / max(1, sum(row["seen"] for row in judged))
    model.reliability = np.clip(2 * right - 1, 0.05, 1.0)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``. A
    text that is null or has no letters is ``und`` with score 0, and so is
    every text if there is no model. Every row gives one row, null and
    repeated ids included; equal texts get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        languages, scores, ambiguous = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        lettered = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))] if found else []
        if lettered:
            best, share, lead = found.decode([texts[k] for k in lettered])
            for k, b, s, gap in zip(lettered, best, share, lead):
                languages[k], scores[k], ambiguous[k] = found.languages[b], float(s), bool(gap < LEAST_LEAD)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(ambiguous, pa.bool_())],
            names=[id_column, "lang_pred", "score", "ambiguous"],
        )

    schema = f"`{id_column}` {id_type(docs, id_column)}, lang_pred string, score double, ambiguous boolean"
    return map_texts(docs, work, schema, id_column, text_column, ARRAY_BYTES)
