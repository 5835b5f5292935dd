"""The operators applied to whole tables in a folder; each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (
    bin_packing,
    byte_bpe,
    html_text,
    language_id,
    metric_search,
    near_duplicates,
    packing,
    substring_dedup,
    token_counts,
    vector_duplicates,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences of binary length, with a checksum per piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that the model has not seen, for measuring it.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth vector among all others.

    Components are scaled by 64 and rounded down, so that scores are whole numbers.
    """
    given = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = given.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    scaled = finite.select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("embedding"))
    return metric_search.highest_inner_products(scaled.where("vec_id % 20 = 0"), scaled)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that point almost the same way, and which one of each to keep."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut out."""
    cut = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def tightly_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into as few training sequences as possible, with a checksum per piece."""
    packed = bin_packing.pack_tightly(_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
