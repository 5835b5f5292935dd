"""From raw documents to training sequences, in four stages.

Each stage reads what the one before it wrote and decides on all of it:
documents without a recognisable language go, near-duplicates are reduced to
one document each, passages that repeat across documents are cut, and what is
left is packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.language_id import UNKNOWN, fit_languages, identify_languages
from tallyflow.llm.near_duplicates import near_duplicates
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.substring_dedup import without_repeats
from tallyflow.session import broadcast_if_small, checkpoint_root, reliable_checkpoint


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not listed; those with a null id stay."""
    return docs.join(broadcast_if_small(reliable_checkpoint(rejected.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; learns from the labelled ones.

    Those are documents without letters, and those that look about as much like
    one language as like another.
    """
    found = identify_languages(docs, fit_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | F.col("ambiguous")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; every document stays, with what is left of its text."""
    left = without_repeats(docs)
    return left.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return pack_documents(docs)


STAGES = [
    ("language", identified),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; each result is stored and read back.

    Results go to a new folder inside the cluster's checkpoint folder.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
