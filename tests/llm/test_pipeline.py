"""The corpus pipeline on a few invented documents, with planted copies and a shared passage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_cut_the_rest(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(3, 9))) for _ in range(n))
    shared = text(60)
    texts = [text(80) for _ in range(12)] + [text(30) + " " + shared, text(30) + " " + shared, "12345 %%%", None]
    texts.append(texts[0] + " end")
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    got = {r.doc_id: r.text for r in left.collect()}
    assert set(got) == set(range(14))
    assert all(got[k] == texts[k] for k in range(13)) and shared not in got[13] and got[13].startswith(texts[13][:100])
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 14


def test_documents_as_near_to_one_language_as_to_another_go(spark):
    """Document 60 has nothing in common with any of the languages, document 61 has no letters."""
    syllables = {"one": ["ka", "lo", "mi"], "two": ["str", "ech", "ung"], "three": ["eau", "oi", "que"]}
    rng = random.Random(4)
    text = lambda language: " ".join("".join(rng.choice(syllables[language]) for _ in range(3)) for _ in range(30))
    rows = [(text(language), language) for language in syllables for _ in range(20)] + [("жщю" * 200, None), ("123", None)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.identified(spark, docs, "").collect()} == set(range(60))
