"""Document manifests, tight packing and spelling variants against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import bin_packing, merkle, spelling_variants
from tallyflow.llm.pieces import tokenizer_file

ODD_TEXTS = [
    None, "", " ", "a", "Hello, world.  Two  spaces\n\n and\ttabs.", "it's we'll THEY'VE 1234 5.6", "x" * 5000,
    "é́ café 你好 \U0001f600!", "<|endoftext|> in text<|endoftext|>", "a\x1cb \x85 c  d", "dup", "dup", "the the " * 3000,
]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, position string, size int, digest string, part int"


def documents(spark, rows):
    """Documents with extra columns whose names clash with those that the operators use inside."""
    return spark.createDataFrame([(*row, "clash", 1, "clash", 1) for row in rows], DOCUMENTS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The last node and, for each leaf, its siblings level by level as (before, after)."""
    nodes, paths, above = digests, [[] for _ in digests], list(range(len(digests)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            run = nodes[at - at % 8 : at - at % 8 + 8]
            paths[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        above = [at // 8 for at in above]
    return nodes[0], paths


def plain_manifest(rows):
    def leaf(doc_id, text, lang, source, n_chars):
        values = (doc_id, source, lang, n_chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(*row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([found[2] for found in sorted(groups[name])]) for name in names]
    root, upper = plain_tree([top for top, _ in trees])
    return [
        (doc_id if known else None, digest, top, root, tuple(path + rest))
        for name, (top, paths), rest in zip(names, trees, upper)
        for (known, doc_id, digest), path in zip(sorted(groups[name]), paths)
    ]


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(ODD_TEXTS), "en", "made up", 3) for k in range(600)]
    rows += [(k, "é", rng.choice([None, "", "fr", "é", "de"]), None, None) for k in range(600, 690)]
    rows += [(7, "again", "fr", None, 1), (7, "again", "fr", None, 1), (None, None, None, None, None), (None, "x", "xx", "", 0)]
    rows += [(1000 + k, "one of many", f"lang {k}", "made up", 1) for k in range(70)]
    rng.shuffle(rows)
    docs = documents(spark, rows)
    made = merkle.build_manifest(docs, carried={"copy": merkle.leaf_digest(*map(F.col, merkle.DOCUMENT_COLUMNS[:4]), F.lower("text"))})
    made = made.withColumns({"folded": merkle.fold_path(F.col("leaf"), F.col("path")), "changed": merkle.fold_path(F.col("copy"), F.col("path"))})
    found = made.withColumn("proof", merkle.path_digest(F.col("path"))).collect()
    want = plain_manifest(rows)
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == Counter(want)
    assert all(r.folded == r.root and (r.changed == r.root) == (r.copy == r.leaf) for r in found)
    assert all(r.proof == sha("".join(before + after for before, after in r.path)) for r in found)


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_manifest_of_few_documents(spark, count):
    rows = [(k, "text", "en", "made up", 4) for k in range(count)]
    found = merkle.build_manifest(documents(spark, rows)).collect()
    want = plain_manifest(rows) if rows else []
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == Counter(want)


def test_fullest_combination_is_as_full_as_any():
    rng = random.Random(2)
    for _ in range(200):
        pieces = [rng.randint(1, 20) for _ in range(8)]
        used = bin_packing.fullest_combination(Counter(pieces), 20)
        assert all(n <= pieces.count(length) for length, n in used.items()) and max(pieces) in used
        rest = list(pieces)
        rest.remove(max(pieces))
        sums = {0}
        for piece in rest:
            sums |= {piece + x for x in sums}
        assert sum(length * n for length, n in used.items()) == max(pieces) + max(x for x in sums if x + max(pieces) <= 20)


def test_plan_places_all_pieces_close_to_the_least_number_of_sequences():
    rng = random.Random(3)
    pieces = Counter(min(1024, max(1, int(rng.lognormvariate(5, 1)))) for _ in range(20_000))
    plan = bin_packing.plan_sequences(pieces, 1024)
    placed = Counter()
    for used, times in plan:
        assert sum(length * n for length, n in used.items()) <= 1024
        placed.update({length: n * times for length, n in used.items()})
    assert placed == pieces
    least = sum(length * n for length, n in pieces.items()) / 1024
    assert sum(times for _, times in plan) <= 1.002 * least + 1


@pytest.mark.parametrize("limit", [1, 7, 1024])
def test_tight_packing_keeps_all_tokens_in_gapless_sequences(spark, limit):
    from tokenizers import Tokenizer

    docs = documents(spark, [(k % 12 if k else None, text, "en", None, None) for k, text in enumerate(ODD_TEXTS)])
    rows = bin_packing.pack_tightly(docs, limit=limit).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length <= limit
        pieces[row.doc_id].append((row.start, row.piece, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= limit
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for k, text in enumerate(ODD_TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        found = sorted(pieces[k % 12 if k else None])
        if k not in (0, 12):
            assert [piece for _, piece, _ in found] == list(range(len(found)))
            assert [x for _, _, ids in found for x in ids] == want
            assert len(found) == -(-len(want) // limit) and all(len(ids) == limit for _, _, ids in found[1:])


def test_packing_nothing_gives_nothing(spark):
    assert bin_packing.pack_tightly(documents(spark, [])).collect() == []


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[other], other) for other in counts if near(word, other))
        if close and -close[0][0] >= 5 * n:
            forms[word] = close[0][1]
        rows[word] = (n, len(close), -close[0][0] if word in forms else None)
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(word, forms.get(word), root(word), *row) for word, row in rows.items()}


@pytest.mark.parametrize("filter_words", [1 << 24, 100])
def test_variants_equal_comparing_all_words(spark, filter_words):
    rng = random.Random(6)
    letters = "abcdeÀÿ"
    bases = ["".join(rng.choice(letters[:3]) for _ in range(rng.randint(6, 8))) for _ in range(60)] + ["a" * 90, "a" * 64, "ab" * 32]
    counts = {}
    for base in bases:
        word, n = base, rng.choice([5, 200, 5000, 5000, 40_000])
        for _ in range(6):
            counts.setdefault(word, n)
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1 :]])
            n = max(5, rng.choice([n // 5, n // 6, n]))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.group_variants(words, filter_words=filter_words).collect()
    want = plain_variants(counts)
    assert len(found) == len(want) and {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    assert any(r.root not in (r.word, r.form) for r in found)


def test_vocabulary_holds_long_and_frequent_words(spark):
    docs = documents(spark, [(k, text, None, None, None) for k, text in enumerate(
        ["Straße STRASSE straßen×l, short", None, "", "straßE-strasse", "ÉTUDES Études " * 3, "x" * 100_000, "Strasse\nstrasse strassE", "études"])])
    words = spelling_variants.vocabulary(spelling_variants.word_runs(docs), occurrences=2)
    got = {row.word: row.n for row in words.collect()}
    assert got == {"straße": 2, "strasse": 5, "Études": 6}


def test_no_words_have_no_variants(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
