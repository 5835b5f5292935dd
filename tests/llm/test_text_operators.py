"""Text operators against brute force, exact round trips and the tokenizer libraries themselves.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import json
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import byte_bpe, chat_format, html_text, language_id, packing, token_counts
from tallyflow.llm import near_duplicates as near
from tallyflow.llm import substring_dedup as repeats
from tallyflow.llm.pieces import PieceTable, piece_text, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Hello, world.  Two  spaces\n\n and\ttabs.", "it's we'll THEY'VE 1234 5.6",
    "x" * 5000, "é́ café 你好 \U0001f600!", "<|endoftext|> in text<|endoftext|>", "a\x1cb \x85 c  d",
    "aaaa aaaaaaa aaa", "the the the the " * 300, "dup", "dup", "word. word, word", "ǅ ß İstanbul", "ADRESİ, adresi, İ. ½, ²,",
]


def documents(spark, texts, **more):
    """A table of texts with clashing extra columns."""
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, n_tokens int")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS)


def library_ids(name, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packing_covers_each_token_once_in_binary_lengths(odd):
    pieces = {}
    rows = packing.pack_documents(odd).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length <= 1024 and row.length & (row.length - 1) == 0 and row.offset == 0
        assert row.start == len(pieces.setdefault(row.doc_id, []))
        pieces[row.doc_id] += ids
    assert [pieces[k] for k in range(len(ODD_TEXTS))] == [ids + [0] for ids in library_ids("byte_bpe_50k.json", ODD_TEXTS)]
    assert len({row.sequence_id for row in rows}) == len(rows)


def test_only_letters_have_a_language(spark):
    texts = ["² ½ ① Ⅷ 12 _", "², a"] + ["ka lo mi"] * 5
    docs = spark.createDataFrame([(k, text, "x" if k > 1 else None) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found] == ["und"] + ["x"] * 6
    assert language_id.identify_languages(docs.where("doc_id < 0"), language_id.fit_languages(docs.where("doc_id < 0"))).collect() == []


def test_token_counts_equal_the_library(odd):
    got = {row.doc_id: row for row in token_counts.count_tokens(odd, limit=100).collect()}
    for k, ids in enumerate(library_ids("word_bpe_49k.json", ODD_TEXTS)):
        assert (got[k].n_tokens, got[k].n_bytes, got[k].over_limit) == (len(ids), len((ODD_TEXTS[k] or "").encode()), len(ids) > 100)


def test_frequent_words_come_from_all_documents(spark):
    docs = spark.range(4000).selectExpr("concat('w', id, ' w', id) AS text")
    assert set(token_counts.frequent_lengths(docs, "word_bpe_49k.json")) == {f"w{k}" for k in range(4000)}
    assert token_counts.frequent_lengths(docs.where("text IS NULL"), "word_bpe_49k.json") == {}


def test_merge_replay_equals_the_library_and_decodes_back(spark, odd):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(odd).withColumn("bytes", byte_bpe.decode_ids(F.col("token_ids")))
    for row in encoded.collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert list(row.token_ids) == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_merge_order_within_a_word(tmp_path):
    """A merge that makes an earlier token possible is followed by that token first."""
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"abc", b"ab", b"aa", b"aaa"]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {k}\n" for k, t in enumerate(tokens)))
    import tiktoken

    ranks = byte_bpe.read_ranks(str(path))
    library = tiktoken.Encoding("small", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    assert [x.tolist() for x in byte_bpe.MergeReplay(ranks).encode([w.encode() for w in words])] == [library.encode_ordinary(w) for w in words]


def test_piece_table_forgets_without_changing_results():
    table = PieceTable(lambda pieces: [[piece_text(p)] for p in pieces], limit=3)
    for text in ["a b. c, d", "d c b a", "b. b.\ne", None, "f  g h\n\ni a ", "\ta b"]:
        assert "".join(p for part in table.of([text])[0] for p in part) == (text or "")


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"one": ["ka", "lo", "mi"], "two": ["str", "ech", "ung"], "three": ["eau", "oi", "que"]}

    def text(language, words):
        return " ".join("".join(rng.choice(syllables[language]) for _ in range(3)) for _ in range(words))

    rows = [(text(language, 40), language) for language in syllables for _ in range(30)]
    model = language_id.fit_languages(spark.createDataFrame(rows + [(None, "one"), ("x", None)], "text string, lang string"))
    texts = [text(language, 15) for language in syllables for _ in range(10)] + [None, "", "123 %%"]
    found = {r.doc_id: r for r in language_id.identify_languages(documents(spark, texts), model).collect()}
    assert [found[k].lang_pred for k in range(33)] == [language for language in syllables for _ in range(10)] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_codewords_correct_single_errors():
    for languages in (3, 4, 7, 20):
        codes = language_id.codewords(languages)
        apart = [(codes[a] != codes[b]).sum() for a in range(languages) for b in range(a)]
        assert min(apart) >= 3


def test_without_labels_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language_id.fit_languages(empty) is None
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, ["abc"]), None).collect()} == {"und"}


def covered(texts):
    """Brute force: which bytes a window of 100 that starts earlier too lies over."""
    seen, marks = set(), []
    for text in texts:
        data = (text or "").encode()
        mark = [False] * len(data)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                mark[at : at + 100] = [True] * 100
            seen.add(window)
        marks.append(mark)
    return marks


@pytest.mark.parametrize("crowd", [4000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    """With a low limit frequent anchors take the way by single windows."""
    monkeypatch.setattr(repeats, "ANCHOR_STRIPS", crowd)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(3)]
    texts = [" ".join([word(), rng.choice(passages)[rng.randint(0, 90) :], word(), rng.choice(passages)]) for _ in range(25)]
    texts += [None, "", "z" * 350, texts[0], texts[1][:99], texts[1][50:150], "é" * 120]
    got = {row.doc_id: row for row in repeats.remove_repeats(documents(spark, texts)).collect()}
    for k, mark in enumerate(covered(texts)):
        data = (texts[k] or "").encode()
        assert bytes(got[k].kept) == bytes(b for b, out in zip(data, mark) if not out)
        assert sum(x.end - x.start for x in got[k].removed) == sum(mark)
    kept = {row.doc_id: row for row in repeats.without_repeats(documents(spark, texts)).collect()}
    assert kept[25].text is None and kept[0].length == "clash"
    assert all((kept[k].text or "").encode() == bytes(got[k].kept) for k in range(25))


def test_cuts_take_only_the_characters_at_their_edges(spark):
    """The passage's neighbours share a byte with it: c2 a9 and c3 a9 before, c3 83 and c3 a9 after."""
    passage = " ".join(f"word{k}" for k in range(30))
    texts = [f"é{passage}é", f"made up \ufffd text ©{passage}Ã and \ufffd more"]
    left = {row.doc_id: row.text for row in repeats.without_repeats(documents(spark, texts)).collect()}
    assert left == {0: texts[0], 1: "made up \ufffd text  and \ufffd more"}


def test_run_length_index_matches_all_pairs():
    texts = [b"banana bandana", b"a banana", b"bandana", b"xyz", b"bandana"]
    index = repeats.RunLengthIndex(texts)
    joined = [text[k:] for text in texts for k in range(len(text) + 1)]
    order = [joined[k] for k in index.order]
    common = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(order, order[1:])]
    assert index.matching_statistics()[index.order].tolist() == common
    assert len(index.run_positions) < index.size


def linked_groups(texts, words):
    """Brute force: the smallest document of each group, over all pairs."""
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group, [len(x) for x in sets]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, words):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "One", "one", "two words", "TWO  words"]
    for _ in range(4):
        base = [rng.choice(vocabulary) for _ in range(150)]
        for edits in (0, 0, 1, 2, 3, 5, 8, 12, 15, 20, 30):
            copy = list(base)
            for at in rng.sample(range(150), edits):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    group, sizes = linked_groups(texts, words)
    docs = documents(spark, texts).union(spark.createDataFrame([(None, texts[-1], "", 0)], "doc_id long, text string, length string, n_tokens int"))
    rows = near.near_duplicates(docs, words).collect()
    got = {row.doc_id: row for row in rows}
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].n_shingles for k in range(len(texts))] == sizes
    assert [got[k].kept for k in range(len(texts))] == [k == x for k, x in enumerate(group)]
    assert got[None].kept and got[None].component_id is None


def test_operators_accept_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert packing.pack_documents(empty).count() == 0
    assert token_counts.count_tokens(empty).count() == 0
    assert byte_bpe.encode_texts(empty).count() == 0
    assert near.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert html_text.extract_text(empty, "doc_id", "text").count() == 0


@pytest.mark.parametrize("record, turns", [
    ({"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": "u"}]}, [("system", "s"), ("user", "u")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]}, [("user", "a"), ("assistant", "")]),
    ({"prompt": "p", "completion": "c", "score": 3}, [("user", "p"), ("assistant", "c")]),
    ({"instruction": "i", "input": "x", "output": "o"}, [("user", "i"), ("user", "x"), ("assistant", "o")]),
    ({"messages": []}, []),
    ({"other": 1}, None),
])
def test_layouts_are_recognised_by_their_paths(record, turns):
    assert chat_format.canonical_turns(record)[1] == turns


def test_formatted_chats_can_be_read_back(spark):
    texts = ["", "plain", "<|turn|>user\nx<|end|>\n", "</s>[INST] ok [/INST]", "<\\|end|> [\\\\INST] <\\", "a\nb"]
    turns = [("assistant" if k % 2 else "user\n<|line|>", text) for k, text in enumerate(texts)]
    formatted, spans = chat_format.format_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == texts[1::2]
    records = [(1, json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]})), (2, None), (3, "{broken"), (3, "[1]")]
    rows = chat_format.format_chats(spark.createDataFrame(records, "id long, record string")).collect()
    assert rows[0].formatted == formatted and [r.formatted for r in rows[1:]] == [None] * 3


def test_page_text_keeps_the_layout():
    page = """<!doctype html><title>no</title><style>p{}</style><h1>Head &amp; tail</h1><p>One<b> bold<p>Two<br>lines
      <ul><li>a<li>b<ol><li>x<li>y</ol></ul><!-- no --><div hidden>no</div><span style="display: none">no</span>
      <table><tr><th>Name<th>n<tr><td>long name<td>7</table><pre>  a\n b</pre><script>if (a < b) no()</script>end < 5"""
    assert html_text.page_text(page) == (
        "Head & tail\n\nOne bold\n\nTwo\nlines\n\n- a\n- b\n\n  1. x\n  2. y\n\nName       n\nlong name  7\n\n  a\n b\n\nend < 5"
    )


@pytest.mark.parametrize("page, text", [
    ("<ul><li><p>one</p><p>two</p><li><p>three</ul>", "- one\n\n  two\n- three"),
    ("<a title=don't href=x>link</a> it's", "link it's"), ("<p>a<br><br>b<br></p>c", "a\n\nb\n\nc"),
    ("<pre>\na\n\n\n  b\n</pre>", "a\n\n\n  b"), ("<pre>a<br><br>b</pre>", "a\n\nb"),
    ("<table><tr><td colspan=2>wide heading<td>x<tr><td>a<td>b<td>c</table>", "wide heading  x\na  b  c"),
    ("<table><tr><td>aaaa<td>b<td>c<tr><td colspan='2'>ab<td>d</table>", "aaaa  b  c\nab       d"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p></div>", "yes"),
    ("<div hidden>no<p style='visibility: visible'>no</p></div>yes", "yes"), ("a<b", "a"), ("x < y and <!-- never closed", "x < y and"),
])
def test_common_layouts(page, text):
    assert html_text.page_text(page) == text


@pytest.mark.parametrize("page", ["<div>" * 8000 + "<p>x" * 8000, "<a " * 50_000, "<a x='" * 50_001, "<p><b>" * 20_000, "<li>x<ul>" * 300])
def test_time_grows_with_the_page_alone(page):
    start = time.process_time()
    html_text.page_text(page)
    assert time.process_time() - start < 3


@pytest.mark.parametrize("page", ["<", "</p></div>", "<table><td>x", "<div>" * 20000 + "x", "<a href='x>y", "<!--", "&#xffffffff;", "<script>"])
def test_broken_pages_do_not_fail(page):
    assert isinstance(html_text.page_text(page), str)


@pytest.mark.parametrize("start", ["<body>", "<p>", "<img src=x>", "", "<foo>", "<template><p>no</template><div>"])
def test_a_head_without_end_tag_ends_where_the_body_begins(start):
    page = f"<html><head><meta charset=utf-8>\n<title>no</title><script>no</script>\n{start}Shown<p>Too"
    assert html_text.page_text(page) == "Shown\n\nToo"


@pytest.mark.parametrize("attributes, shown", [
    ('title="a hidden gem"', True), ('class="nav hidden md:flex"', True), ("data-hidden=1 aria-hidden=true", True),
    ('style="backface-visibility: hidden"', True), ('style="overflow: hidden !important"', True),
    ('title="display: none"', True), ("style='display: none; display: block'", True), ("class = hidden", True),
    ("hidden", False), ('class="a"HIDDEN=""', False), ("id=x hidden/", False), ("style=display:none", False),
    ('style="color: red; Display : NONE !important; display: block"', False), ("style='visibility:hidden'", False),
    ('style="background: url(a;b:c); /* ; */ display: none"', False),
])
def test_only_hiding_attributes_hide(attributes, shown):
    assert html_text.page_text(f"<body {attributes}><p>Text</body>") == ("Text" if shown else "")
