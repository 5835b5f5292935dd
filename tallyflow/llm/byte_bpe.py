"""Byte-level BPE encoding by replaying merges over many words at once, and decoding.

The new words of a slice of documents are laid out side by side. An inverted
index leads from each token that a neighbouring pair can make to the places
of such pairs. Tokens are made in rank order, all their places together, and
each merge looks only at the two neighbours it touches.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import SLICE_BYTES, id_type, map_texts
from tallyflow.llm.pieces import PieceTable, piece_text, tokenizer_file

# Where the vocabulary's tokens may not cross: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of words with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # All pairs of tokens that make a token, in the order of their keys.
        made = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        ]
        self.keys, self.made = np.array(sorted(made), dtype=np.int64).T.copy()
        # Tokens that can make one of a lower rank, which then comes first.
        parts = np.stack([self.keys >> 32, self.keys & 0xFFFFFFFF])
        self.early = set(parts[parts > self.made].tolist())

    def _make(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1; negative signs make none."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.made[found], -1)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """The token ids of each word; no word may be empty."""
        if not words:
            return []
        data = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        ids = self.single[data]
        ids[ends] = -1
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        pairs = np.append(self._make(ids[:-1], ids[1:]), -1)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            """Note under each token where pairs that make it begin."""
            at = at[pairs[at] >= 0]
            at = at[np.argsort(pairs[at], kind="stable")]
            tokens = pairs[at]
            cuts = np.flatnonzero(tokens[1:] != tokens[:-1]) + 1
            for token, part in zip(tokens[np.append(0, cuts)].tolist() if len(at) else (), np.split(at, cuts)):
                if token not in places:
                    places[token] = []
                    heapq.heappush(waiting, token)
                places[token].append(part)

        index(np.arange(len(ids)))
        while waiting:
            token = heapq.heappop(waiting)
            found = places.pop(token)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[pairs[at] == token]
            if len(at) > 1 and token in self.early:  # only the first place in each word, the others later
                first = np.append(True, np.diff(np.searchsorted(ends, at)) > 0)
                if not first.all():
                    places[token] = [at[~first]]
                    heapq.heappush(waiting, token)
                    at = at[first]
            elif len(at) > 1 and (joined := at[1:] == after[at[:-1]]).any():  # of overlapping pairs every second
                number = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.append(False, joined), 0, number))
                at = at[(number - start) % 2 == 0]
            second = after[at]
            ids[at], ids[second], pairs[second] = token, -2, -1
            after[at] = further = after[second]
            before[further] = at
            touched = np.concatenate([before[at], at])
            touched = touched[touched >= 0]
            pairs[touched] = self._make(ids[touched], ids[after[touched]])
            index(touched)
        kept = np.cumsum(ids >= 0)
        return np.split(ids[ids >= 0].astype(np.int32), kept[ends[:-1]])


@functools.cache
def _replay(path: str) -> MergeReplay:
    return MergeReplay(read_ranks(path))


@functools.cache
def _piece_table(path: str) -> PieceTable:
    def encode(pieces: list[str]) -> list[bytes]:
        split = [_SPLIT.findall(piece_text(piece)) for piece in pieces]
        words = list(set().union(*split))
        ids = dict(zip(words, (x.tobytes() for x in _replay(path).encode([word.encode() for word in words]))))
        return [b"".join([ids[word] for word in part]) for part in split]

    return PieceTable(encode, limit=200_000)


def encode_texts(
    docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The token ids of every text, as ``token_ids`` beside the document's id.

    Strings that look like special tokens are ordinary text. A null or empty
    text has no tokens. Every row gives one row, null and repeated ids included.
    """

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        found = [b"".join(x) for x in _piece_table(tokenizer_file(ranks, tokenizer_dir)).of(texts)]
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(pa.array(offsets), values)], names=[id_column, "token_ids"]
        )

    schema = f"`{id_column}` {id_type(docs, id_column)}, token_ids array<int>"
    return map_texts(docs, work, schema, id_column, text_column, SLICE_BYTES // 2)


def decode_ids(token_ids: Column, ranks: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None) -> Column:
    """The bytes that an array of token ids stands for; null for null."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        tokens = _replay(tokenizer_file(ranks, tokenizer_dir)).tokens
        texts: list[bytes | None] = []
        for ids in column:  # one document at a time, as Python's numbers take much more room than Arrow's
            texts.append(b"".join([tokens[x] for x in ids.values.to_numpy().tolist()]) if ids.is_valid else None)
        return pa.array(texts, pa.binary())

    return decode(token_ids)
