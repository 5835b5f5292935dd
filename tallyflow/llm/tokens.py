"""Token ids of whole texts, from a rank file and the tiktoken library."""

from __future__ import annotations

import functools

import numpy as np

from tallyflow.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tallyflow.llm.pieces import tokenizer_file

# Stands for itself where a text holds it, with the id after the last rank.
END_OF_TEXT = "<|endoftext|>"


@functools.cache
def _encoding(path: str):
    import tiktoken

    ranks = read_ranks(path)
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(texts: list[str | None], ranks: str, tokenizer_dir: str | None = None) -> list[np.ndarray]:
    """The ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
    encode = _encoding(tokenizer_file(ranks, tokenizer_dir)).encode_to_numpy
    return [encode(text or "", allowed_special="all").astype("<u4", copy=False) for text in texts]
