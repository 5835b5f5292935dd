"""Word-sized pieces of text whose encodings are remembered by each Python worker.

Tokenizers that split at white space give a text the tokens of its pieces,
one piece after the other. Natural text repeats its words, so most pieces are
answered from a table in the worker and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import Any

# A piece is a run of spaces and newlines with the word after it.
_PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# Other white space may belong to a token that crosses a piece's border.
_OTHER_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f\x85]")

# Begins pieces that are spelled out; no ordinary text holds it.
_SPELLED = "\r"

LONGEST_KEPT = 48


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_pieces(text: str) -> list[str]:
    """The pieces of a text, in the short form that :func:`piece_text` reads.

    A word after a single space is that word alone; splitting at spaces is the
    fastest way through ordinary text. Other pieces begin with a newline or
    with a mark and are spelled out. A text with unusual white space is one piece.
    """
    if _OTHER_SPACE.search(text):
        return [_SPELLED + text]
    if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[:1] in " \n" or text[-1:] in " \n":
        return [_SPELLED + piece for piece in _PIECES.findall(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] = _SPELLED + words[0]
    return words


def piece_text(piece: str) -> str:
    """The part of the text that a piece stands for."""
    return piece[1:] if piece[0] == _SPELLED else piece if piece[0] == "\n" else " " + piece


class PieceTable:
    """Remembers what ``encode`` returns for each piece.

    ``encode`` takes a list of distinct pieces and returns a value for each;
    values can be added up, as a piece's tokens are those of its word and of
    the comma or full stop behind it, which ``mark`` precedes when it stands
    alone. This holds behind ASCII letters and digits only: others may turn
    into signs when a tokenizer normalises them. When the table holds ``limit`` pieces, a
    new one is begun and the full one is kept beside it until the next change,
    so pieces in use survive. This decides the time taken, never a result.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[Any]],
        split: Callable[[str], list[str]] = split_pieces,
        limit: int = 300_000,
        mark: str = _SPELLED,
    ) -> None:
        self.encode, self.split, self.limit, self.mark = encode, split, limit, mark
        self.known: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def _recall(self, pieces: set[str]) -> list[str]:
        """Take over what the older table knows of ``pieces``; returns the others."""
        found = pieces & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in found)
        return list(pieces - found)

    def _learn(self, pieces: set[str]) -> None:
        known = self.known
        new = self._recall(pieces)
        marked = [x for x in new if x[-1] in ",." and x[-2:-1].isalnum() and x[-2].isascii() and len(x) <= LONGEST_KEPT]
        parts = {part for x in marked for part in (x[:-1], self.mark + x[-1])}.union(new).difference(marked)
        asked = self._recall(parts.difference(known))
        known.update(zip(asked, self.encode(asked)))
        known.update((x, known[x[:-1]] + known[self.mark + x[-1]]) for x in marked)

    def of(self, texts: list[str | None]) -> list[list[Any]]:
        """For each text the values of its pieces in order; a null text has none."""
        parts = [self.split(text) if text else [] for text in texts]
        known = self.known
        new = set().union(*parts).difference(known)
        if new:
            self._learn(new)
        found = [list(map(known.__getitem__, part)) for part in parts]
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del known[piece]
        if len(known) > self.limit:
            self.known, self.older = {}, known
        return found
