"""Chat records of many layouts brought into one marked-up form for training.

Collections of chats store the same thing as prompt and completion, as an
instruction with its output, or as lists of messages. The field paths of a
record, nested ones included, are hashed to a fingerprint, and the fingerprint
selects the mapping that says where roles and texts are. A new layout needs a
new line in the table of mappings, no code.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.llm.batches import id_type, map_texts


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``fields`` lists (path, role) pairs of single turns in order. For a list
    of messages, ``turns`` names the list and ``role`` and ``text`` its fields.
    """

    fields: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""

    def paths(self) -> list[str]:
        listed = [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else []
        return [path for path, _ in self.fields] + listed


MAPPINGS = (
    Mapping(turns="messages", role="role", text="content"),
    Mapping(turns="conversations", role="from", text="value"),
    Mapping((("system", "system"),), "conversations", "from", "value"),
    Mapping((("prompt", "user"), ("completion", "assistant"))),
    Mapping((("prompt", "user"), ("response", "assistant"))),
    Mapping((("question", "user"), ("answer", "assistant"))),
    Mapping((("instruction", "user"), ("output", "assistant"))),
    Mapping((("instruction", "user"), ("input", "user"), ("output", "assistant"))),
)
# Names that some layouts give to the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, END = "<|turn|>", "<|end|>"
# Control strings of this and of other common templates; a backslash after the first sign makes them plain text.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)
_LINE = "<|line|>"  # a line break inside a role


def field_paths(value: Any, path: str = "") -> set[str]:
    """The paths of all fields of a record; ``[]`` stands for a list's items."""
    if isinstance(value, dict):
        return {x for name, inner in value.items() for x in field_paths(inner, f"{path}.{name}" if path else name)} or {path}
    if isinstance(value, list):
        return {x for inner in value for x in field_paths(inner, path + "[]")} or {path + "[]"}
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of a set of field paths."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


_MAPPED_PATHS = {path for mapping in MAPPINGS for path in mapping.paths()} | {f"{m.turns}[]" for m in MAPPINGS if m.turns}
_BY_FINGERPRINT = {fingerprint(m.paths()): m for m in MAPPINGS} | {
    fingerprint([path for path, _ in m.fields] + [f"{m.turns}[]"]): m for m in MAPPINGS if m.turns  # no messages at all
}


def escape(text: str) -> str:
    """Make control strings inside a text plain; :func:`unescape` restores them."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def _text(value: Any) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: Any) -> tuple[str, list[tuple[str, str]] | None]:
    """A record's fingerprint and its turns as (role, text); None if no mapping fits.

    Fields that no mapping uses, such as ids or scores, do not count.
    """
    print_ = fingerprint(field_paths(record) & _MAPPED_PATHS)
    mapping = _BY_FINGERPRINT.get(print_)
    if mapping is None:
        return print_, None
    turns = [(role, _text(record[path])) for path, role in mapping.fields]
    if mapping.turns:
        for item in record[mapping.turns]:
            role = _text((item or {}).get(mapping.role))
            turns.append((ROLES.get(role, role), _text((item or {}).get(mapping.text))))
    return print_, turns


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One marked-up text of all turns, and the spans of it that training should learn: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role).replace("\n", _LINE) + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` was given."""
    return [(unescape(role.replace(_LINE, "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame, id_column: str = "id", record_column: str = "record") -> DataFrame:
    """Format chat records, given as JSON objects in a string column.

    Returns the id, the record's ``fingerprint``, ``formatted`` and
    ``loss_spans`` (start and end in characters). ``formatted`` is null if the
    record is null, is no JSON, or has a layout without a mapping; the fingerprint then
    tells which layout to add. Null texts are empty. Every row gives one row, null
    and repeated ids included.
    """

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        prints, formatted, spans = [], [], []
        for text in texts:
            try:
                print_, turns = canonical_turns(json.loads(text)) if text else (None, None)
            except ValueError:
                print_, turns = None, None
            done = format_turns(turns) if turns is not None else (None, None)
            prints.append(print_)
            formatted.append(done[0])
            spans.append(done[1] and [{"start": a, "end": b} for a, b in done[1]])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(prints, pa.string()), pa.array(formatted, pa.string()), pa.array(spans, pa.list_(span))],
            names=[id_column, "fingerprint", "formatted", "loss_spans"],
        )

    kind = id_type(records, id_column)
    schema = f"`{id_column}` {kind}, fingerprint string, formatted string, loss_spans array<struct<start: long, end: long>>"
    return map_texts(records, work, schema, id_column, record_column)


def chat_digests(formatted: DataFrame, id_column: str = "id") -> DataFrame:
    """Read formatted chats back and digest their turns and the text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text or "")
                learned = "".join(unescape((text or "")[x["start"] : x["end"]]) for x in spans or ())
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text or "")))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(x), kind) for x, kind in zip(columns, kinds))],
                names=[id_column, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    schema = (f"`{id_column}` {id_type(formatted, id_column)}, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")
    return formatted.select(id_column, "formatted", "loss_spans").mapInArrow(run, schema)
