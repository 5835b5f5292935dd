"""ZIP archives expanded into numbered text lines of their members.

A ZIP archive cannot be split, so each archive is expanded by one task; its
members are streamed line by line and handed to Spark in bounded batches,
so no member is ever held whole in memory. The archive itself is one binary
value, which Spark limits to 2 GB. Lines are split at ``\\n`` only and keep any
``\\r``, as the files were written. A member is read as UTF-8, or as Latin-1 if
any of it is not valid UTF-8.

An archive is corrupt if it is no complete ZIP file or if any member cannot be
unpacked with a matching checksum. Nothing of it is used.
"""

from __future__ import annotations

import codecs
import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.ranking import number_rows
from tallyflow.session import broadcast_if_small

UNPACKED = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BATCH_LINES = 10_000


def _member_encodings(archive: zipfile.ZipFile) -> list[str]:
    """Each member's text encoding, in order, as names may repeat; reading them all to the end also checks their checksums."""
    found = []
    for info in archive.infolist():
        decoder, encoding = codecs.getincrementaldecoder("utf-8")(), "utf-8"
        with archive.open(info) as stream:
            while True:
                chunk = stream.read(1 << 20)
                if encoding == "utf-8":
                    try:
                        decoder.decode(chunk, final=not chunk)
                    except UnicodeDecodeError:
                        encoding = "latin-1"
                if not chunk:
                    break
        found.append(encoding)
    return found


def _archive_rows(name: str, content: bytes) -> Iterator[tuple]:
    """The archive's outcome, with line number 0 and no member, then all lines of all members."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        encodings = _member_encodings(archive)
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError,
            NotImplementedError, RuntimeError, struct.error) as exc:  # what damaged bytes can raise
        yield name, None, 0, f"{type(exc).__name__}: {exc}"
        return
    yield name, None, 0, None
    for info, encoding in zip(archive.infolist(), encodings):
        if info.is_dir():
            continue
        with archive.open(info) as stream:
            for number, raw in enumerate(stream, start=1):
                yield name, info.filename, number, raw.removesuffix(b"\n").decode(encoding)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["archive"], batch["content"]):
            rows = _archive_rows(name, content)
            while part := list(itertools.islice(rows, BATCH_LINES)):
                yield pd.DataFrame(part, columns=UNPACKED.fieldNames())


def unpack_with_outcomes(fetched: DataFrame) -> DataFrame:
    """All lines as :func:`unpack_archives` gives them, and one more row per archive.

    That row has no member and line number 0; its line is null for a sound
    archive, else it says what is wrong with it. Archives without content,
    which could not be fetched, give no row.
    """
    return fetched.filter(F.col("content").isNotNull()).select("archive", "content").mapInPandas(_unpack, UNPACKED)


def unpack_archives(fetched: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every line of every member of every sound archive.

    The lines are spread afterwards, so later stages do not run one task per
    archive: into ``partitions`` when given, else by a rebalance that adaptive
    execution sizes to its advisory partition size, however large the
    archives are.

    Columns: archive, member, line_no, line.
    """
    lines = unpack_with_outcomes(fetched).filter(F.col("member").isNotNull())
    if partitions is None:
        return lines.hint("rebalance")
    return lines.repartition(partitions)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Give each line a stable id: its member's number in (archive, member) order, times 2^32,
    plus its line number.

    Only the small table of members is numbered, so the lines are not sorted.

    Columns: line_id, archive, member, line_no, line.
    """
    members = lines.select("archive", "member").distinct()
    numbered = number_rows(members, [F.col("archive").asc(), F.col("member").asc()], "_member_no")
    joined = lines.join(broadcast_if_small(numbered), ["archive", "member"])
    return joined.select(
        (F.col("_member_no").cast("long") * F.lit(1 << 32) + F.col("line_no")).alias("line_id"),
        "archive", "member", "line_no", "line",
    )
