"""Read one named CSV member from every ZIP archive in a folder.

Archives are read in small pieces, so their size doesn't matter: Spark's text source cuts them at line breaks, which occur in any
compressed data, and the pieces of an archive are put in order in one task.  That task inflates the member as the pieces come and
passes its rows on in chunks as text columns; they are then spread over all tasks and typed by the same rules as plain CSV.
Archives are only read, never modified or removed.
"""

from __future__ import annotations

import io
import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.sources.csv import bind_types

CHUNK_ROWS = 50_000
_MEMBER, _SIZES = b"PK\x03\x04", b"PK\x07\x08"
_STORED, _DEFLATED = 0, 8


class _Stream:
    """Bytes that come in pieces."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces, self.held = iter(pieces), b""

    def some(self) -> bytes:
        """What is at hand, or the next piece; nothing at the end."""
        held, self.held = self.held, b""
        return held or next(self.pieces, b"")

    def take(self, n: int) -> bytes:
        """The next `n` bytes, or fewer at the end."""
        parts, size = [], 0
        while size < n and (piece := self.some()):
            parts.append(piece)
            size += len(piece)
        data = b"".join(parts)
        self.held = data[n:] + self.held
        return data[:n]


def _passed(stream: _Stream, size: int) -> Iterator[bytes]:
    while size and (piece := stream.some()):
        stream.held, piece = piece[size:], piece[:size]
        size -= len(piece)
        yield piece


def _inflated(stream: _Stream) -> Iterator[bytes]:
    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
    while not inflater.eof and (piece := stream.some()):
        yield inflater.decompress(piece)
        stream.held = inflater.unused_data
    if not inflater.eof:
        raise ValueError("the archive ends within a member")


def open_members(pieces: Iterable[bytes], member: str) -> Iterator[Iterator[bytes]]:
    """The content of each member of an archive with the given file name, in pieces; to be read one after another."""
    stream = _Stream(pieces)
    while stream.take(4) == _MEMBER:  # the directory at the end begins with other signs
        header = stream.take(26)
        if len(header) < 26:
            raise ValueError("the archive ends within a member")
        _, flags, method, _, _, _, size, _, name_bytes, extra_bytes = struct.unpack("<5H3I2H", header)
        name, extra = stream.take(name_bytes).decode("utf-8", "replace"), stream.take(extra_bytes)
        while size == 0xFFFFFFFF and len(extra) >= 4:  # a large member has its size in a longer field
            kind, length = struct.unpack("<2H", extra[:4])
            if kind == 1:
                size = struct.unpack("<Q", extra[12:20])[0]
            extra = extra[4 + length:]
        size_follows, wanted = bool(flags & 8), name.rsplit("/", 1)[-1] == member
        if wanted and flags & 1:
            raise ValueError(f"member {name} is encrypted")
        if method == _DEFLATED and (wanted or size_follows):
            content = _inflated(stream)
        elif not size_follows and (method == _STORED or not wanted):
            content = _passed(stream, size)
        else:
            raise ValueError(f"member {name} is packed by method {method}, which can't be read from a stream")
        if wanted:
            yield content
        for _ in content:
            pass
        if size_follows:
            # A checksum and two sizes, which are longer for large members; the next entry begins with PK.
            stream.take(12 if stream.take(4) == _SIZES else 8)
            following = stream.take(2)
            stream.held = following + stream.held
            if following != b"PK":
                stream.take(8)


class _Reader(io.RawIOBase):
    """Pieces as a file."""

    def __init__(self, pieces: Iterator[bytes]):
        self.stream = _Stream(piece for piece in pieces if piece)

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        piece = self.stream.some()
        n = min(len(piece), len(target))
        target[:n] = piece[:n]
        self.stream.held = piece[n:]
        return n


def _member_rows(member: str, columns: list[str]):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = ((file, piece) for batch in batches for file, piece in zip(batch["file"], batch["piece"]))
        for _, own in itertools.groupby(pieces, key=lambda p: p[0]):
            for content in open_members((bytes(piece) + b"\n" for _, piece in own), member):
                with io.BufferedReader(_Reader(content), 1 << 20) as file:
                    if not file.peek(1):
                        continue
                    for chunk in pd.read_csv(file, dtype=str, keep_default_na=False, na_filter=False, chunksize=CHUNK_ROWS):
                        part = chunk.reindex(columns=columns)
                        yield part.astype(object).where(part.notna(), None)
    return extract


def read_zipped_csv(spark: SparkSession, folder: str, member: str, types: Mapping[str, str],
                    partitions: int | None = None) -> DataFrame:
    """Rows of ``member`` from every ``*.zip`` archive in ``folder``, typed by header name.

    Columns absent from an archive's header are NULL; other members and
    non-ZIP files are ignored.  One task inflates an archive; its rows are then
    spread evenly, over ``partitions`` if given.
    """
    columns = list(types)
    pieces = (spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.zip").text(folder)
              .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("n"), F.col("value").cast("binary").alias("piece")))
    archives = pieces.repartition("file").sortWithinPartitions("file", "block", "n").select("file", "piece")
    text_schema = StructType([StructField(c, StringType()) for c in columns])
    rows = archives.mapInPandas(_member_rows(member, columns), text_schema)
    rows = rows.repartition(partitions) if partitions else rows.hint("rebalance")
    # Archives mark a missing value by an empty field only, so a carrier coded "NA" stays.
    return bind_types(rows, types, na_tokens=("",), source=folder)
