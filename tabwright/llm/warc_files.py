"""Streaming WARC records in and out of files, inside tasks."""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

INDEX_SUFFIX = ".idx"
RECORD_END = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20


class DamagedArchiveError(ValueError):
    """The bytes are not a sequence of complete WARC records."""


class Record(NamedTuple):
    """A record's header as it was written, its fields under lower-case names, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it for a Hadoop-style location, which is not percent-encoded."""
    scheme = re.match(r"\w+:(//[^/]*)?", path)
    return fs.FileSystem.from_uri(
        scheme[0] + quote(path[scheme.end() :]) if scheme else path
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """The ``Name: value`` lines that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read in steps, so that a damaged length cannot claim more memory than the stream has bytes."""
    parts = []
    while length and (part := stream.read(min(length, _BUFFER_BYTES))):
        parts.append(part)
        length -= len(part)
    if length:
        raise DamagedArchiveError("the last record is cut short")
    return b"".join(parts)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream. They are framed by length, so a payload may hold anything."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise DamagedArchiveError("a record does not begin with a WARC version")
        lines = [version]
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        fields = parse_fields(header)
        if not lines[-1] or not fields.get("content-length", "").isdecimal():
            raise DamagedArchiveError("a record header is cut short or has no length")
        yield Record(header, fields, _read_block(stream, int(fields["content-length"])))


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write under a hidden name of this attempt's own, and give the file its name once it is complete."""
    file_system, target = resolve_filesystem(path)
    folder = posixpath.dirname(target)
    file_system.create_dir(folder)
    attempt = posixpath.join(folder, f".attempt-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        attempt, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(attempt, target)


def rewrite_as_members(source: str, target: str, level: int) -> tuple[int, str | None]:
    """Stream one archive into ``target``, a gzip member per record, and write its index beside it.

    Returns the number of records, and what was wrong if the source could not be read to its end. Every attempt
    writes the same bytes, so it does not matter which one finishes last.
    """
    file_system, path = resolve_filesystem(source)
    records, offset = 0, 0
    with (
        io.BufferedReader(
            file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
        ) as raw,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        try:
            for record in read_records(
                gzip.GzipFile(fileobj=raw)
                if raw.peek().startswith(_GZIP_MAGIC)
                else raw
            ):
                member = gzip.compress(
                    record.header + record.block + RECORD_END.encode(), level, mtime=0
                )
                entry = {
                    "file": posixpath.basename(target),
                    "offset": offset,
                    "length": len(member),
                    "record_id": record.fields.get("warc-record-id"),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                records, offset = records + 1, offset + len(member)
        except (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return records, str(error)
    return records, None


def read_member(member: bytes) -> Record:
    """The record in one gzip member."""
    return next(read_records(io.BytesIO(gzip.decompress(member))))
