"""Locate records in WARC files (ISO 28500), including corrupt ones."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.sources.filesystem import Location

_RECORD_START = b"WARC/1."
_MEMBER_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD_PATTERN = re.compile(
    rb"^(content-length|warc-record-id|warc-target-uri):[ \t]*(\S*)", re.I | re.M
)
_INFLATE_BYTES = 2**14


class Extent(NamedTuple):
    """A byte range of a file that contains either one record or unreadable data."""

    offset: int
    length: int
    readable: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def _parse_header_fields(header: re.Match[bytes]) -> dict[bytes, str]:
    matches = _FIELD_PATTERN.findall(header[1])
    return {name.lower(): value.decode(errors="replace") for name, value in matches}


def _build_record_extent(offset: int, end: int, fields: dict[bytes, str]) -> Extent:
    identifiers = fields.get(b"warc-record-id"), fields.get(b"warc-target-uri")
    return Extent(offset, end - offset, True, *identifiers)


def _parse_plain_record(content: bytes, offset: int) -> Extent | None:
    if not (header := _HEADER_PATTERN.match(content, offset)):
        return None
    fields = _parse_header_fields(header)
    if not re.fullmatch("[0-9]{1,18}", length := fields.get(b"content-length", "")):
        return None
    end = header.end() + int(length)
    if not content.startswith(_BLANK_LINE, end):
        return None
    return _build_record_extent(offset, end + len(_BLANK_LINE), fields)


def _parse_gzipped_record(content: bytes, offset: int) -> Extent | None:
    decompressor = zlib.decompressobj(wbits=31)
    end = offset
    header = None
    while not decompressor.eof and end < len(content):
        try:
            decompressed = decompressor.decompress(content[end : end + _INFLATE_BYTES])
        except zlib.error:
            return None
        if end == offset:
            header = _HEADER_PATTERN.match(decompressed)
        end = min(end + _INFLATE_BYTES, len(content)) - len(decompressor.unused_data)
    return (
        _build_record_extent(offset, end, _parse_header_fields(header))
        if decompressor.eof and header
        else None
    )


def iter_extents(content: bytes, gzipped: bool = False) -> Iterator[Extent]:
    """Yield extents in order, covering each byte once. Corrupt ranges end at the next valid record.

    Gzipped files have one gzip member per record, and their extents refer to the compressed bytes.
    """
    parse_record, magic_bytes = (
        (_parse_gzipped_record, _MEMBER_START)
        if gzipped
        else (_parse_plain_record, _RECORD_START)
    )
    prev_end = offset = 0
    while (offset := content.find(magic_bytes, offset)) >= 0:
        if not (record := parse_record(content, offset)):
            offset += 1
            continue
        if prev_end < offset:
            yield Extent(prev_end, offset - prev_end)
        yield record
        prev_end = offset = offset + record.length
    if prev_end < len(content):
        yield Extent(prev_end, len(content) - prev_end)


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read each WARC file as a row of `replica`, `archive` (its relative path) and `content`.

    `folders` maps replica names to directories. Each file is loaded whole, so tasks need enough
    memory for the largest file, which is 1 GB by convention.
    """

    def read_replica(replica: str, folder: str) -> DataFrame:
        files = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        archive = F.substr(
            path, F.lit(len(urlsplit(Location(spark, folder).uri).path) + 2)
        )
        return files.select(
            F.lit(replica).alias("replica"), archive.alias("archive"), "content"
        )

    return reduce(DataFrame.union, (read_replica(*entry) for entry in folders.items()))
