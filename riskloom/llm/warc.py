"""Read WARC file replicas and split files into records, tolerating corrupt data."""

import functools
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, substr

from riskloom.sources.files import FileSystem

_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]++\r\n)++\r\n")
_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE)
_TARGET = re.compile(rb"\nWARC-Target-URI:[ \t]*([^\r]*)", re.IGNORECASE)
_INFLATE_STEP = 2**14


class Record(NamedTuple):
    """A byte range within a file, from ``offset`` (inclusive) to ``end`` (exclusive)."""

    offset: int
    end: int
    target_uri: str | None
    is_readable: bool


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files (at most 2 GB each) under each replica directory.

    Each row has the ``replica`` name, the relative ``archive`` path and the file ``content``.
    """

    def read_replica(replica: str, directory: str) -> DataFrame:
        files_df = spark.read.load(
            directory,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        path = regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
        start = len(FileSystem(spark, directory).uri_path(directory).rstrip("/")) + 2
        archive = substr(path, lit(start)).alias("archive")
        return files_df.select(lit(replica).alias("replica"), archive, "content")

    return functools.reduce(
        DataFrame.union, [read_replica(*item) for item in replica_dirs.items()]
    )


def split_records(content: bytes, is_gzipped: bool = False) -> Iterator[Record]:
    """Split a file into records so that every byte belongs to exactly one.

    A gzipped file has one gzip member per record. Any bytes between two well-formed records are
    yielded as a single unreadable record.
    """
    magic, read = (
        (_GZIP_MAGIC, _read_member) if is_gzipped else (_WARC_MAGIC, _read_record)
    )
    last_end, offset = 0, content.find(magic)
    while offset >= 0:
        if record := read(content, offset):
            if last_end < offset:
                yield Record(last_end, offset, None, False)
            yield record
            last_end = record.end
        offset = content.find(magic, max(last_end, offset + 1))
    if last_end < len(content):
        yield Record(last_end, len(content), None, False)


def _read_record(content: bytes, offset: int) -> Record | None:
    header = _HEADER.match(content, offset)
    length = header and _LENGTH.search(header[0])
    if not length or not content.startswith(
        _BLANK_LINE, end := header.end() + int(length[1])
    ):
        return None
    return Record(offset, end + len(_BLANK_LINE), _target_uri(header[0]), True)


def _read_member(content: bytes, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    end = offset
    header = None
    while not decompressor.eof and (chunk := content[end : end + _INFLATE_STEP]):
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if end == offset:
            header = _HEADER.match(decompressed)
        end += len(chunk) - len(decompressor.unused_data)
    return (
        Record(offset, end, header and _target_uri(header[0]), True)
        if decompressor.eof
        else None
    )


def _target_uri(header: bytes) -> str | None:
    match = _TARGET.search(header)
    return match and match[1].decode(errors="replace")
