"""File system utilities for any storage that Spark is configured to access."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError, RiskloomError

_READ_BYTES = 2**16


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_path(spark: SparkSession, path: str) -> None:
    if not FileSystem(spark, path).exists(path):
        raise MissingInputError(f"There is no input at {path}.")


class FileSystem:
    """Wrapper around the Hadoop file system for a path: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it is not a directory."""
        if not self.is_folder(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def uri_path(self, path: str) -> str:
        """Return the absolute path without the scheme and host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def move(self, path: str, target_path: str) -> None:
        """Move a file or directory, creating parent directories. The target must not exist."""
        target = self._path(target_path)
        self._system.mkdirs(target.getParent())
        if self.exists(target_path) or not self._system.rename(
            self._path(path), target
        ):
            raise RiskloomError(f"{path} could not be moved to {target_path}.")

    def delete(self, path: str) -> None:
        """Delete a file or directory recursively."""
        self._system.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, creating parent directories. Fail if the file exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a plain or compressed file, keeping line endings."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._system.getConf()).getCodec(self._path(path))
        stream = self._system.open(self._path(path))
        stream = codec.createInputStream(stream) if codec else stream
        remainder = b""
        try:
            while chunk := bytes(stream.readNBytes(_READ_BYTES)):
                *lines, remainder = (remainder + chunk).splitlines(keepends=True)
                yield from (line.decode("utf-8-sig") for line in lines)
            yield remainder.decode("utf-8-sig")
        finally:
            stream.close()
