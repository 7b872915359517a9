"""Atomic writes using numbered version directories.

A write never modifies existing data. It goes to a new directory, such as ``v00000007.full`` or
``v00000008.part.monday``, and is committed once that directory has a ``_SUCCESS`` marker. A job
that fails midway therefore leaves the previous state readable. The tag suffixes of committed
directories record which batches have been applied.

Each path supports one writer at a time and any number of concurrent readers.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrameWriter, SparkSession

from riskloom.errors import MissingInputError, RiskloomError
from riskloom.sources.files import FileSystem, join_path, require_path

SUCCESS_MARKER = "_SUCCESS"

_PUBLISHED_MARKER = "_PUBLISHED"


class Kind(StrEnum):
    """Version type: FULL replaces all prior versions, PART appends, MERGED replaces prior parts."""

    FULL = "full"
    PART = "part"
    MERGED = "merged"


_TAG_PATTERN = r"[\w.-]+"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"v(\d{{8}})\.({'|'.join(Kind)})(?:\.({_TAG_PATTERN}))?"
)


@dataclass(frozen=True)
class Version:
    number: int
    kind: Kind
    tag: str | None
    path: str


class VersionedFolder:
    """Manages the versions stored under a path.

    With ``sole_writer``, the directory is listed only once and later writes are tracked in memory,
    so that a stream's per-batch overhead does not grow with the number of previous batches.
    """

    def __init__(self, spark: SparkSession, path: str, sole_writer: bool = False):
        self.spark = spark
        self.path = str(path)
        self._files = FileSystem(spark, self.path)
        self._sole_writer = sole_writer
        self._is_listed = False
        self._last_number = 0
        self._known: list[Version] = []
        self._tags: dict[str, Version] = {}

    def exists(self) -> bool:
        return bool(self._finished())

    def current(self, before: Version | None = None) -> list[Version]:
        """Return the versions active now, or just before a given version, oldest first."""
        active: list[Version] = []
        for version in reversed(self._finished()):
            if before and version.number >= before.number:
                continue
            if version.kind is Kind.FULL or not active or active[-1].kind is Kind.PART:
                active.append(version)
            if version.kind is Kind.FULL:
                break
        if not active:
            raise MissingInputError(
                f"Nothing has been written completely to {self.path}."
            )
        return active[::-1]

    def superseded(self) -> list[Version]:
        """Return the committed versions that new readers no longer need."""
        committed = self._finished()
        active = set(self.current())
        return [version for version in committed if version not in active]

    def tagged(self) -> dict[str, Version]:
        """Return a mapping from tag to committed version, oldest first."""
        self._refresh()
        return self._tags

    def has(self, tag: str | None) -> bool:
        return tag in self.tagged()

    def data_paths(self) -> list[str]:
        """Return the active version paths, or the root path if another tool wrote the data."""
        self._refresh()
        if self._last_number:
            return [version.path for version in self.current()]
        require_path(self.spark, self.path)
        return [self.path]

    @contextmanager
    def next_version(
        self, kind: Kind = Kind.FULL, tag: str | None = None
    ) -> Iterator[str]:
        """Yield the next version's path and commit the version if the block exits successfully."""
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise RiskloomError(
                f"The name {tag!r} may hold only letters, digits, _, . and -."
            )
        self._refresh()
        if not self._last_number and self._holds_other_data():
            raise RiskloomError(
                f"{self.path} holds data of another tool; write somewhere else."
            )
        self._last_number += 1
        name = f"v{self._last_number:08d}.{kind}" + (f".{tag}" if tag else "")
        version = Version(self._last_number, kind, tag, join_path(self.path, name))
        yield version.path
        if not self._is_finished(version):
            self._files.write_text(join_path(version.path, SUCCESS_MARKER), "")
        self._remember(version)

    def write(
        self, writer: DataFrameWriter, kind: Kind = Kind.FULL, tag: str | None = None
    ) -> str:
        """Save a configured writer's output as the next version and return its path."""
        with self.next_version(kind, tag) as path:
            writer.save(path)
        return path

    def adopt(
        self, staging_dir: str, kind: Kind = Kind.FULL, tag: str | None = None
    ) -> None:
        """Move a staged directory into place and commit it as the next version."""
        with self.next_version(kind, tag) as path:
            self._files.move(staging_dir, path)

    def _finished(self) -> list[Version]:
        self._refresh()
        return self._known

    def _refresh(self) -> None:
        if self._sole_writer and self._is_listed:
            return
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, self._files.names_in(self.path)),
        )
        cached_versions, self._known, self._tags = set(self._known), [], {}
        for match in matches:
            version = Version(
                int(match[1]), Kind(match[2]), match[3], join_path(self.path, match[0])
            )
            self._last_number = max(self._last_number, version.number)
            if version in cached_versions or self._is_finished(version):
                self._remember(version)
        self._is_listed = True

    def _is_finished(self, version: Version) -> bool:
        return self._files.exists(join_path(version.path, SUCCESS_MARKER))

    def _remember(self, version: Version) -> None:
        self._known.append(version)
        if version.tag:
            self._tags[version.tag] = version

    def _holds_other_data(self) -> bool:
        if not self._files.is_folder(self.path):
            return self._files.exists(self.path)
        return any(
            not name.startswith(("_", ".")) for name in self._files.names_in(self.path)
        )


def publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite a fixed directory with a writer's output, so that any tool can read it.

    Files are staged under ``<path>.versions`` and moved into place once complete. Previously
    published output is archived there too. A path containing any other data is never overwritten.
    """
    fs = FileSystem(spark, path)
    versions_dir = f"{str(path).rstrip('/')}.versions"
    is_empty_dir = fs.is_folder(path) and not fs.names_in(path)
    if fs.exists(path) and not (
        is_empty_dir or fs.exists(join_path(path, _PUBLISHED_MARKER))
    ):
        raise RiskloomError(f"{path} holds data of another tool; write somewhere else.")
    publish_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = join_path(versions_dir, f"draft-{publish_id}")
    writer.save(staging_dir)
    fs.write_text(join_path(staging_dir, _PUBLISHED_MARKER), "")
    if fs.exists(path):
        fs.move(path, join_path(versions_dir, f"until-{publish_id}"))
    fs.move(staging_dir, path)
