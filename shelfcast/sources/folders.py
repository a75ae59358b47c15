"""Folder operations and atomic commits on any file system that Spark supports.

Output is written to a staging folder and renamed into place, so readers never see partial writes,
and nothing is ever overwritten or deleted. This requires atomic folder renames, as streaming
checkpoints do, and a single writer per table at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.runtime import get_shared_folder

# Spark's readers skip names that start with an underscore.
_STAGING = "_staging"
_COMMIT_NAME = re.compile(r"commit=(\d+)_(.*)")
_MAX_PLAIN_NAME_LENGTH = 80


class Folder:
    """A path on one of the session's Hadoop file systems. ``folder / name`` returns a child."""

    def __init__(self, spark: SparkSession, path: str, is_held: bool = False):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.is_held = is_held

    @classmethod
    def at_address(cls, spark: SparkSession, uri: str) -> Folder:
        """Create a ``Folder`` from a fully qualified URI, such as one from ``inputFiles()``."""
        java_uri = getattr(spark._jvm, "java.net.URI")(uri)
        return cls(
            spark, getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri).toString()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self.is_held)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def held(self) -> Folder:
        """Return a copy whose tables cache commit listings, for a long-lived exclusive writer."""
        return Folder(self.spark, self.path, is_held=True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read the Parquet files under this folder, selecting only the columns in ``schema``."""
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, failing if it already exists."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file to the folder, failing if it already exists."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def read_json(self, name: str) -> Any:
        """Read a small JSON file from the folder."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def staged(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging folder and rename it to the child ``name`` on success."""
        staging = self / _STAGING / f"_{uuid.uuid4().hex}"
        target = self / name
        yield staging
        target_exists = target.exists()
        if not target_exists and not self._file_system.rename(
            staging._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not rename {staging.path} to {target.path}.")
        # If a concurrent writer commits first, the rename moves the staging folder inside the
        # target, where its underscore prefix hides it from readers.
        if target_exists or (target / staging.name).exists():
            raise FileExistsError(f"Another writer has committed {target.path}.")


@dataclass(frozen=True)
class Commit:
    """A single atomic write. The label identifies the batch or run that produced it."""

    number: int
    label: str
    folder: Folder

    @property
    def name(self) -> str:
        """The commit's final folder name."""
        return _format_commit_name(self.number, self.label)


class CommitLog:
    """The numbered commits in one folder: versions of a table or model, or batches of a log."""

    def __init__(self, root: Folder):
        self.root = root
        self._known: list[Commit] | None = None

    def all(self) -> list[Commit]:
        """Return all commits, oldest first."""
        if self._known is None or not self.root.is_held:
            matches = filter(None, map(_COMMIT_NAME.fullmatch, self.root.names()))
            self._known = [
                Commit(int(match[1]), match[2], self.root / match[0])
                for match in matches
            ]
        return self._known

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the log is empty."""
        return next(reversed(self.all()), None)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists. Used to detect retries."""
        return to_safe_folder_name(label) in {commit.label for commit in self.all()}

    @contextmanager
    def begin(self, label: str = "run") -> Iterator[Commit]:
        """Yield the next commit for writing. It becomes visible when the block succeeds."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        label = to_safe_folder_name(label)
        with self.root.staged(_format_commit_name(number, label)) as staging:
            yield Commit(number, label, staging)
        if self.root.is_held:
            self._known.append(
                Commit(number, label, self.root / _format_commit_name(number, label))
            )


def _format_commit_name(number: int, label: str) -> str:
    return f"commit={number:09d}_{label}"


def to_safe_folder_name(text: str) -> str:
    """Sanitize ``text`` for use in a path, appending a hash where needed to avoid collisions."""
    sanitized = re.sub(r"[^A-Za-z0-9_-]", "-", text)[:_MAX_PLAIN_NAME_LENGTH]
    if text and sanitized == text:
        return text
    return f"{sanitized}~{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return a job's output folder: ``out_dir`` if given, or a new folder in shared storage."""
    if out_dir is not None:
        return Folder(spark, out_dir)
    return Folder(spark, get_shared_folder(spark)) / f"shelfcast-run-{uuid.uuid4().hex}"
