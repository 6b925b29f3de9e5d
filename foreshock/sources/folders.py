"""Output folders with atomic, idempotent writes, so failed or repeated runs cannot corrupt them.

Spark writes to a hidden staging folder, which is then renamed to a numbered one: a *commit*. Readers never see a
partial write, and committing the same number again is a no-op, so micro-batches are safe to retry.
The file system must support atomic folder renames, as Spark's own streaming checkpoints also require.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection
from contextlib import closing

from pyspark.sql import SparkSession

METADATA_FILE = "_notes.json"


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self, prefix: str) -> list[str]:
        """List entry names starting with ``prefix``, with the prefix stripped. Empty if the folder does not exist."""
        entries = (
            self._files.globStatus(self._hadoop_path(self._root, f"{prefix}*")) or []
        )
        return [entry.getPath().getName().removeprefix(prefix) for entry in entries]

    def write_json(self, name: str, content: dict | list) -> None:
        """Write a small JSON file, such as settings or metrics, without the overhead of a Spark job."""
        with closing(
            self._files.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(bytearray(json.dumps(content).encode()))

    def read_json(self, name: str) -> dict | list:
        with closing(self._files.open(self._hadoop_path(self._root, name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def touch(self, mtime_ms: int | None = None) -> None:
        """Set the modification time of the folder and its files to ``mtime_ms`` (default: now).

        Streams use the modification time to order and timestamp their input.
        """
        mtime_ms = mtime_ms or time.time_ns() // 10**6
        for path in (
            *(entry.getPath() for entry in self._files.listStatus(self._root)),
            self._root,
        ):
            self._files.setTimes(path, mtime_ms, -1)

    def adopt(self, source: str, name: str) -> None:
        """Atomically move the fully written folder ``source`` into this folder as ``name``."""
        if not self._files.rename(
            self._hadoop_path(source), self._hadoop_path(self._root, name)
        ):
            raise OSError(f"Could not rename {source} to {self.path}/{name}")


class VersionedFolder(Folder):
    """A folder of numbered commits, each a full snapshot. Supports only one writer at a time."""

    prefix = "version-"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._written_here: set[int] = set()

    def numbers(self, before: int | None = None) -> list[int]:
        """Return commit numbers in ascending order, optionally only those less than ``before``."""
        return sorted(
            number
            for number in map(int, self.names(self.prefix))
            if before is None or number < before
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def last_before(self, number: int | None) -> int | None:
        """Return the latest commit number below ``number``, or the latest overall if ``number`` is ``None``.

        The two preceding numbers are checked first so that a stream can avoid listing the folder.
        """
        candidates = () if number is None else (number - 1, number - 2)
        previous = next(filter(self.has, candidates), None)
        return max(self.numbers(number), default=None) if previous is None else previous

    def notes(self, number: int | None) -> dict:
        """Return the metadata stored with a commit, or an empty dict if ``number`` is ``None``."""
        return (
            {}
            if number is None
            else self.read_json(f"{self._name(number)}/{METADATA_FILE}")
        )

    def has(self, number: int) -> bool:
        return self.holds(self._name(number))

    def written_ms(self, number: int) -> int:
        """Return a commit's completion time, taken from its folder's modification time. Stable across retries."""
        return self._files.getFileStatus(
            self._hadoop_path(self.path_of(number))
        ).getModificationTime()

    def path_of(self, number: int) -> str:
        return f"{self.path}/{self._name(number)}"

    def latest(self) -> str:
        """Return the path of the latest commit."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.path_of(numbers[-1])

    def commit(
        self,
        write_fn: Callable[[str], dict | None],
        number: int | None = None,
        **metadata: object,
    ) -> str:
        """Write commit ``number`` (default: the next) with ``write_fn`` unless it already exists, and return its path.

        Any dict returned by ``write_fn`` is merged into ``metadata``.
        """
        number = self.next_number() if number is None else number
        if not self.has(number):
            staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
            if metadata := metadata | (write_fn(staging_path) or {}):
                Folder(self.spark, staging_path).write_json(METADATA_FILE, metadata)
            self.adopt(staging_path, self._name(number))
            self._written_here.add(number)
        return self.path_of(number)

    def require_free_from(self, number: int) -> None:
        """Raise if any commit is numbered ``number`` or higher.

        A stream would mistake such commits for its own and skip its writes.
        """
        if self.next_number() > number:
            raise FileExistsError(
                f"{self.path} holds the output of another job; name a new folder"
            )

    def drop_own_commits(self, keep: Collection[int]) -> None:
        """Delete the commits written by this instance, except those listed in ``keep``."""
        for number in self._written_here.difference(keep):
            self._files.delete(self._hadoop_path(self.path_of(number)), True)
            self._written_here.remove(number)

    def _name(self, number: int) -> str:
        return f"{self.prefix}{number:010d}"


class BatchFolder(VersionedFolder):
    """A folder of numbered incremental commits that Spark reads as a single partitioned table."""

    prefix = "batch="


class JsonDocument(VersionedFolder):
    """A small, versioned JSON object with last-write-wins semantics."""

    FILE = "content.json"

    def save(self, content: dict) -> None:
        self.commit(
            lambda path: Folder(self.spark, path).write_json(self.FILE, content)
        )

    def load(self) -> dict:
        return Folder(self.spark, self.latest()).read_json(self.FILE)

    def fixed_once(self, default_factory: Callable[[], dict]) -> dict:
        """Load the document, initializing it with ``default_factory`` if it has never been saved."""
        if not self.numbers():
            self.save(default_factory())
        return self.load()


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version under ``path``, or ``path`` itself if it is not versioned."""
    versioned_folder = VersionedFolder(spark, path)
    return versioned_folder.latest() if versioned_folder.numbers() else path
