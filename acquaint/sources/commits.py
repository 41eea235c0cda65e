"""Commit log that tracks the data directories in each version of a table.

Overwriting a directory in place leaves partial output if the job fails, and prevents the job from
reading the data it replaces. Instead, each write goes to a new directory and is then committed by
a small versioned JSON file::

    <table>/data/write=00000007-<id>/<partition>=<value>/part-*.parquet
    <table>/commits/00000007.json

Readers use the latest commit, so writes are atomic. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections import deque
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from acquaint.sources.files import HadoopFolder

logger = logging.getLogger(__name__)

# Number of its own commits that a writer retains so that in-flight readers can finish.
MAX_RETAINED_COMMITS = 5


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the directories of each partition and the writer's progress metadata."""

    version: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        selected = (
            self.partitions
            if partitions is None
            else dict.fromkeys(map(str, partitions))
        )
        return [
            folder for value in selected for folder in self.partitions.get(value, [])
        ]

    def changed_since(self, base: "Commit") -> list[str]:
        """Return the partitions that were written or removed since ``base``."""
        values = sorted({*self.partitions, *base.partitions})
        return [v for v in values if self.partitions.get(v) != base.partitions.get(v)]


class CommitLog:
    """The commit log of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = HadoopFolder(spark, path)
        self._own_commits: deque[Commit] = deque()
        self._own_writes: set[str] = set()

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for ``version`` (default: latest). Version 0 is the empty table."""
        if version is None:
            names = [
                name for name in self.root.entries("commits") if name.endswith(".json")
            ]
            version = int(names[-1].removesuffix(".json")) if names else 0
        if version == 0:
            return Commit()
        return Commit(**json.loads(self.root.read_text(_commit_file(version))))

    def paths(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> list[str]:
        """Return the paths of the table's data directories, for use with any reader."""
        return [
            f"{self.root.path}/{name}"
            for name in self.commit(version).folders(partitions)
        ]

    def unused_paths(self) -> list[str]:
        """Return superseded or uncommitted write directories for the table's owner to clean up.

        The previous commit still counts as in use, since an interrupted job may resume from it.
        Call this only while no job is writing.
        """
        latest = self.commit()
        in_use = _get_referenced_write_folders(latest) | _get_referenced_write_folders(
            self.commit(max(latest.version - 1, 0))
        )
        writes = [
            f"data/{name}"
            for name in self.root.entries("data")
            if name.startswith("write=")
        ]
        return [f"{self.root.path}/{name}" for name in writes if name not in in_use]

    def begin_write(self, base: Commit) -> str:
        """Register and return a unique directory name for the write that follows ``base``."""
        name = f"data/write={base.version + 1:08d}-{uuid.uuid4().hex}"
        self._own_writes.add(name)
        return name

    def publish(self, commit: Commit) -> None:
        """Publish ``commit`` as the latest snapshot. Fails if its version already exists."""
        commit_json = json.dumps(asdict(commit), indent=1, sort_keys=True)
        self.root.publish_text(_commit_file(commit.version), commit_json)
        logger.info("committed version %d of %s", commit.version, self.root.path)
        self._own_commits.append(commit)
        if len(self._own_commits) > MAX_RETAINED_COMMITS:
            self._expire(self._own_commits.popleft(), successor=self._own_commits[0])

    def _expire(self, commit: Commit, successor: Commit) -> None:
        """Delete ``commit`` and its superseded data, keeping files this instance didn't write."""
        self.root.remove(_commit_file(commit.version))
        expired_writes = _get_referenced_write_folders(
            commit
        ) - _get_referenced_write_folders(successor)
        for name in expired_writes | (set(commit.folders()) - set(successor.folders())):
            if _get_write_folder(name) in self._own_writes:
                self.root.remove(name)
        self._own_writes -= expired_writes


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"


def _get_write_folder(name: str) -> str:
    return "/".join(name.split("/")[:2])


def _get_referenced_write_folders(commit: Commit) -> set[str]:
    return set(map(_get_write_folder, commit.folders()))
