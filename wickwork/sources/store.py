"""Parquet tables with atomic commits, so that a failed job cannot corrupt them.

Spark's overwrite mode deletes the old files before it writes the new ones. Here every write goes
to a new numbered folder instead, and becomes visible only once its marker file is written:

    journal/commit=0000000007-full/_schema.json           full snapshot
    journal/commit=0000000008-more-batch41/_schema.json   append or upsert, with a label
    journal/commit=0000000024-since8/_schema.json         compaction of commits 8 to 23
    journal/commit=0000000025-joint-<run>/_schema.json    snapshot, visible once _runs/<run> exists

Nothing is ever deleted; `Table.superseded` lists what a retention job may remove. Concurrent
writers to the same table are not supported.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wickwork.operators.joins import materialize_lookup
from wickwork.sources.filesystem import Folder
from wickwork.sources.scratch import new_scratch_path

_MARKER = "_schema.json"
_RUNS = "_runs"
_LABELS = "_labels"
_COMMIT_FOLDER = re.compile(r"commit=(\d+)-(full|joint|more|since\d+)(?:-(\w+))?")

MOST_COMMITS = 16

Publish = Callable[[str, DataFrame], DataFrame]
FolderFilter = Callable[[str], bool]


class Layout(NamedTuple):
    """The clustering and partitioning of a table's files, applied on write and on compaction."""

    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows
    partition_by: Sequence[str] = ()


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str | None

    @property
    def name(self) -> str:
        return f"commit={self.number:010}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )

    @property
    def marker(self) -> str:
        return f"{self.name}/{_MARKER}"

    @property
    def since(self) -> int:
        """The number of the oldest commit that this one covers, or 0 for a full snapshot."""
        if self.kind in ("full", "joint"):
            return 0
        return (
            self.number if self.kind == "more" else int(self.kind.removeprefix("since"))
        )


class Table:
    """A stored table. If `key` is set, newer rows replace all older rows with the same key.

    A write may carry a `label`, such as a micro-batch ID, as an idempotency key. Repeating a
    labelled write is a no-op, so retries are safe. Labels are retained even after their commit
    folders are removed.
    """

    def __init__(
        self, store: "Store", name: str, key: Sequence[str], layout: Layout
    ) -> None:
        self.key = list(key)
        self._layout = layout
        self._folder = Folder(store.spark, f"{store.path}/{name}")
        self._runs = Folder(store.spark, f"{store.path}/{_RUNS}")

    def exists(self) -> bool:
        return any(map(self._counts, reversed(self._attempts())))

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        attempts = (commit for commit in self._attempts() if commit.label == label)
        return any(map(self._counts, attempts)) or self._folder.has(
            f"{_LABELS}/{label}"
        )

    def read(
        self, where: Column | None = None, folder_filter: FolderFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        `where` is applied before old row versions are removed, which also narrows the changed-key
        lookup. If a row matches it, every newer version of that row must therefore match too. The
        same applies to `folder_filter`, which prunes partition folders by name before their files
        are listed.
        """
        if not (commits := self._current()):
            raise FileNotFoundError(f"no table has been written at {self._folder.path}")
        return self._merged(commits, where, folder_filter)

    def create_if_missing(self, schema: str) -> None:
        """Create an empty table if none exists, so that it can be read before the first write."""
        if not self.exists():
            self._mark(self._next_commit("full", None), StructType.fromDDL(schema))

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the resulting snapshot.

        A table written with `partition_by` can only be replaced, not appended to or upserted into.
        """
        self._commit(self._layout.arrange(rows), "full", partition_by, label)
        return self.read()

    def append(self, rows: DataFrame, *, label: str | None = None) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise ValueError("a table with a key takes upsert, not append")
        self._add(rows, label)

    def upsert(self, rows: DataFrame, *, label: str | None = None) -> None:
        """Insert or replace rows by key, writing only the given rows. Keys must not be null."""
        if not self.key:
            raise ValueError("upsert needs a table with a key")
        self._add(rows, label)

    def compact(self) -> None:
        """Compact all appends and upserts into one commit, so that reads need no merge."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List replaced, compacted or abandoned commit folders, which new readers do not use."""
        active = self._current()
        older = [c for c in self._attempts() if active and c.number < active[-1].number]
        return [
            self._folder.path_of(commit.name)
            for commit in older
            if commit not in active
        ]

    def stage(self, rows: DataFrame, run: str) -> DataFrame:
        """Stage a full snapshot and read it back. It becomes visible once `run` is committed."""
        commit = self._write(rows, "joint", (), run)
        self._mark(commit, rows.schema)
        return self._scan([commit], rows.schema).select(*rows.columns)

    def _add(self, rows: DataFrame, label: str | None) -> None:
        rows = self._layout.arrange(rows)
        if commits := self._current():
            expected = self._schema(commits[-1]).simpleString()
            actual = rows.schema.simpleString()
            if expected != actual:
                raise ValueError(
                    f"{self._folder.path} holds {expected} and cannot take {actual}"
                )
        self._commit(rows, "more", (), label)
        if len(self._current()) > MOST_COMMITS:
            self._fold_newest()

    def _fold_newest(self) -> None:
        """Compact the most recent commits into one.

        Starts with the last two and extends backwards, stopping before a commit that is larger
        than all newer ones combined. This limits write amplification.
        """
        commits = self._current()
        sizes = [self._folder.size_of(commit.name) for commit in commits]
        start_index = len(commits) - 2
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        compacted_rows = self._layout.arrange(self._merged(commits[start_index:]))
        self._commit(compacted_rows, f"since{commits[start_index].since}", (), None)

    def _merged(
        self,
        commits: Sequence[_Commit],
        where: Column | None = None,
        folder_filter: FolderFilter | None = None,
    ) -> DataFrame:
        """Merge commits on read, keeping only each key's latest version if the table has a key.

        Changed keys are computed first, so that stale rows can be dropped without shuffling the
        whole table.
        """
        schema = self._schema(commits[-1])
        predicate = lit(True) if where is None else where
        rows = self._scan(commits, schema, folder_filter).filter(predicate)
        if self.key and len(commits) > 1:
            changes = self._scan(commits[1:], schema, folder_filter).filter(predicate)
            latest = materialize_lookup(
                changes.groupBy(*self.key).agg(F.max("commit").alias("commit"))
            )
            keys_match = [rows[name] == latest[name] for name in self.key]
            rows = rows.join(
                latest, [*keys_match, rows["commit"] < latest["commit"]], "left_anti"
            )
        return rows.select(*schema.names)

    def _commit(
        self, rows: DataFrame, kind: str, partition_by: Sequence[str], label: str | None
    ) -> None:
        if label is None or not self.has_label(label):
            self._mark(self._write(rows, kind, partition_by, label), rows.schema)

    def _write(
        self, rows: DataFrame, kind: str, partition_by: Sequence[str], label: str | None
    ) -> _Commit:
        commit = self._next_commit(kind, label)
        partition_cols = partition_by or self._layout.partition_by
        rows.write.partitionBy(*partition_cols).parquet(
            self._folder.path_of(commit.name)
        )
        return commit

    def _next_commit(self, kind: str, label: str | None) -> _Commit:
        commit = _Commit(
            max((c.number for c in self._attempts()), default=0) + 1, kind, label
        )
        if not _COMMIT_FOLDER.fullmatch(commit.name):
            raise ValueError(
                f"a label takes letters, digits and underscores, not {label!r}"
            )
        return commit

    def _mark(self, commit: _Commit, schema: StructType) -> None:
        for previous_commit in self._current() if commit.kind != "more" else ():
            if previous_commit.label and previous_commit.kind != "joint":
                self._remember(previous_commit.label)
        self._folder.write_text(commit.marker, schema.json())

    def _remember(self, label: str) -> None:
        if not self._folder.has(label_marker := f"{_LABELS}/{label}"):
            self._folder.write_text(label_marker, "")

    def _counts(self, commit: _Commit) -> bool:
        is_published = commit.kind != "joint" or self._runs.has(commit.label)
        return is_published and self._folder.has(commit.marker)

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromJson(json.loads(self._folder.read_text(commit.marker)))

    def _attempts(self) -> list[_Commit]:
        """Return all commit attempts, including incomplete ones, oldest first."""
        matches = filter(None, map(_COMMIT_FOLDER.fullmatch, self._folder.names()))
        return [_Commit(int(match[1]), match[2], match[3]) for match in matches]

    def _current(self) -> list[_Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        commits = []
        for commit in reversed(self._attempts()):
            if (not commits or commit.number < commits[-1].since) and self._counts(
                commit
            ):
                commits.append(commit)
        return commits[::-1]

    def _scan(
        self,
        commits: Sequence[_Commit],
        schema: StructType,
        folder_filter: FolderFilter | None = None,
    ) -> DataFrame:
        spark, paths = self._folder.spark, [
            self._folder.path_of(c.name) for c in commits
        ]
        if folder_filter:
            paths = [
                f"{p}/{n}"
                for p in paths
                for n in Folder(spark, p).names()
                if folder_filter(n)
            ]
        read_schema = StructType(list(schema)).add("commit", "string")
        return (
            spark.read.schema(read_schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )


class Store:
    """A folder of named tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty scratch store for results that need not outlive the application."""
        return cls(spark, new_scratch_path(spark, "store"))

    def table(
        self, name: str, key: Sequence[str] = (), layout: Layout = Layout()
    ) -> Table:
        return Table(self, name, key, layout)

    @contextmanager
    def replacing(self) -> Iterator[Publish]:
        """Replace several tables atomically by writing a single marker when the block succeeds.

        Yields `publish(name, rows)`, which stages the rows and reads them back, so each step of a
        job uses the current run's tables and never those of an earlier run.
        """
        run = uuid4().hex
        yield lambda name, rows: self.table(name).stage(rows, run)
        Folder(self.spark, f"{self.path}/{_RUNS}").write_text(run, "")
