"""Parquet tables that follow the write-audit-publish pattern.

    users_table/0000000002-whole-3f2a9c1d/rejected=false/    accepted rows of one commit
    users_table/0000000002-whole-3f2a9c1d/rejected=true/     quarantined rows
    users_table/_published/0000000002-whole-3f2a9c1d         empty commit marker, created last

A write is visible only once its commit marker exists. Readers never see partial data, a failed job
leaves the previous version in place, and no directory has to be renamed or deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.types import StructType

from cartmill.errors import BadDataError, StorageError
from cartmill.operators.constraints import REJECT_REASON, KeyCheck, check_key
from cartmill.schemas import COUNT, FLAG, INT, TEXT, Table, record
from cartmill.session import empty_dataframe
from cartmill.storage.folders import Folder, RunOwnedFolder
from cartmill.storage.scratch import resolve_output_folder

log = logging.getLogger(__name__)

_COMMIT_MARKERS_DIR = "_published"
_ACCEPTED = "rejected=false"
_REJECTED = "rejected=true"
_WRITE_HISTORY_SCHEMA = record(
    table_name=TEXT, run=INT, row_count=COUNT, superseded=FLAG, folder=TEXT
)


class _TableCommit(NamedTuple):
    """A commit directory holding either a full snapshot or rows appended to earlier commits.

    Names sort by version. Within a version, a snapshot sorts after an append.
    """

    version: int
    is_whole: bool
    name: str

    @classmethod
    def named(cls, name: str) -> _TableCommit:
        version, kind, _ = name.split("-")
        return cls(int(version), kind == "whole", name)


class Warehouse:
    """Versioned tables under one root directory. Each table supports one writer at a time.

    Rows passed to `replace` or `append` may have a `reject_reason`. Rows where it is non-null are
    quarantined in the same pass that writes the accepted rows.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._own_writes: dict[str, RunOwnedFolder] = {}

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Warehouse:
        """Open the warehouse in `output_dir`, or a new scratch warehouse if none is given."""
        return cls(resolve_output_folder(spark, output_dir))

    def versions(self, table: Table) -> list[int]:
        """Return the table's active versions: its latest snapshot, then any later appends."""
        return [commit.version for commit in self._current_writes(table)]

    def version(self, table: Table) -> int:
        """Return the table's latest version, or 0 if nothing has been published."""
        return next((commit.version for commit in self._writes_from_last(table)), 0)

    def has(self, table: Table) -> bool:
        return self.version(table) > 0

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of the table."""
        commits = self._current_writes(table)
        if not commits:
            raise StorageError(f"there is no table {table.name} in {self.folder.path}")
        return self._scan(table, commits)

    def read_versions(self, table: Table, versions: Collection[int]) -> DataFrame:
        """Read the rows written by the given active `versions` of the table."""
        return self._scan(
            table, [c for c in self._current_writes(table) if c.version in versions]
        )

    def rejected(self, table: Table) -> DataFrame:
        """Read the table's quarantined rows, each with its reject reason."""
        folders = (
            self._place(table, commit) / _REJECTED
            for commit in self._current_writes(table)
        )
        paths = [folder.pattern for folder in folders if folder.exists()]
        if not paths:
            return empty_dataframe(
                self.spark, table.extended(**{REJECT_REASON: TEXT}).schema
            )
        return self.spark.read.parquet(*paths)

    def register(self, table: Table, database: str) -> None:
        """Register the latest snapshot as an external table in the Spark catalog."""
        commits = self._current_writes(table)
        if len(commits) != 1:
            raise StorageError(
                f"{table.name} is not one whole write in {self.folder.path}"
            )
        location = (self._place(table, commits[0]) / _ACCEPTED).qualified_path
        params = {"table": f"{database}.{table.name}", "location": location}
        definition = f"({table.schema.toDDL()}) USING parquet LOCATION :location"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) {definition}", params
        )
        self.spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :location", params)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        strict: bool = False,
        key_check: KeyCheck | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` as `version` (default: next) and return the stored rows.

        Nothing is published if `strict` is set and a row is rejected, or if `key_check` is
        "fail" and a key is null or duplicated.
        """
        commit = self._new_write(
            table, version or self.version(table) + 1, is_whole=True
        )
        self._write(table, commit, df, strict)
        stored_df = self._scan(table, [commit])
        if key_check:
            check_key(stored_df, table, key_check)
        self._markers(table).mark(commit.name)
        return stored_df

    def append(
        self,
        table: Table,
        df: DataFrame,
        version: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append `df` as `version` if it is newer than the table's, so retries are idempotent.

        `validate` is called with the written rows. If it raises, they are not published.
        """
        if version > self.version(table):
            commit = self._new_write(table, version, is_whole=False)
            self._write(table, commit, df, strict=False)
            if validate:
                validate(self._scan(table, [commit]))
            self._markers(table).mark(commit.name)

    def list_writes(self, tables: Sequence[Table]) -> DataFrame:
        """Return the tables' commit history, with each commit's version (`run`) and `folder`.

        `row_count` is the folder's current row count, and `superseded` flags commits replaced by
        a later one. Uncommitted writes are not listed.
        """
        history_dfs = [empty_dataframe(self.spark, _WRITE_HISTORY_SCHEMA)]
        for table in tables:
            active = self._current_writes(table)
            for commit in map(_TableCommit.named, self._markers(table).names()):
                commit_dir = self._place(table, commit)
                df = self._scan(table, [commit] if commit_dir.exists() else [])
                values = (
                    table.name,
                    commit.version,
                    count("*"),
                    commit not in active,
                    commit_dir.path,
                )
                history_dfs.append(df.agg(*map(lit, values)))
        return reduce(DataFrame.union, history_dfs)

    def free_superseded(self, table: Table) -> None:
        """Delete superseded snapshots written by this instance, keeping their commit markers."""
        active_names = {commit.name for commit in self._current_writes(table)}
        for name in self._markers(table).names():
            if name not in active_names and name in self._own_writes:
                self._own_writes.pop(name).remove()

    def _new_write(self, table: Table, version: int, is_whole: bool) -> _TableCommit:
        kind = "whole" if is_whole else "added"
        folder = RunOwnedFolder(self.folder / table.name, f"{version:010d}-{kind}")
        if is_whole:
            self._own_writes[folder.name] = folder
        return _TableCommit.named(folder.name)

    def _write(
        self, table: Table, commit: _TableCommit, df: DataFrame, strict: bool
    ) -> None:
        commit_dir = self._place(table, commit)
        conformed_df = conform_to_schema(df, table)
        options = {"parquet.page.row.count.limit": table.page_rows}
        if REJECT_REASON not in conformed_df.columns:
            conformed_df.write.options(**options).parquet((commit_dir / _ACCEPTED).path)
            return

        flagged_df = conformed_df.withColumn("rejected", isnotnull(REJECT_REASON))
        flagged_df.write.options(**options).parquet(
            commit_dir.path, partitionBy="rejected"
        )
        (commit_dir / _ACCEPTED).create()
        if (quarantine := commit_dir / _REJECTED).exists():
            if strict:
                raise BadDataError(
                    f"{table.name} is not published: see {quarantine.path}"
                )
            log.warning("%s: rejected rows are in %s", table.name, quarantine.path)

    def _scan(self, table: Table, commits: Sequence[_TableCommit]) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, table.schema)
        paths = ((self._place(table, commit) / _ACCEPTED).pattern for commit in commits)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _current_writes(self, table: Table) -> list[_TableCommit]:
        return sorted(self._writes_from_last(table))

    def _writes_from_last(self, table: Table) -> Iterator[_TableCommit]:
        """Yield published commits, newest first, up to and including the latest snapshot."""
        for commit in map(_TableCommit.named, self._markers(table).names_from_last()):
            yield commit
            if commit.is_whole:
                return

    def _place(self, table: Table, commit: _TableCommit) -> Folder:
        return self.folder / table.name / commit.name

    def _markers(self, table: Table) -> Folder:
        return self.folder / table.name / _COMMIT_MARKERS_DIR


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Put the table's columns first and cast them to their declared types, failing on overflow."""
    extra_fields = [field for field in df.schema if field.name not in table.columns]
    reordered_df = df.select(*table.columns, *(field.name for field in extra_fields))
    return reordered_df.to(StructType([*table.schema, *extra_fields]))
