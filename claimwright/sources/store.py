"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each table version to a new directory. A commit then adds one numbered JSON manifest listing
the current directories, so readers see all of a job's changes or none, and earlier releases stay readable.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimwright.errors import ConcurrentWriteError, SourceError
from claimwright.sources.files import Location

MAX_APPENDED_PARTS = 256

_PART = "store_part"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, the directories by part name, and the release that last modified it."""

    schema: str
    parts: dict[str, str]
    version: int


class Release:
    """A snapshot of a store's tables and job state at one commit."""

    def __init__(
        self,
        store: "TableStore",
        version: int,
        tables: dict[str, StoredTable],
        state: dict,
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.tables = tables
        self.state = state

    def has(self, name: str) -> bool:
        """Return whether the table is in this release and all of its directories still exist."""
        return name in self.tables and all(
            Location(self.spark, path).exists() for path in self.paths(name)
        )

    def paths(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, optionally limited to the given parts."""
        part_dirs = self._table(name).parts
        return [
            f"{self.store.root}/{part_dirs[part]}"
            for part in part_dirs
            if parts is None or part in parts
        ]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._table(name).schema))

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given parts."""
        return self.spark.read.schema(self.schema(name)).parquet(
            *self.paths(name, parts)
        )

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise SourceError(
                f"{self.store.root} holds no table {name}; run the step that writes it first"
            )
        return self.tables[name]


class Draft(Release):
    """An uncommitted release. Its staged tables can be read and validated before other readers see them.

    Exiting a ``with`` block deletes the directories that this draft wrote but did not commit.
    """

    def __init__(self, base: Release):
        super().__init__(
            base.store, base.version + 1, dict(base.tables), dict(base.state)
        )
        self._committed = base.tables
        self._own_folders: dict[str, list[str]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.revert(*self._own_folders)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return it as read back from storage."""
        self._set(name, rows.schema, {"all": self._save(name, rows, partition_by)})
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows matching the table's schema and return only those rows, read back from storage."""
        return self._extend(name, rows.schema, self._save(name, rows))

    def append_routed(
        self, rows: DataFrame, target_table: Column, names: Sequence[str]
    ) -> list[DataFrame]:
        """Append each row to the table in ``names`` selected by ``target_table``, using a single write."""
        table_dirs = self._save_split(
            "+".join(names), rows.withColumn(_PART, target_table), names
        )
        return [self._extend(name, rows.schema, table_dirs.get(name)) for name in names]

    def write_empty(self, name: str, schema: StructType) -> None:
        """Overwrite the table with an empty one without running a Spark job."""
        self._set(name, schema, {})

    def revert(self, *names: str) -> None:
        """Roll back uncommitted changes to the given tables."""
        for name in names:
            self.tables.pop(name, None)
            if name in self._committed:
                self.tables[name] = self._committed[name]
            for directory in self._own_folders.pop(name, []):
                Location(self.spark, f"{self.store.root}/{directory}").remove()

    def commit(self, **state: Any) -> None:
        """Atomically commit the staged changes and the given state entries. The draft remains usable."""
        self.state.update(state)
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "state": self.state,
        }
        # If publishing fails with an unknown outcome, the directories may be committed and must not be deleted.
        staged_dirs, self._own_folders = self._own_folders, {}
        if not self.store.commit_file(self.version).publish_text(
            json.dumps(manifest, default=str)
        ):
            self._own_folders = staged_dirs
            raise ConcurrentWriteError(
                f"Another writer committed to {self.store.root} first"
            )
        self._committed = dict(self.tables)
        self.version += 1

    def _save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        directory = f"{name}/v{self.version}-{uuid4().hex}"
        self._own_folders.setdefault(name, []).append(directory)
        rows.write.parquet(
            f"{self.store.root}/{directory}", partitionBy=list(partition_by)
        )
        return directory

    def _save_split(
        self, name: str, rows: DataFrame, parts: Collection[str]
    ) -> dict[str, str]:
        """Write one partition directory per part and return the non-empty ones, keyed by part name."""
        directory = self._save(name, rows, [_PART])
        children = Location(self.spark, f"{self.store.root}/{directory}").children()
        return {
            part: f"{directory}/{_PART}={part}"
            for part in parts
            if f"{_PART}={part}" in children
        }

    def _extend(
        self, name: str, schema: StructType, directory: str | None
    ) -> DataFrame:
        """Add a part. Every ``MAX_APPENDED_PARTS`` appended parts are compacted into one that is not recompacted."""
        parts = self._parts(name)
        appended = [part for part in parts if part.startswith("appended")]
        if len(appended) >= MAX_APPENDED_PARTS:
            compacted_dir = self._save(name, self.read(name, appended))
            parts = {part: parts[part] for part in parts if part not in appended} | {
                compacted_dir: compacted_dir
            }
        new_parts = {f"appended-{uuid4().hex}": directory} if directory else {}
        self._set(name, schema, parts | new_parts)
        return self.read(name, new_parts)

    def _parts(self, name: str) -> dict[str, str]:
        return self.tables[name].parts if name in self.tables else {}

    def _set(self, name: str, schema: StructType, parts: dict[str, str]) -> None:
        self.tables[name] = StoredTable(schema.json(), parts, self.version)


class TableStore:
    """A directory of versioned tables. Releases are numbered from 1; release 0 is the empty store."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def release(self, version: int | None = None) -> Release:
        """Load a release, the latest by default. Read related tables from the same release for consistency."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.commit_file(version).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self, version, tables, manifest["state"])

    def draft(self) -> Draft:
        """Create a draft of the next release from the current one."""
        return Draft(self.release())

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.release(version).read(name)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table in its own commit and return it as read back from storage."""
        with self.draft() as draft:
            stored_df = draft.write(name, rows, partition_by)
            draft.commit()
        return stored_df

    def history(self, name: str) -> list[int]:
        """Return the release versions that modified the table, newest first."""
        versions, release = [], self.release()
        while name in release.tables:
            versions.append(release.tables[name].version)
            release = self.release(versions[-1] - 1)
        return versions

    def latest_version(self) -> int:
        """Find the latest version by exponential search, which avoids listing a long commit history."""

        def is_missing(version: int) -> bool:
            return not self.commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_releases/{version:012d}.json")
