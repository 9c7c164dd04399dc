"""A directory of versioned Parquet tables with atomic multi-table commits.

Spark writes each change to a new directory, `<table>/<version>/`. Once all writes have succeeded, a
small manifest in `_commits/` records the directories that make up each table. Readers use the latest
manifest, so an interrupted run leaves the previous snapshot visible. Nothing is overwritten or
deleted. A warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coachlake.session import concurrently, shared_folder
from coachlake.sources import files

Target = str | os.PathLike | None

_log = logging.getLogger(__name__)


class TableManifest(NamedTuple):
    """A table's schema and its data directories, relative to the warehouse root.

    The first `compacted` directories of an appended table need no further compaction.
    """

    schema: dict
    folders: list[str]
    compacted: int = 0


class Warehouse(Mapping[str, DataFrame]):
    """A snapshot of tables by name, as of commit `version` (the latest by default)."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, version: int | None = None
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, os.fspath(folder))
        self.version = self._latest_version() if version is None else version
        self.listings: dict[str, TableManifest] = {}
        self.progress: dict[str, Any] = {}
        if self.version:
            state = json.loads(files.read_text(spark, self._commit_file(self.version)))
            for name, entry in state["tables"].items():
                self.listings[name] = TableManifest(
                    *(entry[field] for field in TableManifest._fields)
                )
            self.progress = state["progress"]

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.listings[name])

    def __contains__(self, name: object) -> bool:
        return name in self.listings

    def __iter__(self) -> Iterator[str]:
        return iter(self.listings)

    def __len__(self) -> int:
        return len(self.listings)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external readers."""
        return [f"{self.folder}/{folder}" for folder in self.listings[name].folders]

    def last_appended(self, name: str) -> DataFrame:
        """Return the rows added to a table by the latest `Append`."""
        manifest = self.listings[name]
        return self.read(manifest._replace(folders=manifest.folders[-1:]))

    def listing_for(self, name: str, df: DataFrame) -> TableManifest:
        """Return the table's manifest (empty for a new table), raising if `df` has another schema."""
        manifest = self.listings.get(name, TableManifest(df.schema.jsonValue(), []))
        stored_schema = StructType.fromJson(manifest.schema).simpleString()
        if stored_schema != df.schema.simpleString():
            raise ValueError(
                f"{name} has the columns {stored_schema}, not {df.schema.simpleString()}"
            )
        return manifest

    def read(self, manifest: TableManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{folder}" for folder in manifest.folders)
        )

    def write(self, name: str, df: DataFrame) -> str:
        """Write `df` to a new data directory of a table. It is not visible until committed."""
        folder = f"{name}/{files.unique_name(f'v{self.version + 1:06d}')}"
        df.write.parquet(f"{self.folder}/{folder}")
        return folder

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables with the given schemas, skipping any that already exist."""
        if missing_tables := [name for name in schemas if name not in self]:
            self.commit(
                *(SetFolders(name, schemas[name], []) for name in missing_tables)
            )

    def commit(
        self, *changes: Change, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Write the changes and commit them atomically, along with any progress metadata."""
        table_names = [change.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit may change each table once, not {table_names}")
        manifests = concurrently(
            self.spark, lambda change: change.write_to(self), changes
        )
        self._publish(dict(zip(table_names, manifests)), progress or {})

    def compact(self, at_least: int = 2) -> None:
        """Compact each table's appends since its last compaction, if there are `at_least` or more."""
        for name, manifest in list(self.listings.items()):
            uncompacted_folders = manifest.folders[manifest.compacted :]
            if len(uncompacted_folders) >= at_least:
                df = self.read(manifest._replace(folders=uncompacted_folders)).hint(
                    "rebalance"
                )
                folders = [
                    *manifest.folders[: manifest.compacted],
                    self.write(name, df),
                ]
                self._publish(
                    {
                        name: TableManifest(
                            manifest.schema, folders, compacted=len(folders)
                        )
                    },
                    {},
                )

    def superseded(self) -> list[str]:
        """List directories unreferenced by this commit, safe to delete once no run is using them."""
        return [
            f"{self.folder}/{name}/{version}"
            for name, manifest in self.listings.items()
            for version in files.list_names(self.spark, f"{self.folder}/{name}")
            if not any(
                folder.startswith(f"{name}/{version}") for folder in manifest.folders
            )
        ]

    def _publish(
        self,
        updated_manifests: Mapping[str, TableManifest],
        progress: Mapping[str, Any],
    ) -> None:
        manifests = {**self.listings, **updated_manifests}
        progress = {**self.progress, **progress}
        tables = {name: manifest._asdict() for name, manifest in manifests.items()}
        state = json.dumps({"tables": tables, "progress": progress})
        files.create_text(self.spark, self._commit_file(self.version + 1), state)
        self.version, self.listings, self.progress = (
            self.version + 1,
            manifests,
            progress,
        )
        _log.info(
            "commit %d to %s: %s",
            self.version,
            self.folder,
            ", ".join(updated_manifests),
        )

    def _latest_version(self) -> int:
        file_names = files.list_names(self.spark, f"{self.folder}/_commits")
        return max(
            (int(n.removesuffix(".json")) for n in file_names if n.endswith(".json")),
            default=0,
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:09d}.json"


def target_folder(spark: SparkSession, target: Target, job_name: str) -> str:
    """Return a job's output directory: `target` if given, or a new path under `shared_folder`."""
    return os.fspath(target or f"{shared_folder(spark)}/{files.unique_name(job_name)}")


def open_target(spark: SparkSession, target: Target, job_name: str) -> Warehouse:
    return Warehouse(spark, target_folder(spark, target, job_name))


@dataclass(frozen=True)
class SetFolders:
    """Point a table at data directories already written by `Warehouse.write`."""

    name: str
    schema: StructType
    folders: list[str]

    def write_to(self, warehouse: Warehouse) -> TableManifest:
        return TableManifest(self.schema.jsonValue(), self.folders)


@dataclass(frozen=True)
class Replace:
    """Replace a table's contents with `rows`."""

    name: str
    rows: DataFrame

    def write_to(self, warehouse: Warehouse) -> TableManifest:
        return TableManifest(
            self.rows.schema.jsonValue(), [warehouse.write(self.name, self.rows)]
        )


@dataclass(frozen=True)
class Append:
    """Append `rows` to a table without rewriting it.

    If `onto` is given, it replaces the table's contents before the append. `check` receives the
    appended rows as read back from storage, and can raise to abort the commit.
    """

    name: str
    rows: DataFrame
    onto: DataFrame | None = None
    check: Callable[[DataFrame], None] | None = None

    def write_to(self, warehouse: Warehouse) -> TableManifest:
        if self.onto is None:
            manifest = warehouse.listing_for(self.name, self.rows)
            dfs = [self.rows]
        else:
            manifest = TableManifest(self.rows.schema.jsonValue(), [])
            dfs = [self.onto.select(*self.rows.columns), self.rows]
        new_folders = concurrently(
            warehouse.spark, partial(warehouse.write, self.name), dfs
        )
        if self.check:
            self.check(warehouse.read(manifest._replace(folders=new_folders[-1:])))
        return manifest._replace(folders=manifest.folders + new_folders)


Change = SetFolders | Replace | Append
