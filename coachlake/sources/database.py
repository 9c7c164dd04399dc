"""Access to a job's source tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coachlake.functions.parsing import cast_or_fail
from coachlake.model import SCHEMAS
from coachlake.sources import files
from coachlake.sources.warehouse import Append, Warehouse

Layer = str | os.PathLike | Mapping[str, DataFrame]
Source = Layer | Sequence[Layer]

# Reader options by file extension. A row that does not match the schema fails the read.
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
    },
}


class Export(Mapping[str, DataFrame]):
    """A directory of `<table>.<format>` files or subdirectories, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        name_parts = (name.rpartition(".") for name in files.list_names(spark, folder))
        self._formats = {
            name: fmt
            for name, _, fmt in name_parts
            if name in SCHEMAS and fmt in _FORMAT_OPTIONS
        }

    def __getitem__(self, name: str) -> DataFrame:
        fmt = self._formats[name]
        return self.spark.read.load(
            self.paths(name), fmt, SCHEMAS[name], **_FORMAT_OPTIONS[fmt]
        )

    def __contains__(self, name: object) -> bool:
        return name in self._formats

    def __iter__(self) -> Iterator[str]:
        return iter(self._formats)

    def __len__(self) -> int:
        return len(self._formats)

    def paths(self, name: str) -> list[str]:
        return [f"{self.folder}/{name}.{self._formats[name]}"]

    def stream(self, name: str, max_files: int | None) -> DataFrame:
        fmt = self._formats[name]
        (path,) = self.paths(name)
        if not files.is_folder(self.spark, path):
            # File streams only accept directories and globs, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.{fmt}}}"
        options = _FORMAT_OPTIONS[fmt] | (
            {"maxFilesPerTrigger": max_files} if max_files else {}
        )
        return self.spark.readStream.load(path, fmt, SCHEMAS[name], **options)


class Database(Mapping[str, DataFrame]):
    """A layered mapping of table names to DataFrames, where later layers override earlier ones."""

    def __init__(self, spark: SparkSession, layers: Iterable[Mapping[str, DataFrame]]):
        self.spark = spark
        self._layers = list(layers)
        self._home = {name: layer for layer in self._layers for name in layer}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._layer_of(name)[name]
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._home

    def __iter__(self) -> Iterator[str]:
        return iter(self._home)

    def __len__(self) -> int:
        return len(self._home)

    def with_tables(self, **tables: DataFrame) -> Database:
        """Return a copy of this database with the given tables added or overridden."""
        return Database(self.spark, [*self._layers, tables])

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in a table's directory."""
        layer = self._layer_of(name)
        if not isinstance(layer, Export):
            raise ValueError(
                f"to be streamed, {name} must come from a folder of plain files"
            )
        return layer.stream(name, max_files)

    def fingerprint(self, table_names: Iterable[str]) -> str:
        """Return a hash that lets a resumed run detect whether these tables have changed."""
        version_stamps = []
        for name in table_names:
            paths = self._paths(name)
            if paths is None:
                version_stamps.append(f"{name} {self[name].semanticHash()}")
            else:
                version_stamps += [
                    files.version_stamp(self.spark, path) for path in paths
                ]
        return hashlib.sha256("\n".join(version_stamps).encode()).hexdigest()

    def extended(self, name: str, df: DataFrame, warehouse: Warehouse) -> Append:
        """Build an `Append` that leaves `warehouse` with this database's table plus `df`.

        If the table is read from the same warehouse, only the new rows are written. Otherwise the
        source table is copied first, replacing any earlier output so that reruns are idempotent.
        """
        if name not in self:
            return Append(name, df, onto=df.limit(0) if name in warehouse else None)
        in_place = name in warehouse and self._paths(name) == warehouse.paths(name)
        return Append(name, df, onto=None if in_place else self[name])

    def _layer_of(self, name: str) -> Mapping[str, DataFrame]:
        if name not in self._home:
            raise KeyError(
                f"the source has no table {name}; it has {sorted(self._home)}"
            )
        return self._home[name]

    def _paths(self, name: str) -> list[str] | None:
        layer = self._layer_of(name)
        return layer.paths(name) if isinstance(layer, Export | Warehouse) else None


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open an export directory, a warehouse directory, a mapping of DataFrames, or a list of these.

    In a list, later entries override the tables of earlier ones. A warehouse is pinned to its
    current commit, so a job reads a consistent snapshot for its entire run.
    """
    if isinstance(source, Database):
        return source
    layers = source if isinstance(source, list | tuple) else [source]
    return Database(spark, [_open_layer(spark, layer) for layer in layers])


def _open_layer(spark: SparkSession, layer: Layer) -> Mapping[str, DataFrame]:
    if isinstance(layer, Warehouse):
        return Warehouse(spark, layer.folder, layer.version)
    if isinstance(layer, Mapping):
        return {name: _cast_to_declared_types(name, df) for name, df in layer.items()}
    folder = os.fspath(layer)
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    warehouse = Warehouse(spark, folder)
    return warehouse if warehouse.version else Export(spark, folder)


def _cast_to_declared_types(name: str, df: DataFrame) -> DataFrame:
    """Cast columns to the types in the table's declared schema.

    External sources such as JDBC often have narrower key types and unbounded decimals.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        f
        for f in SCHEMAS.get(name, [])
        if actual_types.get(f.name, f.dataType) != f.dataType
    ]
    return df.withColumns(
        {f.name: cast_or_fail(f.name, f.dataType) for f in mismatched_fields}
    )
