"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so jobs write to new folders and then publish one small JSON
manifest that lists the folders of each table. Readers see either the old snapshot or the new one,
a failed job affects neither, and nothing is overwritten or deleted. Keyed tables are
range-partitioned by key, and log tables are partitioned by run. A folder without manifests is read
as a plain folder of ``<table>.parquet``. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable
from decimal import Decimal
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from onefold.model import Table
from onefold.operators.frames import union_all
from onefold.sources import files, ranges
from onefold.sources.ranges import RANGE_COLUMN, RangeLayout, Partition
from onefold.sources.scratch import stage_records
from onefold.sources.tables import COMPRESSION, conform_to_schema, table_path


class SchemaError(ValueError):
    """A table or one of its declared columns is missing."""


class SourceChangedError(RuntimeError):
    """A plain source table has changed since the store was cloned from it."""


class TableStore:
    """A snapshot of the tables in a folder, the latest by default, plus this writer's uncommitted changes.

    Changes are visible to this instance immediately and to other readers after ``commit``. ``notes``
    holds job state that is committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.version = self._latest_version() if version is None else version
        manifest = {"tables": {}, "notes": {}, "borrowed": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
        self._tables = {
            name: [Partition(*part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        self.notes: dict[str, Any] = manifest["notes"]
        self._borrowed: dict[str, str] = manifest["borrowed"]

    def has(self, table: Table) -> bool:
        return table.name in self._tables or bool(self.parts(table))

    def parts(self, table: Table) -> list[Partition]:
        if table.name not in self._tables:
            plain_path = table_path(self.folder, table)
            return (
                [Partition(plain_path)] if files.exists(self.spark, plain_path) else []
            )
        for folder in self._plain_folders(table):
            if (
                folder in self._borrowed
                and files.signature(self.spark, folder) != self._borrowed[folder]
            ):
                raise SourceChangedError(
                    f"{folder} has changed since {self.folder} was cloned from it."
                )
        return list(self._tables[table.name])

    def read(self, table: Table, around: DataFrame | None = None) -> DataFrame:
        """Read the table with its declared schema, pruning partitions by the keys in ``around``; empty if never written."""
        parts = self.parts(table)
        return ranges.scan(
            self.spark,
            table,
            parts if around is None else ranges.prune_partitions(table, parts, around),
        )

    def read_since(self, table: Table, min_counter: int | None) -> DataFrame:
        """Read rows whose ``counter`` is at least ``min_counter``, skipping other partitions; empty for ``None``."""
        parts = [] if min_counter is None else self.parts(table)
        recent_df = ranges.scan(
            self.spark,
            table,
            (p for p in parts if p.highest is None or p.highest >= min_counter),
        )
        return recent_df.filter(recent_df[table.counter] >= min_counter)

    def read_run(self, table: Table, run: int) -> DataFrame:
        """Read the rows that the given run appended to a log table."""
        return ranges.scan(
            self.spark, table, (part for part in self.parts(table) if part.start == run)
        )

    def require(self, table: Table) -> DataFrame:
        """Read the table, raising ``SchemaError`` for a missing table or column instead of returning nulls."""
        if not self.has(table):
            raise SchemaError(f"Table {table.name} is missing from {self.folder}.")
        for folder in self._plain_folders(table):
            if missing := set(table.columns) - set(
                self.spark.read.parquet(folder).columns
            ):
                raise SchemaError(
                    f"Table {table.name} in {folder} lacks {', '.join(sorted(missing))}."
                )
        return self.read(table)

    def totals(self, table: Table) -> tuple[int, Decimal]:
        return ranges.totals(self.spark, table, self.parts(table))

    def highest(self, table: Table) -> int:
        return ranges.highest(self.spark, table, self.parts(table))

    def signature(self, tables: Iterable[Table]) -> str:
        """Return a fingerprint that changes whenever any of the tables changes."""
        existing = [table for table in tables if self.has(table)]
        signatures = [
            files.signature(self.spark, folder)
            for table in existing
            for folder in self._plain_folders(table)
        ]
        return sha256(
            json.dumps([signatures, *map(self.parts, existing)]).encode()
        ).hexdigest()

    def adopt(self, source: TableStore, tables: Iterable[Table]) -> None:
        """Shallow-clone another store's tables. Plain tables can be replaced externally, so record their signatures."""
        for table in filter(source.has, tables):
            self._tables[table.name] = source.parts(table)
            self._borrowed |= {
                folder: files.signature(self.spark, folder)
                for folder in source._plain_folders(table)
            }

    def replace(self, table: Table, df: DataFrame) -> None:
        layout = RangeLayout(table, [], df)
        self._tables[table.name] = layout.write(
            layout.dealt(df), self._new_folder(table)
        )

    def layout(self, table: Table, keys: DataFrame) -> RangeLayout:
        """Return the table's range partitioning after inserting ``keys``. It is valid until the table changes."""
        return RangeLayout(table, self.parts(table), keys)

    def rewrite(
        self,
        table: Table,
        keys: DataFrame | RangeLayout,
        transform: Callable[[DataFrame, RangeLayout], DataFrame],
    ) -> None:
        """Rewrite the partitions covering ``keys`` (a DataFrame or its ``layout``) by applying ``transform`` to their rows."""
        layout = keys if isinstance(keys, RangeLayout) else self.layout(table, keys)
        with layout.stored() as existing_df:
            self._tables[table.name] = layout.write(
                transform(existing_df, layout), self._new_folder(table)
            )

    def merge(
        self, table: Table, updates_df: DataFrame, removed_keys: DataFrame | None = None
    ) -> DataFrame:
        """Delete the rows matching ``removed_keys``, upsert ``updates_df`` by key, and return the staged updates."""
        updates_df = stage_records(
            conform_to_schema(updates_df, table), f"changed-{table.name}"
        )
        keys = union_all(
            df.select(*table.key) for df in (updates_df, removed_keys) if df is not None
        )

        def upsert(existing_df: DataFrame, layout: RangeLayout) -> DataFrame:
            unchanged_df = existing_df.join(
                layout.located(keys), layout.on, "left_anti"
            )
            return unchanged_df.unionByName(
                layout.located(updates_df).repartition(RANGE_COLUMN)
            )

        self.rewrite(table, keys, upsert)
        return updates_df

    def append(self, table: Table, df: DataFrame, run: int) -> None:
        """Append rows to the run's partition of a log table. Concurrent steps may append to the same one."""
        folder = f"{self.folder}/{table.name}/run={run}/{uuid4().hex}"
        conform_to_schema(df, table).write.parquet(
            folder, compression=COMPRESSION["parquet"]
        )
        self._tables.setdefault(table.name, self.parts(table)).append(
            Partition(folder, run)
        )

    def commit(self) -> None:
        """Publish all changes atomically; raise ``FileExistsError`` if another writer committed first."""
        manifest = json.dumps(
            {"tables": self._tables, "notes": self.notes, "borrowed": self._borrowed}
        )
        files.write_text_atomically(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.version += 1

    def _plain_folders(self, table: Table) -> list[str]:
        plain_path = table_path(self.folder, table)
        folders = [
            part.folder
            for part in self._tables.get(table.name, [Partition(plain_path)])
        ]
        return [
            folder
            for folder in folders
            if folder == plain_path or folder in self._borrowed
        ]

    def _new_folder(self, table: Table) -> str:
        return f"{self.folder}/{table.name}/{self.version + 1:08d}-{uuid4().hex}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no listing is needed."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )


def open_or_clone_store(
    spark: SparkSession, source_folder: str, folder: str, tables: Iterable[Table]
) -> TableStore:
    """Open the store in ``folder``. If it is new, shallow-clone the given tables from ``source_folder``."""
    store = TableStore(spark, folder)
    if not store.version:
        store.adopt(TableStore(spark, source_folder), tables)
        store.commit()
    return store
