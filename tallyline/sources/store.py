"""A versioned store of Parquet tables with atomic multi-table commits.

Documents and reports each span two tables, and readers must never see one updated without the other.
Every write therefore goes to a new folder, and a small versioned commit file then lists the folders that
make up each table. Folders from a run that stopped before committing are never referenced. Nothing is
overwritten or deleted, so all earlier snapshots stay readable. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyline.ledger import Ledger
from tallyline.schemas import LEDGER_SCHEMAS, LOOKUP_COLUMNS
from tallyline.sources.files import Folder
from tallyline.workspace import run_concurrently

# Number of same-tier patches to compact into one. Tiered compaction keeps write amplification low.
PATCHES_PER_MERGE = 8


class Append(NamedTuple):
    """Append rows to a table."""

    rows: DataFrame


class Replace(NamedTuple):
    """Replace the entire table with these rows."""

    rows: DataFrame


class Upsert(NamedTuple):
    """Upsert `rows`, replacing all rows with a matching key, and delete `removed` keys. Writes only the changes."""

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None


Change = Append | Replace | Upsert


@dataclass(frozen=True)
class _Table:
    schema: dict
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    upserts: int = 0

    def columns(self) -> set[tuple[str, str]]:
        return {
            (column.name, column.dataType.simpleString())
            for column in StructType.fromJson(self.schema)
        }


@dataclass(frozen=True)
class Store:
    """A store snapshot. `write` and `mark` return a staged snapshot that others see only after `commit`.

    `marks` holds small metadata values committed atomically with the tables, such as a stream's last batch.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, _Table] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Store:
        """Open the snapshot at `version`, or the latest by default. A folder with no commits is an empty store."""
        commit_log = Folder(spark, f"{root}/_commits")
        version = _latest_version(commit_log) if version is None else version
        if version == 0:
            return cls(spark, root)
        manifest = json.loads(commit_log.read_text(_commit_name(version)))
        tables = {name: _Table(**table) for name, table in manifest["tables"].items()}
        return cls(spark, root, version, tables, manifest["marks"])

    @cached_property
    def ledger(self) -> Ledger:
        """The active orders, invoices and reports, excluding soft-deleted rows."""

        def read_active_rows(name: str) -> DataFrame:
            df = self.read(name)
            has_deleted_at = "deleted_at" in df.columns
            return (
                df.filter("deleted_at IS NULL").drop("deleted_at")
                if has_deleted_at
                else df
            )

        return Ledger(read_active_rows, self.read)

    @cached_property
    def gained(self) -> Ledger:
        """The rows added to the ledger tables since the first commit."""
        baseline = Store.open(self.spark, self.root, min(self.version, 1))

        def read_added_rows(name: str) -> DataFrame:
            if name not in baseline.tables:
                return self.read(name)
            table = self.tables[name]
            base_folder, *new_folders = table.folders
            if (
                table.upserts != baseline.tables[name].upserts
                or [base_folder] != baseline.tables[name].folders
            ):
                return self.read(name).join(baseline.read(name), "id", "left_anti")
            return (
                self._read(_Table(table.schema, new_folders))
                if new_folders
                else self.read(name).limit(0)
            )

        return Ledger(read_added_rows)

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the `if_absent` or ledger schema."""
        if name in self.tables:
            return self._read(self.tables[name])
        schema = if_absent or LEDGER_SCHEMAS.get(name)
        if schema is None:
            raise KeyError(f"The store at {self.root} has no table {name}")
        return self.spark.createDataFrame([], schema).limit(0)

    def last_appended(self, name: str) -> DataFrame:
        """Return the rows added to a table by the latest `Append`."""
        table = self.tables[name]
        return self._read(_Table(table.schema, table.folders[-1:]))

    def write(self, **changes: Change) -> Store:
        """Write changes to several tables concurrently, keyed by table name."""
        new_tables = run_concurrently(
            self.spark, *[partial(self._write, *change) for change in changes.items()]
        )
        return replace(self, tables={**self.tables, **dict(zip(changes, new_tables))})

    def link(self, name: str, path: str, schema: StructType) -> Store:
        """Register existing Parquet data as a table without copying it. The source data must stay in place."""
        table = _Table(schema.jsonValue(), [Folder(self.spark, path).location])
        return replace(self, tables={**self.tables, name: table})

    def forget(self, name: str) -> Store:
        """Drop a table from this and later snapshots without deleting its files."""
        return replace(
            self,
            tables={
                other: table for other, table in self.tables.items() if other != name
            },
        )

    def mark(self, **marks: Any) -> Store:
        """Set metadata entries in `marks`. Values must be JSON-serializable."""
        return replace(self, marks={**self.marks, **marks})

    def commit(self) -> Store:
        """Commit the staged snapshot. Raises `FileExistsError` if another writer has committed in the meantime."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "marks": self.marks,
        }
        commit_log = Folder(self.spark, f"{self.root}/_commits")
        commit_log.create_text(_commit_name(self.version + 1), json.dumps(manifest))
        return replace(self, version=self.version + 1)

    def _write(self, name: str, change: Change) -> _Table:
        table = None if isinstance(change, Replace) else self.tables.get(name)
        if table and (unexpected_columns := set(change.rows.dtypes) - table.columns()):
            raise ValueError(
                f"The table {name} has no columns {sorted(unexpected_columns)}"
            )
        if table is None:
            return _Table(
                change.rows.schema.jsonValue(), [self._save(name, change.rows)]
            )
        if isinstance(change, Append):
            return replace(
                table, folders=[*table.folders, self._save(name, change.rows)]
            )
        patch_df, key_columns, removed_df = change
        if removed_df is not None:
            tombstones_df = removed_df.selectExpr(*key_columns, "true AS _removed")
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        patches = [*table.patches, self._save(name, patch_df)]
        upserts = table.upserts + 1
        table = replace(table, key=list(key_columns), upserts=upserts)
        while upserts % PATCHES_PER_MERGE == 0:
            compacted_df = self._patched_rows(table, patches[-PATCHES_PER_MERGE:])
            patches[-PATCHES_PER_MERGE:], upserts = [
                self._save(name, compacted_df)
            ], upserts // PATCHES_PER_MERGE
        return replace(table, patches=patches)

    def _save(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{self.version + 1}-{uuid.uuid4().hex}"
        sorted_df = (
            df.sortWithinPartitions(LOOKUP_COLUMNS[name])
            if name in LOOKUP_COLUMNS
            else df
        )
        sorted_df.write.parquet(self._locate(folder))
        return folder

    def _patched_rows(self, table: _Table, folders: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest patch that contains it, including tombstones."""
        reader = self.spark.read.schema(
            StructType.fromJson(table.schema).add("_removed", "boolean")
        )
        patch_dfs = [reader.parquet(self._locate(folder)) for folder in folders]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        union_df = reduce(
            DataFrame.union,
            [df.withColumn("_age", lit(-i)) for i, df in enumerate(patch_dfs)],
        )
        with_min_age_df = union_df.withColumn(
            "_least", F.min("_age").over(Window.partitionBy(*table.key))
        )
        return with_min_age_df.filter("_age = _least").drop("_age", "_least")

    def _read(self, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)

        def scan(folders: Sequence[str]) -> DataFrame:
            return self.spark.read.schema(schema).parquet(*map(self._locate, folders))

        base_df = scan(table.folders)
        if not table.patches:
            return base_df
        unchanged_df = base_df.join(
            scan(table.patches), list(table.key), "left_anti"
        ).select(schema.names)
        return unchanged_df.union(
            self._patched_rows(table, table.patches)
            .filter("_removed IS NULL")
            .drop("_removed")
        )

    def _locate(self, folder: str) -> str:
        """Resolve a folder path. Linked data uses a full URI; the store's own folders are relative to its root."""
        return folder if ":" in folder else f"{self.root}/{folder}"


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _latest_version(commit_log: Folder) -> int:
    """Find the latest version by galloping search. Versions are contiguous, so no full listing is needed."""
    version, step = 0, 1
    while step:
        if commit_log.contains(_commit_name(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
