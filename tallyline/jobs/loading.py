"""Initialize a store from an existing copy of the ledger."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyline.functions.money import AMOUNT
from tallyline.jobs.ids import append_with_ids, reserve_ids
from tallyline.ledger import Ledger
from tallyline.operators import integrity
from tallyline.schemas import (
    TABLE_DEPENDENCY_LEVELS,
    INVOICE,
    LEDGER_SCHEMAS,
    LINE_TABLES,
    ORDER,
    ForeignKey,
)
from tallyline.sources.store import Replace, Store, Upsert
from tallyline.sources.tables import table_path
from tallyline.workspace import discarding_intermediates, materialize_all


def _link_and_reserve_ids(
    store: Store, data_dir: str, table_names: Iterable[str]
) -> Store:
    for name in table_names:
        store = store.link(
            name, table_path(data_dir, name), StructType.fromDDL(LEDGER_SCHEMAS[name])
        )
    return reserve_ids(store, *map(store.read, store.tables))


def link_tables(
    store: Store, data_dir: str, table_names: Iterable[str] = tuple(LEDGER_SCHEMAS)
) -> Store:
    """Initialize an empty store by referencing the tables in `data_dir` in place, and commit.

    The source files are never copied or modified. A non-empty store is returned unchanged.
    """
    return (
        store
        if store.version
        else _link_and_reserve_ids(store, data_dir, table_names).commit()
    )


def link_tables_for_ingestion(
    store: Store, data_dir: str, table_names: Iterable[str] = tuple(LEDGER_SCHEMAS)
) -> Store:
    """Like `link_tables`, but for a store that will ingest new documents.

    A new document would inherit any orphaned lines that reference its number, so the ids of lines with no header
    are marked as deleted. Orphans are detected using only the key columns, and no lines are copied.
    """
    if store.version:
        return store
    store = _link_and_reserve_ids(store, data_dir, table_names)

    def build_orphan_deletes(key: ForeignKey) -> Upsert:
        return Upsert(
            store.read(key.child).limit(0),
            ["id"],
            removed=integrity.find_orphans_by_key(store.ledger, key),
        )

    foreign_keys = [key for key in LINE_TABLES.values() if key.child in store.tables]
    return store.write(
        **{key.child: build_orphan_deletes(key) for key in foreign_keys}
    ).commit()


@discarding_intermediates()
def load_store(store: Store, source: Ledger) -> Store:
    """Copy a ledger into an empty store, enforcing its constraints, and commit.

    Invalid rows and their dependent rows are written to `quarantined_<table>` with an `outcome`. Violations are
    detected using only the key columns, and the result is used to filter the full rows. A non-empty store is
    returned unchanged, so the load is idempotent.
    """
    if store.version:
        return store
    rejected = {}
    for level in TABLE_DEPENDENCY_LEVELS[1:]:
        rejected_dfs = [
            integrity.find_rejected_rows(source, name, rejected) for name in level
        ]
        rejected.update(zip(level, materialize_all(*rejected_dfs)))
    accepted = {name: source[name] for name in TABLE_DEPENDENCY_LEVELS[0]}
    quarantined = {}
    for name, rejected_ids in rejected.items():
        accepted[name] = source[name].join(rejected_ids, "id", "left_anti")
        quarantined[f"quarantined_{name}"] = Replace(
            source[name].join(rejected_ids, "id")
        )
    headers = {name: Replace(accepted.pop(name)) for name in (ORDER, INVOICE)}
    staged_store = append_with_ids(store, accepted, **headers, **quarantined)
    # Rows are rejected by id, so a link with a null id is loaded even if it references a missing report.
    unchecked_links = source["report_invoice"].filter("id IS NULL")
    return reserve_ids(
        staged_store, unchecked_links, *map(staged_store.read, quarantined)
    ).commit()


def summarize_load_outcomes(store: Store) -> DataFrame:
    """Return row counts and total amounts by table and outcome for a newly loaded store."""

    def select_outcomes(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name",
            "outcome" if "outcome" in df.columns else "'LOADED' AS outcome",
            "total_price" if "total_price" in df.columns else "NULL AS total_price",
        )

    outcome_dfs = [
        select_outcomes(name, store.read(table))
        for name in LEDGER_SCHEMAS
        for table in (name, f"quarantined_{name}")
        if table in store.tables
    ]
    return (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_price").cast(AMOUNT).alias("amount"),
        )
    )
