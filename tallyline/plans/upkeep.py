"""Ledger maintenance: loading, integrity checks, corrections and deletions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.jobs import deleting, exporting, loading, updating
from tallyline.operators import corrections, integrity
from tallyline.operators.corrections import LINE
from tallyline.plans.defaults import open_store
from tallyline.schemas import LEDGER_SCHEMAS, LINE_TABLES
from tallyline.sources.tables import read_ledger, read_sheets, read_table
from tallyline.workspace import new_folder_path, write_table


def load_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the ledger into a new store, quarantine rows that violate a constraint, and count the outcomes."""
    store = loading.load_store(
        open_store(spark, work_dir), read_ledger(spark, data_dir)
    )
    return loading.summarize_load_outcomes(store)


def export_for_database(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a store, quarantining invalid rows, export it to its `export` folder, and return the exported rows."""
    store = loading.load_store(
        open_store(spark, work_dir), read_ledger(spark, data_dir)
    )
    exporting.export_for_database(store.ledger, f"{store.root}/export")
    return exporting.read_exported_rows(spark, f"{store.root}/export")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose parent row is missing."""
    return integrity.find_orphan_rows(read_ledger(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unique key violations that loading the decoded inbox without validation would cause."""
    return integrity.find_unique_violations(
        read_ledger(spark, data_dir), read_sheets(spark, data_dir)
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells in the decoded inbox that do not fit the store's column types."""
    return integrity.find_domain_violations(read_sheets(spark, data_dir))


def update_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge `line_updates` into both line tables, and return all lines with the changed ones flagged."""
    tables = [key.child for key in LINE_TABLES.values()]
    store = loading.link_tables(open_store(spark, work_dir), data_dir, tables)
    store = updating.update_lines(store, read_table(spark, data_dir, "line_updates"))
    applied_df = store.read("applied_update").select(*LINE, lit(True).alias("changed"))
    return (
        corrections.stored_lines(store.ledger)
        .join(applied_df, LINE, "left")
        .fillna({"changed": False})
    )


def line_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each corrected line, with its validity period."""
    updates_df = read_table(spark, data_dir, "line_updates")
    history_df = corrections.line_version_history(
        read_ledger(spark, data_dir), updates_df
    )
    return write_table(history_df, work_dir or new_folder_path(spark, "line-history"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose summary `line_updates` would change, so that their reports can be reissued."""
    updates_df = read_table(spark, data_dir, "line_updates")
    return corrections.correction_impact(read_ledger(spark, data_dir), updates_df)


def cascade_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply `delete_requests`, cascading to dependent rows, and return the IDs of the remaining rows."""
    store = loading.link_tables(open_store(spark, work_dir), data_dir)
    store = deleting.cascade_delete(
        store, read_table(spark, data_dir, "delete_requests")
    )
    return reduce(
        DataFrame.union,
        [deleting.row_ids(name, store.read(name)) for name in LEDGER_SCHEMAS],
    )


def soft_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Soft-delete `delete_requests` targets and their dependent rows, and return each deletion's time and reason."""
    store = loading.link_tables(open_store(spark, work_dir), data_dir)
    return deleting.soft_delete(
        store, read_table(spark, data_dir, "delete_requests")
    ).read("deletion_log")
