"""Default dates and store initialization shared by the plans."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from tallyline.jobs.loading import link_tables_for_ingestion
from tallyline.schemas import LEDGER_SCHEMAS
from tallyline.sources.store import Store
from tallyline.workspace import new_folder_path

BOOK_YEAR = 2025
YEAR_END = datetime(2026, 1, 1)
RUN_AT = datetime(2026, 2, 1)


def open_store(spark: SparkSession, work_dir: str | None) -> Store:
    """Open the store in `work_dir`, defaulting to an empty store in a new shared folder."""
    return Store.open(spark, work_dir or new_folder_path(spark, "store"))


def open_or_seed_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    tables: Iterable[str] = tuple(LEDGER_SCHEMAS),
) -> Store:
    """Open a store like `open_store`, seeding it with `tables` from `data_dir` if it is empty."""
    return link_tables_for_ingestion(open_store(spark, work_dir), data_dir, tables)


def workbook_folder(store: Store) -> str:
    """Return the output folder for a store's report workbooks."""
    return f"{store.root}/workbooks"
