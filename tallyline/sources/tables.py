"""Readers for the Parquet tables in a data folder, each stored as a `<name>.parquet` file or folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.schemas import SCHEMAS
from tallyline.sources.store import Store


class Sheets(NamedTuple):
    """The decoded first sheet of each inbox workbook, using the `sheet_files` and `sheet_rows` schemas."""

    files: DataFrame
    rows: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the orders, invoices and reports from a data folder or a store."""
    store = Store.open(spark, data_dir)
    return (
        store.ledger
        if store.version
        else Ledger(lambda name: read_table(spark, data_dir, name))
    )


def read_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    """Read the decoded inbox sheets from a data folder."""
    return Sheets(
        read_table(spark, data_dir, "sheet_files"),
        read_table(spark, data_dir, "sheet_rows"),
    )
