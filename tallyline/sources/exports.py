"""CSV exports of report sheets that cover all orders."""

from pyspark.sql import DataFrame

from tallyline.functions.export import display_missing
from tallyline.operators.layout import Sheet, label_columns

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sheet(df: DataFrame, sheet: Sheet, output_dir: str) -> None:
    """Write a sheet's rows to a new folder as CSV, using its labels as column headers.

    When the files are read in name order, rows are sorted by purchase order and then by the sheet's sort
    keys. The sort uses range partitioning, so a large order is split across several files and tasks.
    """
    sorted_df = df.orderBy("purchase_order_id", *sheet.sorted_by)
    formatted_df = sorted_df.withColumns(
        {column: display_missing(sorted_df[column]) for column in sheet.labels}
    )
    label_columns(formatted_df, sheet).write.options(**CSV_OPTIONS).csv(output_dir)
