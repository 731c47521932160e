"""A file-based streaming source that tests can write rows to."""

import pyarrow.parquet as pq

from tallyline.schemas import SCHEMAS
from tests.support.books import arrow_table


class LandingZone:
    """A landing directory for one table's Parquet files, exposed as a streaming DataFrame."""

    def __init__(self, spark, base_dir, table_name):
        self.table = table_name
        self.folder = base_dir / table_name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.folder)
        )

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(arrow_table(self.table, rows), self.folder / ".arriving")
        (self.folder / ".arriving").rename(self.folder / f"{file_index}.parquet")
