"""The store's high-water mark for surrogate ids. It never decreases, so ids of deleted rows are never reused."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyline.sources.store import Append, Change, Store


def get_id_high_water_mark(store: Store) -> int:
    """Return the highest id that the store has ever contained or referenced."""
    return store.marks.get("last_id", 0)


def reserve_ids(store: Store, *tables: DataFrame) -> Store:
    """Advance the high-water mark to cover the numeric ids in the given tables.

    Includes `report_id` foreign keys, so a new report cannot inherit the orphaned links of a missing one.
    """
    id_dfs = [
        table.select(name)
        for table in tables
        for name, data_type in table.dtypes
        if name in ("id", "report_id") and data_type == "bigint"
    ]
    max_id = (
        reduce(DataFrame.union, id_dfs).groupBy().max().first()[0] if id_dfs else None
    )
    return store.mark(last_id=max(get_id_high_water_mark(store), max_id or 0))


def append_with_ids(
    store: Store, rows_by_table: dict[str, DataFrame], **extra_changes: Change
) -> Store:
    """Append rows with newly assigned ids, and advance the high-water mark to the largest id observed on write."""
    observations = {name: Observation() for name in rows_by_table}
    appends = {
        name: Append(df.observe(observations[name], F.max("id").alias("id")))
        for name, df in rows_by_table.items()
    }
    staged_store = store.write(**appends, **extra_changes)
    return staged_store.mark(
        last_id=max(
            get_id_high_water_mark(store),
            *(observation.get.get("id") or 0 for observation in observations.values())
        )
    )
