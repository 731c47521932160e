"""Data skipping for looking up a small batch of keys in a large table.

A join scans its large side in full, however few keys the small side has. A key range predicate is pushed down
to the Parquet reader, which skips the files, row groups and pages of a sorted table that cannot match.
"""

import operator
from functools import reduce
from heapq import nlargest
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

MAX_KEYS = 10_000
MAX_RANGES = 32


def _key_distance(key: int | str, next_key: int | str) -> int:
    return (
        -len(commonprefix([key, next_key])) if isinstance(key, str) else next_key - key
    )


class KeyRanges:
    """Up to `MAX_RANGES` ranges covering a batch's key column, split at the largest gaps between keys.

    The batch should be cheap to read. The ranges only prune the scan, so the join is still required.
    Pruning is disabled for batches of more than `MAX_KEYS` rows.
    """

    def __init__(self, batch: DataFrame, column: str):
        rows = batch.select(column).dropna().take(MAX_KEYS + 1)
        self._column = column
        self._keys = sorted({key for (key,) in rows}) if len(rows) <= MAX_KEYS else None

    def cover(self, column: str | None = None) -> Column:
        """Return a predicate on `column` (default: the batch's key column) that matches a superset of the keys."""
        if self._keys is None:
            return lit(True)
        keys = self._keys
        value = col(column or self._column)
        splits = sorted(
            nlargest(
                MAX_RANGES - 1,
                range(1, len(keys)),
                lambda i: _key_distance(keys[i - 1], keys[i]),
            )
        )
        ranges = zip([0, *splits], [*splits, len(keys)]) if keys else ()
        return reduce(
            operator.or_,
            (value.between(keys[start], keys[end - 1]) for start, end in ranges),
            lit(False),
        )


def look_up(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return the rows of `table` whose `column` value appears in `batch`."""
    pruned = table.filter(KeyRanges(batch, column).cover())
    return pruned.join(batch.select(column), column, "left_semi").select(table.columns)
