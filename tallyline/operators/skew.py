"""Joins and window functions that stay parallel under data skew.

A blanket order or a freight code can account for a third of the data. Aggregations tolerate this
because Spark partially aggregates in every task. Joins and windows need the helpers in this module.
"""

import json
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tallyline.workspace import materialize

BLOCK_COLUMN = "_block"
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 16
PARTNERS_PER_BLOCK = 256

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def join_skewed(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split the hot keys of `skewed_df` across tasks.

    Spark splits a skewed join only if both sides come directly from their own shuffles and no later
    step relies on the join's partitioning. An aggregation on the same key, before or after the join,
    silently prevents this. Adding a hash of the key to the join keys keeps the join's shuffles separate.
    """
    left, right = (
        df.selectExpr("*", f"xxhash64({', '.join(join_keys)}) AS _hash")
        for df in (skewed_df, other_df)
    )
    return left.join(right, [*join_keys, "_hash"], how).drop("_hash")


def join_in_blocks(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join for keys with many rows on both sides. `right_df` is scanned twice.

    AQE sees only the input of such a join, which is small relative to its output. Each key's rows in
    `right_df` are therefore hashed into blocks, and its rows in `left_df` are replicated to every block
    so that the blocks can be joined in separate tasks.
    """
    block_counts = right_df.groupBy(*join_keys).agg(
        ceil(count("*") / PARTNERS_PER_BLOCK).alias("_blocks")
    )
    salts = [
        expr("explode(sequence(0L, _blocks - 1))"),
        pmod(xxhash64(*right_df.columns), "_blocks"),
    ]
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        join_skewed(df, block_counts, join_keys)
        .withColumn(BLOCK_COLUMN, salt)
        .repartition(num_partitions, *join_keys, BLOCK_COLUMN)
        for df, salt in zip((left_df, right_df), salts)
    )
    return left.join(right, [*join_keys, BLOCK_COLUMN]).drop(BLOCK_COLUMN, "_blocks")


class BlockWindowFunction(NamedTuple):
    """A window function decomposed into four steps so that it can be evaluated block by block."""

    inside: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null value within the group, including the current row."""
    return BlockWindowFunction(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, offset: coalesce(local_sum + offset, local_sum),
    )


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def rank() -> BlockWindowFunction:
    """Return the rank within the group: like `row_number`, but tied rows share the lowest number."""
    return row_number()._replace(
        inside=lambda window: F.rank().over(window).cast("bigint")
    )


def running_min(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative minimum within the group, including the current row and ignoring nulls."""
    return BlockWindowFunction(
        inside=lambda window: F.min(value).over(_cumulative_frame(window, 0)),
        summarize=lambda sort_key: F.min(value),
        carry=lambda summary, window: F.min(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=least,
    )


def lag(value: Column | str) -> BlockWindowFunction:
    """Return the previous row's value, or null for the group's first row. `value` must be non-null."""
    return BlockWindowFunction(
        inside=lambda window: F.lag(value).over(window),
        summarize=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=coalesce,
    )


def lead(value: Column | str) -> BlockWindowFunction:
    """Return the next row's value, or null for the group's last row. `value` must be non-null."""
    return BlockWindowFunction(
        inside=lambda window: F.lead(value).over(window),
        summarize=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=coalesce,
    )


class SplitWindow:
    """`Window.partitionBy(group_columns).orderBy(sort_columns)` for groups too large for one task.

    A bounded sample identifies the hot groups and the boundaries that range-partition them into blocks.
    Each block is its own window partition, and one summary row per block propagates running aggregates
    and lag/lead values across boundaries. The sample affects only load balancing, never the result.

    `like` is the DataFrame to sample and should be cheap to scan. It may have a coarser grain than the
    input, such as invoice headers for invoice lines; its group columns and leading sort columns are used.
    Group columns must be non-null strings or integers. With none, the whole DataFrame is one group.

    Pass the `row_count` of `like`, if known, to save a scan. With `reused`, the summary rows are
    materialized, so a result that feeds several actions does not recompute them for each action.
    """

    def __init__(
        self,
        group_columns: Sequence[str],
        sort_columns: Sequence[str],
        like: DataFrame,
        row_count: int | None = None,
        reused: bool = False,
    ):
        self.group = list(group_columns)
        self.order = list(sort_columns)
        self._reused = reused
        available_columns = set(like.columns)
        sample_group_columns = [
            name for name in group_columns if name in available_columns
        ]
        keys_df = like.select(
            *sample_group_columns,
            *takewhile(available_columns.__contains__, sort_columns),
        )
        self.row_count = keys_df.count() if row_count is None else row_count
        boundaries = _sample_block_boundaries(
            keys_df, sample_group_columns, self.row_count
        )

        self._is_hot = lit(bool(boundaries))
        for name in sample_group_columns:
            self._is_hot &= col(name).isin(
                sorted({boundary[name] for boundary in boundaries})
            )
        self._search_steps = _binary_search(boundaries, keys_df.schema)

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`, a block index that is non-decreasing in each group's sort order."""
        df = df.withColumn(BLOCK_COLUMN, when(self._is_hot, 0))
        for step in self._search_steps:
            df = df.withColumn(BLOCK_COLUMN, step)
        return df.withColumn(BLOCK_COLUMN, expr(f"coalesce({BLOCK_COLUMN}, 0)"))

    def apply(self, df: DataFrame, **window_funcs: BlockWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        return self.apply_to_blocks(self.with_blocks(df), **window_funcs).drop(
            BLOCK_COLUMN
        )

    def apply_to_blocks(
        self, df: DataFrame, **window_funcs: BlockWindowFunction
    ) -> DataFrame:
        """Like `apply`, for the output of `with_blocks`. The result stays partitioned by group and block."""
        block_key = [*self.group, BLOCK_COLUMN]
        block_window = Window.partitionBy(*block_key).orderBy(*self.order)
        local_results = df.withColumns(
            {name: func.inside(block_window) for name, func in window_funcs.items()}
        )
        if not self._search_steps:
            return local_results

        sort_key = struct(*self.order)
        summary_window = Window.partitionBy(*self.group).orderBy(BLOCK_COLUMN)
        carry_columns = [
            func.carry(name, summary_window).alias(name)
            for name, func in window_funcs.items()
        ]
        carry_df = (
            df.filter(self._is_hot)
            .groupBy(*block_key)
            .agg(
                *[
                    func.summarize(sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select(*block_key, struct(*carry_columns).alias("_carried"))
        )
        if self._reused:
            carry_df = materialize(carry_df)
        combined = {
            name: window_funcs[name].combine(col(name), col(f"_carried.{name}"))
            for name in window_funcs
        }
        return (
            local_results.join(carry_df, block_key, "left")
            .withColumns(combined)
            .select(local_results.columns)
        )


def _sample_block_boundaries(
    keys_df: DataFrame, group_columns: list[str], row_count: int
) -> list[dict]:
    """Return sorted, evenly spaced boundary keys for groups larger than one block, as JSON objects."""
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = SAMPLES_PER_BLOCK * min(
        BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS
    )
    sample = keys_df.sample(
        fraction=sample_size / max(row_count, sample_size), seed=0
    ).limit(2 * sample_size)
    is_boundary = " AND ".join(
        [f"i > 0 AND i % {SAMPLES_PER_BLOCK} = 0"]
        + [
            f"key.{name} = get(keys, i - {SAMPLES_PER_BLOCK}).{name}"
            for name in group_columns
        ]
    )
    sorted_sample = sample.selectExpr("sort_array(collect_list(struct(*))) AS keys")
    boundaries = expr(f"filter(keys, (key, i) -> {is_boundary})")
    return json.loads(
        sorted_sample.select(to_json(boundaries, _JSON_OPTIONS)).first()[0]
    )


def _binary_search(boundaries: list[dict], key_type: StructType) -> list[Column]:
    """Build the expressions that find a row's block index by binary search.

    Applied in order, they take `BLOCK_COLUMN` from 0 to the number of boundaries at or below the row's key.
    Each step is one level of a search tree and adds one bit, so the search runs as generated code.
    """
    key, steps = struct(*key_type.names), []
    for bit in reversed(range(len(boundaries).bit_length())):
        level_json = json.dumps(boundaries[(1 << bit) - 1 :: 2 << bit])
        boundary = get(
            from_json(lit(level_json), ArrayType(key_type), _JSON_OPTIONS), BLOCK_COLUMN
        )
        steps.append(
            expr(f"2 * {BLOCK_COLUMN}") + when(boundary <= key, 1).otherwise(0)
        )
    return steps
