"""Test that skew handling splits hot keys without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number

from tallyline.operators import skew
from tallyline.operators.skew import BLOCK_COLUMN, SplitWindow, join_skewed
from tallyline.workspace import session_settings
from tests.support.compare import to_multiset, physical_plan

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        r"""if(id % 3 = 0, 'hot "\\😀', string(id % 500)) AS key""",
        "TIMESTAMP_NTZ '2025-03-09 02:30' + hash(id) % 50 * INTERVAL '0.000001' SECOND AS time",
        "hash(id, 1) % 1000 AS value",
    )


@pytest.mark.parametrize(
    ("group", "sampled"),
    [
        (["key"], ["key", "time", "id"]),
        (["key"], ["key", "time"]),
        (["key"], ["time"]),
        ([], ["time", "id"]),
    ],
)
def test_split_window_matches_native_window(rows, group, sampled):
    split_df = SplitWindow(group, ["time", "id"], like=rows.select(sampled)).apply(
        rows,
        place=skew.row_number(),
        total=skew.running_sum("value"),
        lowest=skew.running_min("value"),
        before=skew.lag("value"),
        after=skew.lead("value"),
    )
    window = Window.partitionBy(*group).orderBy("time", "id")
    native_functions = [
        row_number(),
        F.sum("value"),
        F.min("value"),
        lag("value"),
        lead("value"),
    ]
    assert to_multiset(split_df) == to_multiset(
        rows.select("*", *[function.over(window) for function in native_functions])
    )


def test_split_window_splits_only_hot_keys_and_bounds_block_size(spark, rows):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        window = SplitWindow(["key"], ["time", "id"], like=rows)
    block_sizes = to_multiset(window.with_blocks(rows).select("key", BLOCK_COLUMN))
    assert max(block_sizes.values()) < ROW_COUNT / 16
    assert len({key for key, block in block_sizes if block}) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_is_split_between_aggregations_on_join_key(spark, rows, how):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    counts_df = rows.groupBy("key").count().filter("key != '7'")
    with session_settings(spark, skew_join_conf):
        native_df = rows.join(counts_df, "key", how).groupBy("key").sum()
        split_df = join_skewed(rows, counts_df, ["key"], how).groupBy("key").sum()
        assert to_multiset(split_df) == to_multiset(native_df)
    assert "skew=true" in physical_plan(split_df)
    assert "skew=true" not in physical_plan(native_df)
