"""Tests for writing and verifying report workbooks. Edge-case strings and modified copies are synthetic."""

import io
import random
import shutil
from contextlib import ExitStack
from datetime import datetime

import pyarrow as pa
import pytest
from tallyline.operators.layout import SHEETS, with_row_limbs
from tallyline.plans import reports as plans
from tallyline.tasks import BYTES_PER_BATCH, small_batches
from tests.support.compare import (
    to_multiset,
    connect_duckdb,
    query,
    run_named_statement,
)
from tests.support.xlsx import read_report

ISSUED_AT = datetime(2026, 3, 8, 2, 30, 5, 999)
P1 = "report_P1_20260308_023005.xlsx"
EDGE_CASE_TEXT = ' <a href="x">&amp;\r\n\t\x00\x1f\uffff😀 _x0041_ _x0041\x01 =1+1 '
EDGE_CASE_IDS = ["../up", "a/b", "a%2Fb", "a b", "a+b", "*?:\\", "é" * 100, "é" * 101]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_workbooks_and_manifest_match_reference_sql(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    manifest = plans.write_report_workbooks(spark, data_dir, str(tmp_path)).collect()
    workbooks = {path.name: read_report(path) for path in tmp_path.iterdir()}
    connection = connect_duckdb(data_dir, *(sheet.rows.__name__ for sheet in SHEETS))
    order_ids = [
        order_id for (order_id,) in run_named_statement(data_dir, "requested_order")
    ]

    assert to_multiset([row[:2] for row in manifest]) == to_multiset(
        [(order_id, i) for order_id in order_ids for i in range(1, 7)]
    )
    assert [list(sheets) for sheets in workbooks.values()] == [
        [sheet.name for sheet in SHEETS]
    ] * len(order_ids)
    for sheet in SHEETS:
        columns = ", ".join(["purchase_order_id", *sheet.labels])
        reference_rows = query(
            connection, f"SELECT {columns} FROM {sheet.rows.__name__}"
        )
        amount_index = list(sheet.labels).index(sheet.amount)
        for entry in (entry for entry in manifest if entry.sheet_name == sheet.name):
            header, *actual_rows = workbooks[entry.file_name][sheet.name]
            expected_rows = [
                row
                for order_id, *row in reference_rows
                if order_id == entry.purchase_order_id
            ]
            assert header == list(sheet.labels.values())
            assert to_multiset(actual_rows) == to_multiset(
                [
                    ["--" if value is None else value for value in row]
                    for row in expected_rows
                ]
            )
            sort_keys = [
                [row[list(sheet.labels).index(c)] for c in sheet.sorted_by]
                for row in actual_rows
            ]
            assert sort_keys == sorted(sort_keys)
            assert entry.data_rows == len(expected_rows)
            assert entry.missing_cells == sum(row.count(None) for row in expected_rows)
            assert entry.amount == sum(row[amount_index] for row in expected_rows)


def test_arrow_batch_limit_applies_until_last_context_exits(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    first_context = ExitStack()
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS content"
    )
    first_context.enter_context(small_batches(spark))
    with small_batches(spark):
        first_context.close()
        assert (
            max(files_df.mapInArrow(get_batch_sizes, "size bigint").collect()).size
            < 1.1 * BYTES_PER_BATCH
        )
    assert spark.conf.get(conf_key) == original_value


def test_row_hash_ignores_float_noise_but_detects_one_cent_difference(spark):
    equivalent_groups = [
        ["3.3", "3.30", "3.3000000000000003", "3.2999999999999998"],
        ["0", "0.00"],
    ]
    distinct_values = [
        "900000000000000.01",
        "900000000000000.02",
        "3.30000000000001",
        "0.000000000000000000000001",
    ]
    groups = equivalent_groups + [[number] for number in distinct_values]
    rows = [
        (index, 1, [number]) for index, group in enumerate(groups) for number in group
    ]
    cells_df = spark.createDataFrame(
        rows, "group int, sheet_position int, cells array<string>"
    )
    hashes_df = with_row_limbs(cells_df).drop("cells")
    assert (
        len(to_multiset(hashes_df))
        == len(to_multiset(hashes_df.drop("group")))
        == len(groups)
    )
