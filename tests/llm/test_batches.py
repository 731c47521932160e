"""Tests for the batching helpers that limit task memory and for the SQL array expression builders."""

from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyline.llm.arrays import quoted, prefix_scan
from tallyline.llm.batches import slice_by_budget, get_utf8_buffers


def test_slices_cover_all_items_within_budget():
    costs = np.array([3, 0, 0, 9, 100, 1, 1, 4, 4, 4])
    batches = [costs[batch_slice] for batch_slice in slice_by_budget(costs, 8)]
    assert np.concatenate(batches).tolist() == costs.tolist()
    assert all(batch[:-1].sum() < 8 for batch in batches)
    assert list(slice_by_budget(costs[:0], 8)) == []


def test_get_utf8_buffers_handles_sliced_array():
    data, offsets = get_utf8_buffers(pa.array(["skip", "é", "", "ab", "skip"])[1:4])
    assert (data.tobytes().decode(), offsets.tolist()) == ("éab", [0, 2, 2, 4])


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    cumsum_expr = prefix_scan("slice(sequence(1, 40), 1, int(id))", "{} + {}")
    for length, actual in spark.range(35).selectExpr("id", cumsum_expr).collect():
        assert actual == list(accumulate(range(1, length + 1)))


def test_quoted_escapes_quotes_and_backslashes(spark):
    text = r"it's \d"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text
