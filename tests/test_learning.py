"""Test model quality on held-out documents and check for data leakage."""

import json
import math
import random
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, md5, when

from tallyline.functions.times import timestamp_ntz_literal
from tallyline.learning import anomalies, billing_delay, line_matcher, price_risk
from tallyline.plans import predictions
from tallyline.plans.predictions import LAST_FOUR_MONTHS, LAST_QUARTER
from tallyline.sources.tables import read_ledger
from tallyline.workspace import materialize, session_settings
from tests.support.books import DEFAULT_DATE, DatasetBuilder, line, worked_example
from tests.support.compare import to_multiset, connect_duckdb, query
from tests.support.events import recording

MATCHED = (
    "billed_line b JOIN purchase_order_line_item p USING (purchase_order_id, item_code)"
)


def read_quality_metrics(output_dir):
    return json.loads((output_dir / "quality.json").read_text())


def with_modified_later_lines(ledger, column, value):
    """Return the ledger with `column` set to `value` on invoice lines in the holdout period."""
    modified_col = when(
        col("invoiced_at") >= timestamp_ntz_literal(LAST_QUARTER), value
    ).otherwise(col(column))
    lines_df = ledger.billed_lines.withColumn(column, modified_col).select(
        ledger.invoice_lines.columns
    )
    return ledger.replace(invoice_line_item=lines_df)


def test_price_risk_beats_base_rate_baseline(spark, sample_dir, tmp_path):
    rows = predictions.predict_price_discrepancy(
        spark, sample_dir, str(tmp_path)
    ).collect()
    connection = connect_duckdb(sample_dir, "billed_line")
    label_expr = "b.unit_price <> p.unit_price"
    holdout_sql = f"SELECT invoice_id, item_code, {label_expr} FROM {MATCHED} WHERE invoiced_at >= '{LAST_QUARTER}'"
    base_rate_sql = f"SELECT avg(({label_expr})::INT) FROM {MATCHED} WHERE invoiced_at < '{LAST_QUARTER}'"
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        query(connection, holdout_sql)
    )

    ((base_rate,),) = query(connection, base_rate_sql)
    positives, negatives = (
        [row.probability for row in rows if row.price_differs is label]
        for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    mse = mean((row.probability - row.price_differs) ** 2 for row in rows)
    assert auc >= 0.7
    assert mse < mean((base_rate - row.price_differs) ** 2 for row in rows)
    expected = {"lines": len(rows), "mean_squared_error": mse, "area_under_roc": auc}
    assert read_quality_metrics(tmp_path) == pytest.approx(expected, abs=0.005)


def test_price_risk_ignores_holdout_prices(spark, odd_dir):
    ledger = read_ledger(spark, odd_dir)
    original, repriced = (
        to_multiset(
            price_risk.predict_price_discrepancy(input_ledger, LAST_QUARTER).drop(
                "price_differs"
            )
        )
        for input_ledger in (
            ledger,
            with_modified_later_lines(ledger, "unit_price", lit(77)),
        )
    )
    assert original == repriced
    assert all(0 <= probability <= 1 for *_, probability in original)


def test_billing_delay_beats_median_baseline(spark, sample_dir, tmp_path):
    rows = predictions.predict_days_to_first_invoice(
        spark, sample_dir, str(tmp_path)
    ).collect()
    connection = connect_duckdb(sample_dir, "first_invoice_wait")
    from_clause = "FROM first_invoice_wait"
    holdout_sql = f"SELECT purchase_order_id, days {from_clause} WHERE ordered_at >= '{LAST_FOUR_MONTHS}'"
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        query(connection, holdout_sql)
    )

    ((median,),) = query(
        connection,
        f"SELECT median(days) {from_clause} WHERE billed_at < '{LAST_FOUR_MONTHS}'",
    )
    billed_rows = [row for row in rows if row.actual_days is not None]
    mae = mean(abs(row.predicted_days - row.actual_days) for row in billed_rows)
    assert mae <= 0.95 * mean(abs(median - row.actual_days) for row in billed_rows)
    assert read_quality_metrics(tmp_path) == pytest.approx(
        {"orders": len(billed_rows), "mean_absolute_error": mae}
    )


def test_billing_delay_ignores_holdout_invoices(spark, odd_dir):
    ledger = read_ledger(spark, odd_dir)
    original, without_holdout = (
        to_multiset(
            billing_delay.predict_days_to_first_invoice(
                input_ledger, LAST_FOUR_MONTHS
            ).drop("actual_days")
        )
        for input_ledger in (
            ledger,
            ledger.replace(invoice=ledger.before(LAST_FOUR_MONTHS)["invoice"]),
        )
    )
    assert original == without_holdout
    assert all(0 <= days < math.inf for _, days in original)


def test_line_matcher_finds_reworded_lines(spark, sample_dir, tmp_path):
    rows = predictions.suggest_order_line(spark, sample_dir, str(tmp_path)).collect()
    connection = connect_duckdb(sample_dir, "billed_line")
    reworded_sql = f"SELECT invoice_id, item_code FROM {MATCHED} WHERE b.description <> p.description"
    reworded_keys = set(query(connection, reworded_sql))
    hits = {
        row[:2]: row.suggested_code == row.item_code for row in rows if row.on_order
    }
    assert mean(hits.values()) >= 0.97
    assert mean(hit for key, hit in hits.items() if key in reworded_keys) >= 0.85
    assert read_quality_metrics(tmp_path) == pytest.approx(
        {"lines": len(hits), "accuracy": mean(hits.values())}
    )


def test_line_matcher_ignores_holdout_codes_and_suggests_only_ordered_items(
    spark, odd_dir
):
    ledger = read_ledger(spark, odd_dir)
    original, recoded = (
        to_multiset(
            line_matcher.suggest_order_line(input_ledger, LAST_QUARTER).drop(
                "item_code", "on_order"
            )
        )
        for input_ledger in (
            ledger,
            with_modified_later_lines(ledger, "item_code", md5("item_code")),
        )
    )
    assert original == recoded
    assert original.total() == ledger.since(LAST_QUARTER).billed_lines.count()
    order_line_keys = to_multiset(
        ledger.order_lines.select("purchase_order_id", "item_code")
    )
    assert all(
        code is None or (order_id, code) in order_line_keys
        for _, order_id, code in original
    )


def test_line_matcher_considers_candidates_from_every_signal(spark, tmp_path):
    descriptions = {
        "A": "hex bolt steel long",
        "B": "hex bolt steel long coated",
        "C": "zinc washer",
        "D": "storage pack",
    }
    prices = {"A": "2.00", "B": "9.00", "C": "2.02", "D": "7.00"}
    builder = DatasetBuilder().order(
        "P", *(line(code, 1, prices[code], descriptions[code]) for code in descriptions)
    )
    builder.invoice("I", "P", line("?", 1, "2.01", "hex bolt steel long zinc pack"))
    assert (
        line_matcher.suggest_order_line(builder.ledger(spark, tmp_path), DEFAULT_DATE)
        .first()
        .suggested_code
        == "A"
    )


def test_line_matcher_generates_unique_candidate_pairs_without_shuffling_them(
    spark, tmp_path
):
    builder = DatasetBuilder()
    sizes = {"LARGE": 500, "SMALL": 100}
    for order_id, size in sizes.items():
        bolts = [line(f"B{i}", i, "2", "steel bolt") for i in range(size)]
        builder.order(
            order_id,
            *bolts,
            line("SAME PRICE", 1, "3", "washer"),
            line("NO CLUE", 1, "4", "nut"),
        )
        builder.invoice(
            order_id,
            order_id,
            *(line(f"X{i}", i, "3", "bolts, steel") for i in range(size)),
        )
    ledger = builder.ledger(spark, tmp_path)
    lines_df = materialize(ledger.billed_lines.withColumn("question", col("id")))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recording(spark, tmp_path) as metrics:
        pair_counts = (
            line_matcher._generate_candidate_pairs(lines_df, ledger)
            .groupBy("purchase_order_id", "ordered_code")
            .count()
            .collect()
        )
    expected_codes = {
        order_id: [*(f"B{i}" for i in range(size)), "SAME PRICE"]
        for order_id, size in sizes.items()
    }
    assert to_multiset(pair_counts) == to_multiset(
        [
            (order_id, code, size)
            for order_id, size in sizes.items()
            for code in expected_codes[order_id]
        ]
    )
    assert metrics.shuffled_bytes < 4 * sum(size**2 for size in sizes.values())


def test_models_fall_back_without_training_data(spark, tmp_path):
    ledger = worked_example().ledger(spark, tmp_path)
    assert to_multiset(
        price_risk.predict_price_discrepancy(ledger, DEFAULT_DATE).select("probability")
    ) == {(0.5,): 7}
    delays_df = billing_delay.predict_days_to_first_invoice(ledger, DEFAULT_DATE)
    assert to_multiset(delays_df) == to_multiset([("P1", 0, 0.0), ("P2", None, 0.0)])
    suggestions_df = line_matcher.suggest_order_line(ledger, DEFAULT_DATE)
    assert line_matcher.line_matcher_quality(suggestions_df) == {
        "lines": 7,
        "accuracy": 1,
    }


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    builder = DatasetBuilder()
    rng = random.Random(6)
    normal_line = line("AB-1", 10, "5")
    for i in range(300):
        order_line = line("AB-1", rng.randint(8, 12), "5")
        billed_at = DEFAULT_DATE + timedelta(days=rng.randint(5, 9))
        builder.order(f"P{i}", order_line).invoice(
            f"I{i}", f"P{i}", order_line, at=billed_at
        )
    anomaly_cases = {
        "LARGE_AMOUNT": (line("AB-1", 9000, "5"), [line("AB-1", 9000, "5")], 6),
        "CREDIT": (normal_line, [line("AB-1", -8, "5")], 6),
        "PRICE_OFF_ORDER": (line("AB-1", 10, "1"), [normal_line], 6),
        "QUANTITY_OVER_ORDER": (line("AB-1", 1, "5"), [normal_line], 6),
        "UNORDERED_ITEMS": (normal_line, [line("ZZ-9", 10, "5")], 6),
        "LATE": (normal_line, [normal_line], 300),
        "BEFORE_ORDER": (normal_line, [normal_line], -30),
        "UNKNOWN_ORDER": (normal_line, [normal_line], 6),
        "NO_LINES": (normal_line, [], 6),
    }
    for reason, (order_line, invoice_lines, days) in anomaly_cases.items():
        builder.order(reason, order_line, header=reason != "UNKNOWN_ORDER")
        builder.invoice(
            reason, reason, *invoice_lines, at=DEFAULT_DATE + timedelta(days=days)
        )

    rows = (
        anomalies.score_invoice_anomalies(builder.ledger(spark, tmp_path))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert {row.invoice_id: row.main_reason for row in rows[: len(anomaly_cases)]} == {
        r: r for r in anomaly_cases
    }
    assert [row.anomaly_rank for row in rows] == list(
        range(1, 301 + len(anomaly_cases))
    )
    assert rows == sorted(rows, key=lambda row: (-row.anomaly_score, row.invoice_id))
