"""Tests for credit note matching against a hand-computed example and a brute-force reference."""

import random
from datetime import timedelta

from tallyline.operators.credits import match_credit_notes
from tallyline.sources.tables import read_ledger
from tests.support.books import DEFAULT_DATE, DatasetBuilder, line
from tests.support.compare import to_multiset, connect_duckdb, query


def brute_force_credit_matches(data_dir):
    columns = "invoiced_at, id, invoice_id, (purchase_order_id, item_code, abs(unit_price)), total_price"
    lines = sorted(
        query(
            connect_duckdb(data_dir, "billed_line"),
            f"SELECT {columns} FROM billed_line",
        )
    )
    balances = {line_id: amount for _, line_id, *_, amount in lines if amount > 0}
    for credited_at, line_id, invoice_id, match_key, amount in (
        row for row in lines if row[-1] < 0
    ):
        prior_lines = [
            (i, other_invoice_id)
            for invoiced_at, i, other_invoice_id, key, _ in lines
            if key == match_key and invoiced_at <= credited_at
        ]
        charges = [
            (i, other_invoice_id)
            for i, other_invoice_id in prior_lines
            if i in balances and other_invoice_id != invoice_id
        ]
        candidates = [c for c in charges if balances[c[0]] == -amount] or [
            c for c in charges if balances[c[0]] > -amount
        ]
        if candidates:
            balances[candidates[-1][0]] += amount
            yield line_id, invoice_id, *match_key[:2], -amount, "MATCHED", *candidates[
                -1
            ], balances[candidates[-1][0]]
        else:
            yield line_id, invoice_id, *match_key[:2], -amount, (
                "EXCEEDS_CHARGE" if charges else "NO_CHARGE"
            ), *[None] * 3


def test_prefers_exact_balance_over_later_larger_balance(spark, tmp_path):
    builder = DatasetBuilder()
    for i, (day, quantity) in enumerate(
        [(0, -1), (2, -2), (2, 2), (2, 5), (3, -1), (4, -4), (5, -1)], 1
    ):
        builder.invoice(
            f"I{i}",
            "P",
            line("A", quantity, "10"),
            at=DEFAULT_DATE + timedelta(days=day),
        )
    actual_df = match_credit_notes(builder.ledger(spark, tmp_path)).drop(
        "invoice_id", "purchase_order_id", "item_code"
    )
    assert sorted(actual_df.collect()) == [
        (1, 10, "NO_CHARGE", None, None, None),
        (2, 20, "MATCHED", 3, "I3", 0),
        (5, 10, "MATCHED", 4, "I4", 40),
        (6, 40, "MATCHED", 4, "I4", 0),
        (7, 10, "EXCEEDS_CHARGE", None, None, None),
    ]


def test_matches_brute_force_with_skewed_keys_ties_and_duplicate_items(spark, tmp_path):
    builder, rng = DatasetBuilder(), random.Random(7)
    for i in range(1_200):
        lines = [
            line("A", rng.randint(-40, 40), rng.choice(["1", "-1"]))
            for _ in range(rng.randint(1, 2))
        ]
        order_id = rng.choice(["HOT", "HOT", f"P{i % 150}"])
        builder.invoice(
            f"I{i}",
            order_id,
            *lines,
            at=DEFAULT_DATE + timedelta(days=rng.randrange(90)),
        )
    data_dir = builder.save(tmp_path)
    assert to_multiset(match_credit_notes(read_ledger(spark, data_dir))) == to_multiset(
        list(brute_force_credit_matches(data_dir))
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert (
        to_multiset(match_credit_notes(read_ledger(spark, sample_dir)))
        == to_multiset(list(brute_force_credit_matches(sample_dir)))
        != {}
    )
