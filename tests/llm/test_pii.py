"""Test PII detection against reference regexes and held-out examples. All values here are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tallyline.llm import plans
from tallyline.llm.boosting import calibrate_threshold, fit_trees, tree_to_sql
from tallyline.llm.corpus import read_table
from tallyline.llm.pii import find_personal_data, fit_span_model, redact
from tallyline.llm.pii_examples import generate_synthetic_examples
from tallyline.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import to_multiset, physical_plan


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_span_model(
        generate_synthetic_examples(read_table(spark, sample_dir, "documents"))
    )


def test_base_spans_match_reference_on_random_texts(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a_@@..+- ()😀é\n",
        "1",
        "0",
        "007",
        "255",
        "256",
        "1.",
        "2.3.",
        "a@b.c",
    ]
    fragments += ["4111 1111 ", "1111 1111", "+49 30"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(1_500)]
    actual = find_personal_data(make_documents_df(spark, rows), model).collect()
    assert {span[0] for _, text in rows for span in find_reference_spans(text)} == set(
        REFERENCE_DETECTORS
    )
    assert {
        row.doc_id: [span[:3] for span in row.spans if span.base] for row in actual
    } == {doc_id: find_reference_spans(text) for doc_id, text in rows}


def test_redacts_pii_but_not_hard_negatives(spark, model):
    cases = {
        "😀 ann@site.example.org\ufeff or 10.0.0.7.": "😀 [EMAIL]\ufeff or [IP].",
        "write to zoé.b@site.org": "write to [EMAIL]",
        "or to kim [at] site [dot] net today": "or to [EMAIL] today",
        "ring (415) 555-0132, or tel: 030 12345678": "ring [PHONE], or tel: [PHONE]",
        "from 2001:db8:85a3::8a2e:370:7334 at night": "from [IP] at night",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "see +1 (826) 555-4081 190.137.223.204 4111111111111111 there": "see [PHONE] [IP] [CARD] there",
    }
    hard_negatives = [
        "Version 2.0 of 03.04.2021 at 12:30:45 cost $1,250.00, up +3.5 percent.",
        "order 4155550132, ISBN 9783161484101, timestamp 1700000000",
        "hash 04dbeb186661156313f9905942d7085 and 999.1.2.3, at pi = 3.14159265358979",
        "years 1998 1999 2000 2001; look at this.That",
    ]
    cases.update(zip(hard_negatives, hard_negatives))
    redacted = redact(make_documents_df(spark, list(enumerate(cases))), model).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted.collect()] == list(cases.values())


def test_edge_case_rows_are_unchanged(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert to_multiset(redact(docs, model)) == to_multiset(docs)
    assert to_multiset(find_personal_data(docs, model)) == to_multiset(
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @ dot 1:",
        "+1" + " " * 200_000,
    ]
    rows = [
        *enumerate(repetitive_texts),
        (10, "é a@b.org " * 10_000),
        (11, "a@b" + ".c" * 50_000),
    ]
    actual = dict(
        redact(make_documents_df(spark, rows), model).select("doc_id", "text").collect()
    )
    assert actual == {
        **dict(enumerate(repetitive_texts)),
        10: "é [EMAIL] " * 10_000,
        11: "[EMAIL]",
    }


def test_trees_detect_most_spans_missed_by_base_rules(spark, sample_dir):
    examples = generate_synthetic_examples(
        read_table(spark, sample_dir, "documents"), examples=10_000
    )
    examples = materialize(
        examples.selectExpr("*", "monotonically_increasing_id() AS doc_id")
    )
    held_out = examples.filter("doc_id % 5 = 0")
    predictions = find_personal_data(
        held_out, fit_span_model(examples.filter("doc_id % 5 > 0"))
    ).collect()
    true_spans = {
        (row.doc_id, *span) for row in held_out.collect() for span in row.spans
    }
    base_spans = {
        (row.doc_id, *span[:3])
        for row in predictions
        for span in row.spans
        if span.base
    }
    model_spans = {
        (row.doc_id, *span[:3]) for row in predictions for span in row.spans
    } - base_spans
    assert (
        len(model_spans & true_spans) >= 0.9 * len(model_spans)
        and len(model_spans & true_spans) >= 0.9 * len(true_spans - base_spans) > 500
    )


def test_detects_only_base_spans_without_training_examples(spark):
    model = fit_span_model(
        generate_synthetic_examples(make_documents_df(spark, []), examples=0)
    )
    assert (
        redact(make_documents_df(spark, [(1, "a@b.org (415) 555-0132")]), model)
        .first()
        .text
        == "[EMAIL] (415) 555-0132"
    )


def test_tree_to_sql_matches_fitted_margins(spark):
    features = np.array([(a, b) for a in range(6) for b in range(6)])
    positives = 10 * ((features[:, 0] > 1) ^ (features[:, 1] > 3))
    trees, margins = fit_trees(
        features, positives, np.full(len(features), 10), n_trees=5
    )
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "f array<int>"
    )
    actual = [
        row[0]
        for row in features_df.selectExpr(
            " + ".join(tree_to_sql(tree, "f") for tree in trees)
        ).collect()
    ]
    assert actual == pytest.approx(margins) and ((margins > 0) == (positives > 0)).all()


def test_calibrates_threshold_to_target_probability():
    margins = np.array([3.0, 1.0, -1.0, -3.0])
    positives = np.array([9, 7, 3, 0])
    examples = np.full(4, 10)
    thresholds = [
        calibrate_threshold(margins, positives, examples, probability)
        for probability in (0.2, 0.6, 0.8, 0.95)
    ]
    assert thresholds == [-2, 0, 2, float("inf")]


def test_report_on_sample_data_uses_no_shuffle_or_python_udf(spark, sample_dir):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS),
            sha256(serialized.encode()).hexdigest(),
        )

    report = plans.personal_data_report(spark, sample_dir)
    expected = [
        (doc_id, *summarize_spans(find_reference_spans(text)))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert to_multiset(report.drop("spans")) == to_multiset(expected)
    assert not re.search("Python|Exchange", physical_plan(report))
