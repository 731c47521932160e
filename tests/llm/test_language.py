"""Test language identification, including accuracy on held-out data."""

import random

import numpy as np
import pytest

from tallyline.llm import language, plans
from tallyline.llm.language import identify_languages, learn_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import to_multiset


def generate_syllables(seed, count=12, letters="abcdefghijklmnopqrstuvwxyzäé"):
    """Generate the syllables of a synthetic language."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=3)) for _ in range(count)]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "0 AS language", "1 AS count"
    )


def test_supports_more_than_eight_languages(spark):
    model = learn_languages(
        make_labelled_df(
            spark,
            [
                (f"l{lang_id}", generate_text(0, 2_000, generate_syllables(lang_id)))
                for lang_id in range(11)
            ],
        )
    )
    docs = make_documents_df(
        spark,
        [
            (lang_id, generate_text(1, 8, generate_syllables(lang_id)).upper())
            for lang_id in range(11)
        ],
    )
    rows = identify_languages(docs, model).collect()
    assert all(row.language == f"l{row.doc_id}" and row.score > 0.9 for row in rows)


def test_corrects_for_false_positives_of_saturated_filter(spark):
    rows = [
        ("rich", generate_text(0, 20_000, generate_syllables(1, 60))),
        ("poor", generate_text(0, 300, generate_syllables(2, 5))),
    ]
    model = learn_languages(make_labelled_df(spark, rows), filter_bits=15)
    unknown_language_text = generate_text(
        1, 400, generate_syllables(3, 100, letters="абвгдежзиклмнопрст")
    )
    docs = make_documents_df(
        spark,
        [
            (
                1,
                f"{generate_text(1, 100, generate_syllables(2, 5))} {unknown_language_text}",
            )
        ],
    )
    uncorrected_model = model._replace(false_positive_rates=np.zeros(2))
    assert [
        identify_languages(docs, variant).first().language
        for variant in (uncorrected_model, model)
    ] == ["rich", "poor"]


def test_handles_edge_case_rows(spark):
    examples = [
        ("b", generate_text(1, 500)),
        ("b", "12"),
        ("a", generate_text(1, 500, generate_syllables(1))),
        (None, "жук"),
        ("c", None),
    ]
    model = learn_languages(make_labelled_df(spark, examples))
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, "12 + ² 😀"), (21, "жук"), (22, "a")]
    )
    rows = identify_languages(docs, model).collect()
    predictions = {row.doc_id: row[1:] for row in rows}
    assert model.languages == ["b", "a"] and len(rows) == len(EDGE_CASE_ROWS) + 3
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 20, 21)] == [("und", 0)] * 4 + [
        ("b", 0)
    ]
    assert (
        predictions[10][0] == "b"
        and predictions[22][0] != "und"
        and all(0 <= row.score <= 1 for row in rows)
    )


def test_empty_model_predicts_undetermined(spark):
    model = learn_languages(make_documents_df(spark, EDGE_CASE_ROWS))
    assert to_multiset(
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
    ) == to_multiset([(1, "und", 0.0)])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        learn_languages(
            make_labelled_df(
                spark,
                [(str(lang_id), "a") for lang_id in range(language.MAX_LANGUAGES + 1)],
            )
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = plans.language_report(spark, sample_dir).filter("held_out").collect()
    assert (
        len(held_out) > 300
        and np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
    )
