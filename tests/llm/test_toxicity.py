"""Tests for toxicity lexicon matching and learning. All insults are synthetic test data."""

import random

import pytest

from tallyline.llm import plans
from tallyline.llm.folding import normalize_and_tokenize
from tallyline.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import to_multiset

LEXICON = Lexicon(
    {"idiot*": 2.0, "loser": 1.0, "trash": 1.0, "shut up": 1.0, "shut up loser": 3.0},
    threshold=0.05,
)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("ＩＤＩＯＴ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot"),
        ("іdіоt", "idiot"),
        ("id\u200bio\u00adt", "idiot"),
        ("1o$3r tr@sh id!ot", "loser trash idiot"),
        ("!!loser!! trash$$$ idiot###", "loser trash idiot"),
    ],
)
def test_normalization_removes_obfuscation(disguised, plain):
    assert normalize_and_tokenize(disguised) == normalize_and_tokenize(plain)


def test_normalization_preserves_numbers_and_accents():
    assert normalize_and_tokenize("Schön: 455, $10.") == ["schön", "455", "10"]


def test_scores_account_for_weights_length_and_exceptions(spark):
    cases = {
        "you 1d10ts": (2 / 12, ["idiot*"]),
        "loser loser": (2 / 12, ["loser"]),
        "Shut up,\nloser!": (3 / 13, ["shut up loser"]),
        "closer trashy nonidiot": (0, []),
        "an idiot-proof trash can": (0, []),
        "trash trash can trash": (2 / 14, ["trash"]),
        "loser " + "word " * 989: (1 / 1_000, ["loser"]),
    }
    scored_rows = (
        score_toxicity(make_documents_df(spark, list(enumerate(cases))), LEXICON)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in scored_rows] == [
        (pytest.approx(density / (density + 0.05)), terms)
        for density, terms in cases.values()
    ]


def test_edge_case_rows_score_zero_and_are_not_dropped(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert to_multiset(score_toxicity(docs_df, LEXICON)) == to_multiset(
        [(doc_id, 0.0, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    mixed_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9, "idiot"), (None, "what a l0ser")]
    )
    assert to_multiset(drop_toxic(mixed_df, LEXICON)) == to_multiset(docs_df)


def test_benign_words_in_toxic_near_duplicates_are_not_learned(spark):
    rng = random.Random(1)
    insults = ["grumx", "fyxq", "wyrx"]
    clean_texts = [generate_text(seed, 80) for seed in range(300)]
    toxic_texts = [
        f"{generate_text(seed, 80)} {' '.join(rng.sample(insults, 2))}"
        for seed in range(300, 340)
    ]
    near_duplicates = [
        f"{generate_text(999, 80)} {i} {' '.join(insults)}" for i in range(60)
    ]
    rows = list(enumerate(clean_texts + toxic_texts + near_duplicates))
    labels = [(doc_id, int(doc_id >= len(clean_texts))) for doc_id, _ in rows] + [
        (0, None),
        (None, 1),
        (1, 0),
        (10**6, 1),
    ]
    lexicon = learn_lexicon(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    held_out_rows = [
        (1, generate_text(999, 80)),
        (2, generate_text(998, 80)),
        (3, f"{generate_text(997, 80)} GRUMX fyxq"),
    ]
    assert sorted(
        row.doc_id
        for row in drop_toxic(
            make_documents_df(spark, held_out_rows), lexicon
        ).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    "marks", [[], [(4, 1), (5, 1)], [(1, 1), (2, 0), (9, 0), (9, 1), (10, 0)]]
)
def test_uninformative_labels_produce_empty_lexicon(spark, marks):
    lexicon = learn_lexicon(
        make_documents_df(spark, EDGE_CASE_ROWS),
        spark.createDataFrame(marks, "doc_id long, toxic int"),
    )
    assert (
        lexicon.weights == {}
        and score_toxicity(make_documents_df(spark, [(1, "One")]), lexicon)
        .first()
        .score
        == 0
    )


def test_held_out_precision_and_recall_on_sample_data(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    held_out_rows = (
        plans.toxicity_report(spark, larger_sample_dir).filter("held_out").collect()
    )
    confusion_matrix = to_multiset(
        [
            (labels[row.doc_id], row.predicted)
            for row in held_out_rows
            if row.doc_id in labels
        ]
    )
    # About 5% of the documents labelled toxic contain no abusive words, so recall cannot exceed 0.95.
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.98 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
