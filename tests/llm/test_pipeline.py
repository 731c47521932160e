"""End-to-end pipeline and report tests on known cases, edge cases and empty tables. All texts are synthetic."""

import pytest

import corpus_pipeline
from tallyline.llm import plans
from tallyline.llm.corpus import read_table
from tallyline.llm.vocabulary import read_tokenizer, tokenizer_path
from tallyline.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    save_corpus,
)
from tests.support.compare import to_multiset

REPORTS = [
    plans.token_file_index,
    plans.license_report,
    plans.bpe_round_trip,
    plans.near_duplicate_report,
    plans.contamination_report,
    plans.shard_manifest,
    plans.language_report,
    plans.personal_data_report,
    plans.toxicity_report,
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 80)) for i in range(60)]
    toxic_rows = [
        (100 + i, f"grumx {generate_text(100 + i, 60)} fyxq") for i in range(15)
    ]
    duplicate_rows = [(200, clean_rows[0][1]), (201, clean_rows[1][1].upper())]
    contaminated_row = (300, f"{generate_text(300, 40)} {generate_text(301, 12)}")
    pii_row = (400, f"{generate_text(400, 40)} ann@site.org")
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in clean_rows + toxic_rows[:10]
    ]
    data_dir = save_corpus(
        tmp_path,
        [*clean_rows, *toxic_rows, *duplicate_rows, contaminated_row, pii_row],
        labels,
        [(1, generate_text(301, 30))],
    )

    tokenizer = read_tokenizer(tokenizer_path(plans.WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in [*clean_rows, (400, f"{generate_text(400, 40)} [EMAIL]")]
    ]
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(
        [(doc_id, ids, len(ids)) for doc_id, ids in expected]
    )


def test_stages_preserve_schema_on_edge_cases(spark, tmp_path):
    data_dir = save_corpus(
        tmp_path,
        EDGE_CASE_ROWS,
        [(None, 1), (4, None), (9, 0), (9, 1)],
        [(None, None), (1, generate_text(2, 20))],
    )
    input_docs = docs = make_documents_df(spark, EDGE_CASE_ROWS)
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        counts.append(docs.count())
    assert counts == [16, 12, 11, 11, 11]


def test_redaction_updates_n_chars(spark, tmp_path):
    data_dir = save_corpus(tmp_path, [(1, "to ann@site.example.org")])
    redacted = corpus_pipeline.redact_personal_data(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert redacted.select("text", "n_chars").first() == ("to [EMAIL]", 10)


@pytest.mark.parametrize("job", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    result = job(spark, save_corpus(tmp_path))
    assert result.columns[0] == "doc_id" and result.collect() == []
