"""Test join-based BPE encoding and decoding against the tokenizer library."""

from hashlib import sha256

import pytest

from tallyline.llm import bpe, plans
from tallyline.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import to_multiset

TOKENIZER_PATH = tokenizer_path(plans.WORD_TOKENIZER)
TOKENIZER = read_tokenizer(TOKENIZER_PATH)


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def text_of(ids):
    return TOKENIZER.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("broadcast_words", [0, 200, bpe.BROADCAST_WORDS])
def test_encode_matches_tokenizer_on_edge_cases_for_each_join_strategy(
    spark, broadcast_words
):
    encoded = bpe.encode(
        make_documents_df(spark, EDGE_CASE_ROWS), TOKENIZER_PATH, broadcast_words
    )
    assert to_multiset(encoded) == to_multiset(
        [(doc_id, encode_text(text)) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_word_table_has_one_row_per_distinct_word(spark):
    word_table = bpe.build_word_table(
        make_documents_df(spark, [(1, "to be, or"), (2, "to\nbe")]), TOKENIZER
    )
    assert to_multiset(word_table) == to_multiset(
        [
            (word, n, encode_text(word))
            for word, n in {"to": 2, "be,": 1, "or": 1, "be": 1}.items()
        ]
    )


def test_decode_preserves_other_columns_and_skips_unknown_ids(spark):
    rows = [(doc_id, encode_text(text), "x", "old") for doc_id, text in EDGE_CASE_ROWS]
    invalid_rows = [(20, None, None, None), (21, [None, 320, 10**6, -1], "x", "old")]
    encoded = spark.createDataFrame(
        rows + invalid_rows,
        "doc_id long, ids array<int>, `piece.row` string, text string",
    )
    expected = [(doc_id, "x", text_of(ids)) for doc_id, ids, *_ in rows] + [
        (20, None, ""),
        (21, "x", text_of([320])),
    ]
    assert to_multiset(bpe.decode(encoded, TOKENIZER_PATH)) == to_multiset(expected)


def test_byte_level_ids_decode_to_original_text(spark):
    path = tokenizer_path(plans.BYTE_TOKENIZER)
    text = " Café 😀\n\n ok"
    encoded = spark.createDataFrame(
        [(1, read_tokenizer(path).encode(text).ids)], "doc_id long, ids array<int>"
    )
    assert bpe.decode(encoded, path).first().text == text


def test_encode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError):
        bpe.encode(make_documents_df(spark, []), tokenizer_path(plans.BYTE_TOKENIZER))


def test_round_trip_on_sample_data(spark, sample_dir):
    def compute_digests(ids):
        return [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), text_of(ids))
        ]

    encoded = [
        (doc_id, encode_text(text)) for doc_id, text in read_sample_rows(sample_dir)
    ]
    expected = [(doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded]
    assert to_multiset(plans.bpe_round_trip(spark, sample_dir)) == to_multiset(expected)
