"""Round-trip tests that check token files against the tokenizer library's output."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import plans, token_files
from tallyline.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyline.llm.vocabulary import read_tokenizer, tokenizer_path
from tallyline.workspace import session_settings
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import to_multiset

TOKENIZER_PATH = tokenizer_path(plans.BYTE_TOKENIZER)
TOKENIZER = read_tokenizer(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x85",
    "a",
    "é",
    "'s",
    "1",
    ".",
    ",",
    "漢",
    "—",
    "<|endoftext|>",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "odd")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS),
            path,
            TOKENIZER_PATH,
            end_id=2,
            sequence_length=16,
        )
    return path


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    cache = {}
    for batch in (texts[:1], texts):
        assert token_files._encode(
            TOKENIZER, cache, pa.array(batch)
        ).to_pylist() == list(map(ids_of, batch))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert to_multiset([(row.doc_id, row.ids) for row in rows]) == to_multiset(
        [(doc_id, [*ids_of(text), 2]) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(row.ids) for row in rows[:-1])]
    ).tolist()


def test_sequences_are_fixed_length_and_zero_copy(spark, folder):
    all_tokens = [
        token
        for row in read_token_files(spark, folder).orderBy("start").collect()
        for token in row.ids
    ]
    manifest = spark.read.parquet(f"{folder}/manifest").collect()
    assert len(manifest) > 1 and sum(entry.n_documents for entry in manifest) == len(
        EDGE_CASE_ROWS
    )
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        token_file = TokenFile(f"{folder}/{entry.file_name}")
        sequences = {
            index: token_file[index]
            for index in (0, len(token_file) // 2, len(token_file) - 1)
        }
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(token_file) == entry.n_sequences
        )
        assert token_file[-1] == sequences[len(token_file) - 1]
        for index, sequence in sequences.items():
            unpadded_ids = (
                sequence["input_ids"].filter(sequence["attention_mask"]).to_pylist()
            )
            assert len(sequence["input_ids"]) == 16
            assert (
                unpadded_ids
                == all_tokens[entry.start : entry.start + entry.n_tokens][16 * index :][
                    :16
                ]
            )


def test_large_end_id_widens_token_dtype(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, "a")]),
        f"{tmp_path}/wide",
        TOKENIZER_PATH,
        end_id=70_000,
    )
    assert read_token_files(spark, f"{tmp_path}/wide").first().ids == [
        *ids_of("a"),
        70_000,
    ]


def test_write_fails_if_output_dir_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), folder, TOKENIZER_PATH, end_id=2
        )


def test_token_file_index_on_sample_data(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(plans.token_file_index(spark, sample_dir)) == to_multiset(
        expected
    )
