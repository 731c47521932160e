"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyline.llm import plans
from tallyline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    read_table_rows,
)
from tests.support.compare import to_multiset


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS hash", "2 AS doc_id"
    )


def test_matches_brute_force_on_edge_cases(spark):
    words = EDGE_CASE_ROWS[-1][1].split()
    passages = [
        words[:10],
        words[-10:],
        words[500:509] + ["no", "match"],
        words[9_000:9_100],
        words[9_050:9_200],
    ]
    edge_cases = [None, "", "?!", "ONE", "it s", "again " * 12, "İstanbul Straße"]
    edge_cases += ["x" * 30_000, "x" * 20 + "y" + "x" * 29_979]
    items = [
        *enumerate([*map(", ".join, passages), *edge_cases]),
        (3, generate_text(2, 40)),
        (3, generate_text(2, 40)),
        (None, generate_text(3, 12)),
    ]
    actual = find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, items)
    ).drop("spans")
    assert to_multiset(actual) == to_multiset(
        list(brute_force_contamination(EDGE_CASE_ROWS, items))
    )


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_handles_hash_ties_from_two_word_vocabulary(spark, gram_words):
    rng = random.Random(gram_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(200)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(7, 16))))
        for item_id in range(25)
    ]
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        gram_words=gram_words,
    )
    assert to_multiset(actual.drop("spans")) == to_multiset(
        list(brute_force_contamination(rows, items))
    )


def test_windows_do_not_cross_document_boundaries(spark):
    words = generate_text(8, 10).split()
    docs = make_documents_df(
        spark, [(1, " ".join(words[:6])), (2, " ".join(words[6:]))], partitions=1
    )
    assert (
        not find_contamination(docs, make_benchmark_df(spark, [(1, " ".join(words))]))
        .filter("n_hit > 0")
        .count()
    )


def test_drops_only_contaminated_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    items = [(1, generate_text(2, 15)), (2, generate_text(3, 15))]
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(2, 40), generate_text(3, 30))
    ]
    assert to_multiset(
        drop_contaminated(docs, make_benchmark_df(spark, items))
    ) == to_multiset(make_documents_df(spark, clean_rows))
    assert to_multiset(
        drop_contaminated(docs, make_benchmark_df(spark, []))
    ) == to_multiset(docs)


def test_contamination_report_on_sample_data(spark, sample_dir):
    reference_rows = brute_force_contamination(
        read_sample_rows(sample_dir),
        read_table_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(plans.contamination_report(spark, sample_dir)) == to_multiset(
        expected
    )
