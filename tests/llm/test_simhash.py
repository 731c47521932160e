"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyline.llm import plans, simhash
from tallyline.workspace import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import to_multiset, physical_plan


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows, max_distance=3):
    fingerprints = [compute_simhash(text) for _, text in rows]
    clusters = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= max_distance and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    cluster_ids = {
        fp: min(
            (doc_id for doc_id, other_fp in docs_with_ids if other_fp in clusters[fp]),
            default=None,
        )
        for fp in clusters
    }
    return [
        (doc_id, fp, cluster_ids[fp]) for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def generate_near_duplicates():
    """Generate three chains of successive one-word edits and one set of one-word variants of a single text."""
    rng, rows = random.Random(5), []
    for group_index, is_chain in enumerate([True, True, True, False]):
        words = generate_text(group_index + 20, 120).split()
        for _ in range(70):
            edited_words = list(words)
            edited_words[rng.randrange(len(words))] = str(rng.random())
            rows.append((100 + len(rows), " ".join(edited_words)))
            words = edited_words if is_chain else words
    return rows


@pytest.mark.parametrize(
    ("max_distance", "block_size"),
    [(3, simhash.BLOCK_SIZE), (3, 4), (0, 4), (4, 16), (6, 16)],
)
def test_clusters_match_brute_force(spark, max_distance, block_size):
    rows = EDGE_CASE_ROWS + generate_near_duplicates()
    actual = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows), 3, max_distance, block_size
    ).collect()
    assert to_multiset(
        [(doc_id, fp % 2**64, cluster_id) for doc_id, fp, cluster_id in actual]
    ) == to_multiset(brute_force_clusters(rows, max_distance))


@pytest.mark.parametrize("max_distance", range(7))
def test_at_least_one_band_mask_excludes_all_differing_bytes(max_distance):
    for differing_bytes in combinations(range(8), max_distance):
        diff_mask = sum(0xFF << 8 * byte_index for byte_index in differing_bytes)
        assert any(
            mask & diff_mask == 0 for mask in simhash._build_band_masks(max_distance)
        )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
        (7, " "),
    ]
    docs = make_documents_df(spark, rows + [(100 + i, text_b) for i in range(500)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = simhash.drop_near_duplicates(docs)
        assert (
            physical_plan(deduplicated).count("Exchange hashpartitioning(row_id") == 2
        )
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(
        make_documents_df(
            spark, [(3, text_a.upper()), (3, text_b), (None, text_c), (7, " ")]
        )
    )


def test_near_duplicate_report_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in brute_force_clusters(read_sample_rows(sample_dir))
    ]
    assert to_multiset(plans.near_duplicate_report(spark, sample_dir)) == to_multiset(
        expected
    )
