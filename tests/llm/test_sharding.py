"""Test that shards balance bytes, tokens and rows, co-locate duplicates and number their rows contiguously."""

import random
import zlib

import pytest
from pyspark.sql.functions import col

from tallyline.llm import plans
from tallyline.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import to_multiset


def check_manifest(manifest, rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert to_multiset(manifest.select("doc_id", "size", "text_crc32")) == to_multiset(
        expected
    )
    manifest_pdf = manifest.toPandas().assign(n_rows=1)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest_pdf.groupby("shard")["slot"]
    )
    assert manifest_pdf.groupby(["size", "text_crc32"])["shard"].nunique().max() == 1
    return manifest_pdf.groupby("shard")[["size", "n_tokens", "n_rows"]].sum()


def generate_varied_density_texts(count):
    """Generate (doc_id, text) rows whose byte size is a poor predictor of word count."""
    rng = random.Random(count)
    texts = [
        ("x" * rng.choice([1, 40]) + " ") * int(rng.lognormvariate(2, 1))
        for _ in range(count)
    ]
    return [(doc_id, f"{text}{doc_id}") for doc_id, text in enumerate(texts)]


def test_sharding_edge_cases_is_independent_of_partitioning(spark, tmp_path):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    manifest = assign_shards(docs, 3)
    check_manifest(manifest, EDGE_CASE_ROWS)
    write_shards(docs, manifest, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(written.drop("shard")) == to_multiset(docs)
    assert to_multiset(written.select("doc_id", "shard")) == to_multiset(
        manifest.select("doc_id", "shard")
    )
    assert to_multiset(manifest) == to_multiset(
        assign_shards(make_documents_df(spark, EDGE_CASE_ROWS[::-1], partitions=7), 3)
    )


def test_balances_bytes_tokens_and_rows_on_large_input(spark):
    rows = generate_varied_density_texts(12_000)
    shard_totals = check_manifest(
        assign_shards(make_documents_df(spark, rows), 6), rows
    )
    assert (
        len(shard_totals) == 6
        and ((shard_totals.max() / shard_totals.min()) < [1.005, 1.04, 1.04]).all()
    )


def test_oversized_duplicate_group_gets_dedicated_shard(spark):
    rows = generate_varied_density_texts(2_000) + [
        (5_000 + i, "copy " * 60) for i in range(1_000)
    ]
    shard_totals = check_manifest(
        assign_shards(make_documents_df(spark, rows), 8), rows
    ).sort_values("size")
    assert (
        shard_totals["n_rows"].iloc[-1] == 1_000
        and shard_totals["size"].iloc[-2] < 1.01 * shard_totals["size"].iloc[0]
    )


def test_many_null_texts_do_not_skew_shard_sizes(spark):
    rows = generate_varied_density_texts(2_000) + [
        (5_000 + i, None) for i in range(1_000)
    ]
    sizes = check_manifest(assign_shards(make_documents_df(spark, rows), 8), rows)[
        "size"
    ]
    assert sizes.max() < 1.01 * sizes.min()


def test_custom_token_counts_and_more_shards_than_rows(spark):
    manifest = assign_shards(
        make_documents_df(spark, [(1, "a"), (None, "b")]), 5, tokens=col("doc_id") * 7
    ).collect()
    assert (
        sorted(row.n_tokens for row in manifest) == [0, 7]
        and len({row.shard for row in manifest}) == 2
    )
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_shard_manifest_on_sample_data(spark, sample_dir):
    sizes = check_manifest(
        plans.shard_manifest(spark, sample_dir), read_sample_rows(sample_dir)
    )["size"]
    assert list(sizes.index) == list(range(40)) and sizes.max() < 1.05 * sizes.min()
