"""Near-duplicate detection using 64-bit SimHash (Charikar, STOC 2002).

Fingerprints within Hamming distance d match on at least 8 - d of their 8 bytes. An inverted index from
(position, byte) to fingerprints counts each pair's matching bytes; pairs that reach this threshold are verified.

A single index would put 1/256 of the corpus on every posting list, so it is sharded by LSH band. One half of the
fingerprint contains at least half of the matching bytes, so each combination of that many positions within a half
is a band, and every near-duplicate pair matches on some band. A shard holds the fingerprints that match on one band.
Large shards are split into blocks, and each pair of blocks is compared in its own bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyline.llm.batches import concat_ranges, slice_by_budget
from tallyline.llm.corpus import row_key, get_unused_column_name, text_or_empty
from tallyline.operators.components import connected_components
from tallyline.operators.skew import join_skewed
from tallyline.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_SIZE = 256

_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 18


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `key` and `fingerprint`, the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `shingle_words` is treated
    as a single shingle, and a text with no words has fingerprint 0. Tied bits resolve to 0.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.select(
        row_key().alias("key"),
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )


def _build_band_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask selecting the bytes of each band."""
    if not 0 <= max_distance <= 6:
        raise ValueError("The bit distance must be from 0 to 6")
    bands = [
        band
        for half in (range(4), range(4, 8))
        for band in combinations(half, (9 - max_distance) // 2)
    ]
    return [
        int.from_bytes([255 * (i in band) for i in range(8)], "little", signed=True)
        for band in bands
    ]


def _build_lsh_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return each LSH bucket's band `mask` and `members`, which hold at most about two blocks of fingerprints."""
    masks = array(
        *[lit(mask).cast("bigint") for mask in _build_band_masks(max_distance)]
    )
    banded = distinct_fingerprints.select("fingerprint", explode(masks).alias("mask"))
    banded = banded.withColumn("shard", expr("fingerprint & mask"))
    candidate_shards = banded.groupBy("mask", "shard").count().filter("count > 1")
    num_blocks = ceil(col("count") / block_size)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_block_id = explode(sequence(lit(0), num_blocks - 1))
    replicated = join_skewed(banded, candidate_shards, ["mask", "shard"]).select(
        "*", block_id.alias("own"), other_block_id.alias("met")
    )
    buckets = replicated.groupBy(
        "mask", "shard", least("own", "met"), greatest("own", "met")
    )
    return buckets.agg(collect_list("fingerprint").alias("members")).select(
        "mask", "members"
    )


def _find_candidate_pairs(
    buckets: pa.RecordBatch, min_matching_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of members that share a bucket and match on at least `min_matching_bytes` bytes."""
    members = buckets["members"].flatten().to_numpy()
    bucket_indices = np.repeat(
        np.arange(len(buckets)), buckets["members"].value_lengths().to_numpy()
    )
    is_outside_band = (
        buckets["mask"].to_numpy()[bucket_indices].view(np.uint8).reshape(-1, 8) == 0
    )
    member_indices, byte_positions = np.nonzero(is_outside_band)
    terms = (
        bucket_indices[member_indices] << 11
        | byte_positions << 8
        | members.view(np.uint8).reshape(-1, 8)[is_outside_band]
    )
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    postings = member_indices[order]

    next_indices = np.arange(1, len(terms) + 1)
    pair_counts = np.searchsorted(terms, terms, side="right") - next_indices
    pair_keys = (
        np.repeat(postings, pair_counts) * len(members)
        + postings[concat_ranges(next_indices, pair_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    band_width = 8 - np.count_nonzero(is_outside_band[0])
    return np.divmod(
        pairs[match_counts + band_width >= min_matching_bytes], len(members)
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each bucket's members to their component roots: at most one per member, never all pairs."""
    for batch in batches:
        for chunk in slice_by_budget(
            batch["members"].value_lengths().to_numpy() ** 2, _PAIRS_PER_BATCH
        ):
            members = batch[chunk]["members"].flatten().to_numpy()
            src, dst = _find_candidate_pairs(batch[chunk], 8 - max_distance)
            is_match = (
                np.bitwise_count((members[src] ^ members[dst]).view(np.uint64))
                <= max_distance
            )
            roots = members[
                _find_component_roots(len(members), src[is_match], dst[is_match])
            ]
            yield pa.record_batch(
                {"a": members[roots != members], "b": roots[roots != members]}
            )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and `first`, the key of its group's canonical document."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    edges = _build_lsh_buckets(
        distinct_fingerprints, max_distance, block_size
    ).mapInArrow(partial(_build_bucket_edges, max_distance), "a long, b long")
    components = connected_components(edges).toDF("fingerprint", "component")

    labelled = distinct_fingerprints.join(components, "fingerprint", "left")
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    canonical_keys = labelled.groupBy("component").agg(
        F.min("rank")["key"].alias("first")
    )
    return join_skewed(
        fingerprints,
        join_skewed(labelled, canonical_keys, ["component"]).select(
            "fingerprint", "first"
        ),
        ["fingerprint"],
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Fingerprints within Hamming distance `max_distance` are connected. Null and blank texts have fingerprint 0
    and are matched like any other. Fingerprints are deduplicated before indexing, so copies add no index cost.
    `component_id` is null only if every id in the group is null. `block_size` does not affect the result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, block_size)
    return clustered.selectExpr(
        "key.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    join_keys = [get_unused_column_name(docs, name) for name in ("row_id", "row_hash")]

    def flatten_key(key: Column) -> dict[str, Column]:
        # Joining on a struct would make Spark cast it and shuffle the texts a second time.
        return dict(zip(join_keys, [coalesce(key["id"], lit(0)), xxhash64(key)]))

    canonical_docs = _cluster_documents(
        docs, shingle_words, max_distance, block_size
    ).filter("key = first")
    unique_docs = docs.withColumns(flatten_key(row_key())).dropDuplicates(join_keys)
    return unique_docs.join(
        canonical_docs.withColumns(flatten_key(col("key"))).select(join_keys),
        join_keys,
        "left_semi",
    ).drop(*join_keys)
