"""Balance shards by bytes, tokens and rows using vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Documents with identical text form a group, which is never split across shards. In descending order of size,
each group is assigned to the shard that maximizes the dot product of its load vector and the residual capacity,
among the shards that still have room for its bytes.

To parallelize this, groups are bucketed into a few size tiers. Each tier is hash-partitioned into lanes of bounded
length, and each lane is packed independently into its share of the capacity left by the larger tiers.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    unhex,
    xxhash64,
)

from tallyline.llm.corpus import get_unused_column_name, text_or_empty
from tallyline.operators.skew import SplitWindow, join_skewed, row_number
from tallyline.workspace import materialize

ROW_OVERHEAD_BYTES = 16
# Maximum size ratio between groups in the same tier.
TIER_RATIO = 32
# Target number of groups per shard in a lane, high enough to balance out even the lane's largest group.
LANE_DEPTH = 4 * TIER_RATIO

_DIMENSIONS = ["size", "n_tokens", "n_rows"]


def _pack_lane(capacity: np.ndarray, residual: np.ndarray, lane: pa.Table) -> pa.Table:
    """Assign each group in a lane to a shard, scaling the residual capacity to the lane's total load."""
    lane = lane.sort_by(
        [("bulk", "descending"), ("size", "descending"), ("group", "ascending")]
    )
    vectors = (
        np.column_stack([lane[name].to_numpy() for name in _DIMENSIONS]) / capacity
    )
    # Break ties in a different order per lane so rounding errors don't accumulate in the first shards.
    shard_order = np.random.default_rng(lane["lane"][0].as_py()).permutation(
        len(residual)
    )
    remaining = (residual * vectors.sum(axis=0) / residual.sum(axis=0))[shard_order]
    shard_ids = np.empty(len(lane), np.int32)
    for i, vector in enumerate(vectors):
        fits = remaining[:, 0] >= min(vector[0], remaining[:, 0].max())
        best_index = np.where(fits, remaining @ vector, -np.inf).argmax()
        remaining[best_index] -= vector
        shard_ids[i] = shard_order[best_index]
    return lane.select(["group", *_DIMENSIONS]).append_column(
        "shard", pa.array(shard_ids)
    )


def _allocate_by_water_filling(loads: np.ndarray, new_load: np.ndarray) -> np.ndarray:
    """Distribute `new_load` across shards in each dimension, filling the least-loaded shards first."""
    levels = (np.cumsum(np.sort(loads, axis=0), axis=0) + new_load) / np.arange(
        1, len(loads) + 1
    )[:, None]
    return np.maximum(levels.min(axis=0) - loads, np.finfo(float).eps)


def _pack_groups(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign a `shard` to each `group`."""
    sums = [F.sum(name) for name in _DIMENSIONS]
    capacity = (
        np.array([total or 1 for total in groups.agg(*sums).first()]) / num_shards
    )
    dominant_share = greatest(
        *[col(name) / float(limit) for name, limit in zip(_DIMENSIONS, capacity)]
    )
    groups = groups.withColumns(
        {
            "bulk": dominant_share,
            "tier": floor(log(float(TIER_RATIO), 1 / least(dominant_share, lit(1)))),
        }
    )

    loads = np.zeros((num_shards, len(_DIMENSIONS)))
    assignments = groups.selectExpr("group", "0 AS shard").filter("false")
    schema = groups.select("group", *_DIMENSIONS, lit(0).alias("shard")).schema
    for tier, num_groups, *tier_load in sorted(
        groups.groupBy("tier").agg(count("*"), *sums).collect()
    ):
        lane_id = pmod(
            xxhash64("group"), lit(math.ceil(num_groups / (LANE_DEPTH * num_shards)))
        )
        lanes = (
            groups.filter(col("tier") == tier)
            .withColumn("lane", lane_id)
            .groupBy("lane")
        )
        pack_lane = partial(
            _pack_lane, capacity, _allocate_by_water_filling(loads, np.array(tier_load))
        )
        packed = materialize(lanes.applyInArrow(lambda rows: pack_lane(rows), schema))
        for shard, *load in packed.groupBy("shard").agg(*sums).collect():
            loads[shard] += load
        assignments = assignments.union(packed.select("group", "shard"))
    return assignments


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).substr(1, 16)


def assign_shards(
    docs: DataFrame, num_shards: int, tokens: Column | None = None
) -> DataFrame:
    """Return a shard manifest with `doc_id`, `group`, `size`, `n_tokens`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 length plus `ROW_OVERHEAD_BYTES`. `tokens` is the per-row token count and defaults to
    the word count; null counts as 0. Slots are consecutive from 0 within a shard, ordered by id (nulls first), then
    text hash. Null and empty texts form one group. Every row, including duplicates, gets its own slot. An oversized
    group overfills one shard, and the other shards split the rest evenly. The result is independent of partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text = text_or_empty()
    tokens = regexp_count(text, lit(r"\S+")) if tokens is None else tokens
    doc_stats = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            _content_hash().alias("group"),
            (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
            coalesce(tokens, lit(0)).cast("bigint").alias("n_tokens"),
            crc32(text).alias("text_crc32"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("size", "n_tokens")]
    groups = materialize(
        doc_stats.groupBy("group").agg(*sums, count("*").alias("n_rows"))
    )
    assignments = materialize(
        join_skewed(doc_stats, _pack_groups(groups, num_shards), ["group"])
    )
    with_slots = SplitWindow(
        ["shard"], ["doc_id", "text_crc32", "size"], assignments
    ).apply(assignments, slot=row_number())
    return with_slots.selectExpr(
        "doc_id", "group", "size", "n_tokens", "text_crc32", "shard", "slot - 1 AS slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write a manifest's documents to a new folder as Parquet, partitioned by shard (`shard=<n>`).

    All columns are preserved, except that an existing `shard` is replaced. Large shards span multiple tasks and files.
    """
    join_key = get_unused_column_name(docs, "text_group")
    shard_lookup = manifest.select(col("group").alias(join_key), "shard").distinct()
    sharded_docs = (
        docs.drop("shard")
        .withColumn(join_key, _content_hash())
        .join(materialize(shard_lookup), join_key)
        .drop(join_key)
    )
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
