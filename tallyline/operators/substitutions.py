"""Find likely substitutions by matching an order's unbilled lines with its unordered billed items.

Matching is greedy, closest amounts first, and therefore sequential within an order. The ordered side
is one document, but the billed side is unbounded. A billed item that is unmatched within a subset of the
billed items is also unmatched within the full set. A large billed side is therefore hashed into buckets
(the `heat` column) that are pruned in parallel, each against all ordered lines, until the remaining
candidates fit in one task. The result is exact.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallyline.functions.money import AMOUNT, PRICE
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.skew import join_skewed
from tallyline.tasks import to_arrow_batches, iter_rows
from tallyline.workspace import materialize

TOLERANCE = Decimal("0.25")
BUCKET_SIZE = 100_000


def _match_closest_pairs(
    candidates: Iterable[tuple[bool, str, int]], tolerance: Decimal
) -> Iterator[tuple]:
    """Match (is_billed, code, cents) candidates, yielding the ordered code, billed code and their amounts.

    Candidates are grouped by amount and side. The closest valid pair always comes from two groups that
    are adjacent in sort order, so only adjacent groups are pushed onto the heap.
    """
    codes_by_key = defaultdict(list)
    for is_billed, code, amount in sorted(candidates, reverse=True):
        codes_by_key[amount, is_billed].append(code)
    sorted_keys = [None, *sorted(codes_by_key), None]
    next_key = dict(zip(sorted_keys, sorted_keys[1:]))
    prev_key = dict(zip(sorted_keys[1:], sorted_keys))
    heap, (numerator, denominator) = [], tolerance.as_integer_ratio()

    def push_if_valid(low: tuple | None, high: tuple | None) -> None:
        if (
            low
            and high
            and low[1] != high[1]
            and codes_by_key[low]
            and codes_by_key[high]
        ):
            ordered, billed = (high, low) if low[1] else (low, high)
            if (gap := high[0] - low[0]) * denominator <= ordered[0] * numerator:
                heapq.heappush(
                    heap,
                    (
                        gap,
                        codes_by_key[ordered][-1],
                        codes_by_key[billed][-1],
                        ordered,
                        billed,
                    ),
                )

    for low, high in next_key.items():
        push_if_valid(low, high)
    while heap:
        _, ordered_code, billed_code, ordered, billed = heapq.heappop(heap)
        if codes_by_key[ordered][-1:] != [ordered_code] or codes_by_key[billed][
            -1:
        ] != [billed_code]:
            continue
        yield codes_by_key[ordered].pop(), codes_by_key[billed].pop(), ordered[
            0
        ], billed[0]
        for key in (ordered, billed):
            low, high = prev_key[key], next_key[key]
            if codes_by_key[key]:
                push_if_valid(low, key)
                push_if_valid(key, high)
            else:
                next_key[low], prev_key[high] = high, low
                push_if_valid(low, high)


def _pair_bucket_batches(
    tolerance: Decimal, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = (
        (order_id, *pair)
        for (order_id, _), rows in groupby(iter_rows(batches), itemgetter(0, 1))
        for pair in _match_closest_pairs((row[2:] for row in rows), tolerance)
    )
    return to_arrow_batches(pairs, [pa.string()] * 3 + [pa.int64()] * 2)


def _pair_within_buckets(candidates: DataFrame, tolerance: Decimal) -> DataFrame:
    return (
        candidates.select(
            "purchase_order_id", "heat", "is_billed", "item_code", "amount"
        )
        .repartition("purchase_order_id", "heat")
        .sortWithinPartitions("purchase_order_id", "heat")
        .mapInArrow(
            partial(_pair_bucket_batches, tolerance),
            "purchase_order_id string, ordered_code string, billed_code string, "
            "ordered_amount bigint, billed_amount bigint",
        )
    )


def _prune_unpaired_items(
    candidates: DataFrame, oversized_orders: DataFrame, tolerance: Decimal, seed: int
) -> DataFrame:
    """Drop the billed items of `oversized_orders` that are unmatched within their bucket."""
    candidates = join_skewed(
        candidates, oversized_orders, ["purchase_order_id"], "left"
    )
    buckets_expr = f"if(is_billed, array(pmod(xxhash64({seed}, item_code), heats)), sequence(0L, heats - 1))"
    pairs = _pair_within_buckets(
        candidates.filter("heats > 1").withColumn("heat", explode(expr(buckets_expr))),
        tolerance,
    )
    return (
        candidates.filter("heats IS NULL OR NOT is_billed")
        .select("purchase_order_id", "is_billed", "item_code", "amount")
        .union(
            pairs.selectExpr(
                "purchase_order_id", "true", "billed_code", "billed_amount"
            )
        )
    )


def _find_oversized_orders(candidates: DataFrame, bucket_size: int) -> DataFrame:
    """Return the orders whose billed items need multiple buckets, with the bucket count as `heats`.

    A bucket fits at least four billed items per ordered line, so every pass at least halves the billed items.
    """
    num_buckets = expr(
        f"ceil(count_if(is_billed) / greatest({bucket_size}, 4 * count_if(NOT is_billed)))"
    )
    return (
        candidates.groupBy("purchase_order_id")
        .agg(num_buckets.alias("heats"))
        .filter("heats > 1")
    )


def _get_unmatched_candidates(ledger: Ledger, tolerance: Decimal) -> DataFrame:
    """Return unbilled lines and unordered items, with their `amount` in cents.

    Only rows within `tolerance` of the opposite side's amount range are kept.
    """
    candidates = materialize(
        matching.match_items(ledger)
        .filter("ordered_price IS NULL OR invoiced_price IS NULL AND ordered_price > 0")
        .selectExpr(
            "purchase_order_id",
            "ordered_price IS NULL AS is_billed",
            "item_code",
            "bigint(coalesce(invoiced_price, ordered_price) * 100) AS amount",
        )
    )
    low, high = (
        expr(f"amount {sign} if(is_billed, 0, amount * {tolerance:f})") for sign in "-+"
    )
    by_opposite_side = candidates.groupBy(
        "purchase_order_id", expr("NOT is_billed AS is_billed")
    )
    ranges = by_opposite_side.agg(
        F.min(low).alias("lowest"), F.max(high).alias("highest")
    )
    joined = join_skewed(candidates, ranges, ["purchase_order_id", "is_billed"])
    return materialize(
        joined.filter((low <= col("highest")) & (high >= col("lowest"))).select(
            candidates.columns
        )
    )


def pair_leftover_lines(
    ledger: Ledger, tolerance: Decimal = TOLERANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Pair unmatched lines one-to-one where amounts differ by at most `tolerance` times the ordered amount.

    The smallest gap is matched first. Ties are broken by ascending ordered code, then billed code.
    """
    candidates = _get_unmatched_candidates(ledger, tolerance)
    iteration = 0
    while not (
        oversized_orders := _find_oversized_orders(candidates, bucket_size)
    ).isEmpty():
        candidates = materialize(
            _prune_unpaired_items(
                candidates, oversized_orders, tolerance, seed=iteration
            )
        )
        iteration += 1
    return _pair_within_buckets(
        candidates.withColumn("heat", lit(0)), tolerance
    ).selectExpr(
        "purchase_order_id",
        "ordered_code",
        "billed_code",
        f"CAST(ordered_amount * 0.01 AS {PRICE}) AS ordered_amount",
        f"CAST(billed_amount * 0.01 AS {AMOUNT}) AS billed_amount",
        f"CAST(abs(billed_amount - ordered_amount) * 0.01 AS {AMOUNT}) AS gap",
    )
