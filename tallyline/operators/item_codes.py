"""Fuzzy matching and clustering of item codes that refer to the same product: typos and seller-specific codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    levenshtein,
    lit,
    struct,
    when,
)

from tallyline.functions.text import normalize_item_code, normalize_description
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.components import connected_components, build_star_edges
from tallyline.operators.skew import join_skewed
from tallyline.schemas import ORDER_ITEM_KEY
from tallyline.workspace import materialize

MAX_DISTANCE = 2
# Up to this many codes per order, pairwise comparison is cheaper than shuffling deletion variants.
SMALL_ORDER_MAX_CODES = 128


def _deletion_variants(column: str) -> Column:
    """Return the hash of every variant of a code with up to two characters deleted.

    Two codes within that edit distance always share a variant. The number of variants is quadratic in the
    code length. Deleting at a position past the end is a no-op.
    """
    variant_sql = f"overlay(overlay({column} PLACING '' FROM one FOR 1) PLACING '' FROM other FOR 1)"
    hashes_sql = f"transform(sequence(one, length({column}) + 1), other -> xxhash64({variant_sql}))"
    return expr(
        f"array_distinct(flatten(transform(sequence(1, length({column}) + 1), one -> {hashes_sql})))"
    )


def find_candidate_code_pairs(billed: DataFrame, ordered: DataFrame) -> DataFrame:
    """Pair each `billed_code` with candidate `ordered_code` values from its order. Pairs may be duplicated.

    In a small order every code is a candidate; in a large one, only codes that share a deletion variant.
    Both inputs are read more than once. A sort-merge join is hinted because Spark estimates the size of the
    variants from the few codes before the explode and would otherwise broadcast them.
    """
    order_key = ["purchase_order_id"]
    large_orders = materialize(
        ordered.groupBy(order_key)
        .count()
        .filter(col("count") > SMALL_ORDER_MAX_CODES)
        .select(order_key)
    )

    def explode_variants(side: str, codes: DataFrame) -> DataFrame:
        normalized = codes.withColumn(
            f"{side}_bare", normalize_item_code(f"{side}_code")
        ).filter(f"{side}_bare != ''")
        flagged = join_skewed(
            normalized,
            large_orders.withColumn("is_large", lit(True)),
            order_key,
            "left",
        )
        variants = when(col("is_large"), _deletion_variants(f"{side}_bare")).otherwise(
            expr("array(0L)")
        )
        return flagged.withColumn("variant", explode(variants)).drop("is_large")

    return join_skewed(
        explode_variants("billed", billed),
        explode_variants("ordered", ordered).hint("merge"),
        [*order_key, "variant"],
    )


def mistyped_item_codes(ledger: Ledger) -> DataFrame:
    """Find the closest ordered code within two edits for each billed code that is not on its order.

    Punctuation and case are ignored. In large orders, candidates are found through shared deletion variants
    of the full codes, which produces no false negatives.
    """
    billed = materialize(
        matching.aggregate_invoiced_totals(ledger.billed_lines)
        .join(ledger.order_lines, ORDER_ITEM_KEY, "left_anti")
        .selectExpr(
            "purchase_order_id",
            "item_code AS billed_code",
            "invoiced_price AS billed_amount",
        )
    )
    ordered = ledger.for_orders(billed).order_lines.selectExpr(
        "purchase_order_id", "item_code AS ordered_code"
    )
    distance = levenshtein("billed_bare", "ordered_bare", MAX_DISTANCE)
    return (
        find_candidate_code_pairs(billed, materialize(ordered))
        .select(*billed.columns, "ordered_code", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
        .groupBy("purchase_order_id", "billed_code")
        .agg(
            F.min(struct("distance", "ordered_code"))["ordered_code"].alias(
                "ordered_code"
            ),
            F.min("distance").alias("distance"),
            count("*").alias("candidates"),
            first("billed_amount").alias("billed_amount"),
        )
    )


def cluster_item_codes(ledger: Ledger) -> DataFrame:
    """Cluster item codes into connected components, linking codes that share a description.

    Returns one row per code. `family_code` is the smallest code in its cluster.
    """
    item_columns = ["item_code", "description"]
    descriptions = materialize(
        ledger.order_lines.select(item_columns)
        .union(ledger.invoice_lines.select(item_columns))
        .distinct()
        .select("item_code", normalize_description("description").alias("wording"))
    )
    members = connected_components(
        build_star_edges(descriptions.filter("wording != ''"), "item_code", ["wording"])
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    clustered_codes = join_skewed(members, clusters, ["component"]).withColumnRenamed(
        "node", "item_code"
    )
    codes = (
        descriptions.select("item_code")
        .distinct()
        .join(clustered_codes, "item_code", "left")
    )
    return codes.selectExpr(
        "item_code",
        "coalesce(smallest, item_code) AS family_code",
        "coalesce(size, 1) AS family_size",
    )
