"""Match invoice lines to order lines without using their item codes.

Most lines match the description of exactly one order line and need no model. For the rest, the candidates
are all lines of the order that share a blocking key, ranked by a logistic regression on description, price
and quantity. The model is trained on earlier invoices, where equal item codes label the matches. Lines with
identical model inputs are deduplicated before scoring, so repeated lines on a blanket order add no cost.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyline.functions.digests import digest
from tallyline.functions.text import normalize_description
from tallyline.functions.times import timestamp_ntz_literal
from tallyline.learning.logistic import fit_logistic_regression
from tallyline.ledger import Ledger
from tallyline.operators.matching import select_order_terms
from tallyline.operators.skew import join_skewed, join_in_blocks
from tallyline.schemas import ORDER_ITEM_KEY
from tallyline.workspace import materialize, materialize_all

MIN_PROBABILITY = 0.2
# Up to this many order lines, checking each for a shared blocking key is cheaper than shuffling a row per key.
SMALL_ORDER_LINES = 128

_STEM_LENGTH = 3
_MATCH_INPUT_COLUMNS = ["purchase_order_id", "description", "quantity", "unit_price"]


def _extract_words(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}]+|\p{N}+"), 0)
    )


def _extract_stems(text_col: str) -> Column:
    """Return the distinct word prefixes, which are robust to abbreviation."""
    return array_distinct(
        transform(
            _extract_words(text_col), lambda word: substring(word, 1, _STEM_LENGTH)
        )
    )


def _build_blocking_keys(text_col: str, price_col: str) -> Column:
    """Hash a line's stems and price into blocking keys. Lines that share a word also share its stem."""
    keys = array_append(_extract_stems(text_col), concat(lit("@"), price_col))
    # If this were nullable, Spark would evaluate it a second time in an inferred filter.
    return coalesce(transform(keys, lambda key: xxhash64(key)), array())


def _jaccard_similarity(left: Column, right: Column) -> Column:
    return size(array_intersect(left, right)) / greatest(
        size(array_union(left, right)), lit(1)
    )


def _build_similarity_features() -> dict[str, Column]:
    """Return the features of a candidate pair. Each ranges from 0 to 1, and higher means more similar."""
    price_diff = expr(
        "abs(double(unit_price - ordered_unit_price)) / (abs(ordered_unit_price) + 0.1)"
    )
    return {
        "shared_words": _jaccard_similarity(
            _extract_words("description"), _extract_words("ordered_description")
        ),
        "shared_stems": _jaccard_similarity(
            _extract_stems("description"), _extract_stems("ordered_description")
        ),
        "same_price": expr("double(unit_price = ordered_unit_price)"),
        "close_price": exp(-10 * price_diff),
        "same_quantity": expr("double(quantity = ordered_qty)"),
        "within_quantity": expr(
            "double(abs(bigint(quantity)) <= abs(bigint(ordered_qty)))"
        ),
    }


def _generate_candidate_pairs(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Pair each line with all lines of its order that share a blocking key: a word, a stem or the price.

    Small orders are compared exhaustively. Large orders are joined on the blocking key, keeping each pair only
    for its smallest shared key. Each pair is therefore produced once, with no shuffle to deduplicate.
    """
    order_key = ["purchase_order_id"]
    term_cols = ["ordered_description", "ordered_qty", "ordered_unit_price"]
    # Order lines that differ only in item code are indistinguishable to the model, so deduplicate them.
    targets = materialize(
        select_order_terms(ledger.for_orders(lines))
        .groupBy(*order_key, *term_cols)
        .agg(F.min("item_code").alias("ordered_code"))
    )
    large_orders = materialize(
        targets.groupBy(order_key)
        .count()
        .filter(col("count") > SMALL_ORDER_LINES)
        .select(order_key)
    )

    def build_join_sides(how: str) -> tuple[DataFrame, DataFrame]:
        probes = join_skewed(lines, large_orders, order_key, how).withColumn(
            "clues", _build_blocking_keys("description", "unit_price")
        )
        target_keys = _build_blocking_keys("ordered_description", "ordered_unit_price")
        return probes, join_skewed(targets, large_orders, order_key, how).withColumn(
            "ordered_clues", target_keys
        )

    probes, index = build_join_sides("left_anti")
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast far too much data.
    small_order_pairs = join_skewed(probes, index.hint("merge"), order_key).filter(
        "arrays_overlap(clues, ordered_clues)"
    )
    probes, index = build_join_sides("left_semi")
    probes, index = materialize_all(
        probes.withColumn("clue", explode_outer("clues")),
        index.withColumn("clue", explode_outer("ordered_clues")),
    )
    large_order_pairs = join_in_blocks(probes, index, [*order_key, "clue"])
    large_order_pairs = large_order_pairs.filter(
        "clue = array_min(array_intersect(clues, ordered_clues))"
    ).drop("clue")
    return small_order_pairs.unionByName(large_order_pairs).drop(
        "clues", "ordered_clues"
    )


def _match_by_description(ledger: Ledger) -> DataFrame:
    """Add `worded_code` to billed lines whose normalized description matches exactly one line of their order."""
    join_keys = ["purchase_order_id", "wording"]
    description_hash = xxhash64(normalize_description("description"))
    code_lookup = (
        ledger.order_lines.withColumn("wording", description_hash)
        .groupBy(join_keys)
        .agg(expr("if(count(*) = 1, min(item_code), NULL) AS worded_code"))
    )
    return join_skewed(
        ledger.billed_lines.withColumn("wording", description_hash),
        code_lookup,
        join_keys,
        "left",
    )


def suggest_order_line(ledger: Ledger, cutoff: datetime) -> DataFrame:
    """Train on invoices before `cutoff` and suggest an order line's item code for each later invoice line.

    The suggestion is null if no candidate reaches `MIN_PROBABILITY`. A later line's own item code is only
    used to compute `on_order`, which is included for model evaluation.
    """
    line_cols = ["invoice_id", *ORDER_ITEM_KEY, "description", "quantity", "unit_price"]
    lines = materialize(
        _match_by_description(ledger)
        .select(
            *line_cols,
            "worded_code",
            (col("invoiced_at") >= timestamp_ntz_literal(cutoff)).alias("is_later")
        )
        .filter("is_later OR worded_code IS NULL")
        .withColumn("known_code", expr("if(is_later, NULL, item_code)"))
        .withColumn(
            "question",
            when(
                isnull("worded_code"),
                unhex(digest(*_MATCH_INPUT_COLUMNS, "known_code")),
            ),
        )
    )
    unmatched = lines.filter("worded_code IS NULL")
    model_inputs = unmatched.select(
        "question", *_MATCH_INPUT_COLUMNS, "known_code"
    ).distinct()
    model_inputs = materialize(
        model_inputs.withColumn("number", monotonically_increasing_id())
    )
    features = _build_similarity_features()
    pairs = materialize(
        _generate_candidate_pairs(model_inputs, ledger)
        .withColumns(features)
        .selectExpr(
            "number", "ordered_code", *features, "known_code = ordered_code AS label"
        )
    )
    if pairs.selectExpr("max(label) AND NOT min(label)").first()[0]:
        probability = fit_logistic_regression(pairs, list(features))
    else:
        probability = sum(map(col, features)) / len(features)
    best_matches = (
        pairs.filter("label IS NULL")
        .withColumn("probability", probability)
        .filter(col("probability") >= MIN_PROBABILITY)
        .groupBy("number")
        .agg(
            expr(
                "min(struct(-probability, ordered_code)).ordered_code AS likeliest_code"
            )
        )
        .join(model_inputs, "number")
        .select("question", "likeliest_code")
    )
    ordered_items = ledger.order_lines.groupBy(ORDER_ITEM_KEY).agg(
        lit(True).alias("found")
    )
    scored = join_skewed(
        unmatched.filter("is_later"), best_matches, ["question"], "left"
    )
    suggestions = scored.unionByName(
        lines.filter("is_later AND worded_code IS NOT NULL"), allowMissingColumns=True
    )
    return join_skewed(suggestions, ordered_items, ORDER_ITEM_KEY, "left").selectExpr(
        "invoice_id",
        "item_code",
        "purchase_order_id",
        "found IS NOT NULL AS on_order",
        "coalesce(worded_code, likeliest_code) AS suggested_code",
    )


def line_matcher_quality(suggestions: DataFrame) -> dict[str, float | None]:
    """Return the line count and suggestion accuracy for lines whose true order line is known."""
    metrics = [
        "count(*) AS lines",
        "avg(int(suggested_code <=> item_code)) AS accuracy",
    ]
    return suggestions.filter("on_order").selectExpr(*metrics).first().asDict()
