"""Finding and redacting personal data with boosted trees over candidate spans, in built-in functions only.

Strict base rules find well-formed e-mail addresses, IPv4 addresses, card numbers and international phone
numbers, and those always count. Loose generators propose many more spans, which may overlap: national phone
numbers, spelt-out addresses, IPv6, or values that run into each other. Trees score each from its format and
context, and a threshold per kind, calibrated on held-out examples, selects the ones to add.

The trees are compiled to SQL, so a scan is one pass over the texts with no shuffle and no Python.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, desc, expr

from tallyline.llm.arrays import let, prefix_scan
from tallyline.llm.boosting import Split, calibrate_threshold, fit_trees, tree_to_sql
from tallyline.llm.corpus import select_texts
from tallyline.llm.pii_candidates import (
    BASE_RULES,
    CANDIDATE_GENERATORS,
    KINDS,
    build_features_sql,
    find_hits,
)

# A candidate is added if held-out candidates with its score are personal data at least this often.
MIN_PROBABILITY = 0.6
MAX_FEATURE_ROWS = 100_000

_HOLDOUT_MODULUS = 4
_KIND_NAMES = f"array{KINDS}"


class SpanModel(NamedTuple):
    """Boosted trees over a candidate's features, and the log odds that each of `KINDS` must reach."""

    trees: list[Split | float]
    thresholds: list[float]


def fit_span_model(
    examples: DataFrame,
    min_chance: float = MIN_PROBABILITY,
    max_rows: int = MAX_FEATURE_ROWS,
) -> SpanModel:
    """Fit trees and thresholds to examples: a `text` and all its true `spans` of `kind`, `start` and `end`.

    A candidate is positive if it is a true span exactly. Parts of a true span of their own kind teach nothing
    and are left out. A quarter of the texts is held out for the thresholds. At most the `max_rows` commonest
    distinct feature vectors are used. A kind without held-out positives is never added.
    """
    same_kind = f"span.kind = {_KIND_NAMES}[hit.kind]"
    labelled = examples.selectExpr(
        "coalesce(spans, array()) AS spans",
        f"pmod(xxhash64(text), {_HOLDOUT_MODULUS}) = 0 AS held_out",
        f"explode({find_hits('text', CANDIDATE_GENERATORS)}) AS hit",
    ).selectExpr(
        "held_out",
        "hit.kind",
        f"{build_features_sql()} AS features",
        f"exists(spans, span -> {same_kind} AND span.start = hit.start AND span.end = hit.end) AS exact",
        f"exists(spans, span -> {same_kind} AND span.start <= hit.start AND span.end >= hit.end) AS inside",
    )
    counts = labelled.filter("exact OR NOT inside").groupBy(
        "held_out", "kind", "features"
    )
    counts = counts.agg(count_if("exact"), count("*").alias("count"))
    rows = counts.orderBy(desc("count"), "features", "held_out").take(max_rows)
    if not rows:
        return SpanModel([0.0], [float("inf")] * len(KINDS))
    held_out, kind, vectors, positives, totals = map(np.array, zip(*rows))
    trees, margins = fit_trees(vectors, positives * ~held_out, totals * ~held_out)
    of_kind = [held_out & (kind == number) for number in range(len(KINDS))]
    thresholds = [
        calibrate_threshold(margins[own], positives[own], totals[own], min_chance)
        for own in of_kind
    ]
    return SpanModel(trees, thresholds)


def _build_spans_sql(text: str, model: SpanModel) -> str:
    """The base spans and the accepted candidates that no other span contains, by start and then kind."""
    margin = let(
        " + ".join(tree_to_sql(tree, "vector") for tree in model.trees),
        vector=build_features_sql(),
    )
    limits = ", ".join(f"double('{threshold}')" for threshold in model.thresholds)
    entry = "struct(hit.start AS start, -hit.end AS minus_end, {} AS added, -{} AS doubt, hit.kind AS kind)".format
    infinity = "double('inf')"
    base = (
        f"transform({find_hits(text, BASE_RULES)}, hit -> {entry('false', infinity)})"
    )
    scored = f"transform({find_hits(text, CANDIDATE_GENERATORS)}, hit -> {entry('true', margin)})"
    accepted = f"filter({scored}, span -> -span.doubt >= array({limits})[span.kind])"
    in_order = """struct(span.start AS start, span.kind AS kind, -span.minus_end AS end,
        span.added AS added, span.doubt AS doubt)"""
    named = f"""struct({_KIND_NAMES}[span.kind] AS kind, span.start AS start, span.end AS end,
        NOT span.added AS base, 1 / (1 + exp(span.doubt)) AS score)"""
    return let(
        f"transform(sort_array(transform(kept, span -> {in_order})), span -> {named})",
        ranked=f"sort_array(concat({base}, {accepted}))",
        reach=prefix_scan("ranked.minus_end", "least({}, {})"),
        kept="filter(ranked, (span, i) -> NOT span.added OR coalesce(span.minus_end < get(reach, i - 1), true))",
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """`doc_id` and its `spans`: `kind`, `start` and `end` in code points (end exclusive), `base` and `score`.

    Spans come by start and then in the order of `KINDS`, and may overlap. Base spans score 1. Of equal added spans
    the best scored stays. Null and empty texts have none.
    """
    return select_texts(docs).selectExpr(
        "doc_id", f"{_build_spans_sql('text', model)} AS spans"
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The documents with each span of `text` replaced by its kind, such as `[EMAIL]`.

    Overlapping spans become one mark, of the first one's kind. A null text stays null, and no other column changes.
    """

    def between(start: str, end: str) -> str:
        # UTF-32 reaches a code point at once. The decoder drops a leading byte order mark, so it is given one.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    marked = f"if(span.start < done[i], '', concat({between('done[i]', 'span.start')}, '[', upper(span.kind), ']'))"
    rest = between("done[size(spans)]", "cast(length(wide) / 4 AS int)")
    rebuilt = let(
        f"concat(array_join(transform(spans, (span, i) -> {marked}), ''), {rest})",
        wide="encode(text, 'UTF-32')",
        done=f"array_prepend({prefix_scan('spans.end', 'greatest({}, {})')}, 0)",
    )
    return docs.withColumn(
        "text",
        expr(
            let(
                f"if(size(spans) > 0, {rebuilt}, text)",
                spans=_build_spans_sql("text", model),
            )
        ),
    )
