"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A text's density is its total match weight per word. Matches inside an allowlisted phrase are ignored.
The score is density / (density + threshold), so it is 0 without a match and 0.5 at the threshold.
A lexicon can be written by hand, or learned from labelled documents in any language.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    length,
    log,
    log2,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallyline.llm.corpus import get_unused_column_name, select_texts, text_or_empty
from tallyline.llm.folding import normalize_and_tokenize
from tallyline.workspace import discarding_intermediates, materialize

# Harmless English phrases that contain an abusive word.
ALLOWLISTED_PHRASES = (
    "clown fish",
    "circus clown",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
MAX_EXAMPLES = 25_000
MAX_TERMS = 20_000
MAX_TERM_BYTES = 100
STEM_LENGTHS = (4, 5, 6, 7)
# Smoothing added to every word count, so that a single match does not inflate a very short text's density.
PADDING_WORDS = 10

_MIN_RATE_RATIO = 5
# Votes for a text's top terms, by rank. The last may be incidental, so its vote alone cannot select a term.
_VOTES = (1, 1, 0.5)
_BANDS_PER_DOUBLING = 16
_WORDS_SQL = f"filter(array_distinct(split(text, ' ')), word -> octet_length(word) BETWEEN 1 AND {MAX_TERM_BYTES})"
_STEMS_SQL = f"transform(filter(array{STEM_LENGTHS}, n -> n <= length(word)), n -> concat(left(word, n), '*'))"
_WORD_TERMS_SQL = f"array_append({_STEMS_SQL}, word)"


class Lexicon(NamedTuple):
    """Word or phrase weights and the density threshold that scores 0.5. A trailing `*` matches any suffix."""

    weights: Mapping[str, float]
    threshold: float
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton that matches lexicon entries at word boundaries. Allowlisted phrases get zero weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in [
        *lexicon.weights.items(),
        *((phrase, 0.0) for phrase in lexicon.exceptions),
    ]:
        if words := normalize_and_tokenize(term):
            pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), term, weight))
    automaton.make_automaton()
    return automaton


def _match_text(automaton: ahocorasick.Automaton, text: str) -> dict:
    """Return a text's density and matched terms, ignoring matches contained in a longer match."""
    words = normalize_and_tokenize(text)
    matches = automaton.iter(f" {' '.join(words)} ") if len(automaton) else ()
    total_weight, terms, max_end = 0.0, set(), -1
    for _, neg_end, term, weight in sorted(
        (end - size, -end, term, weight) for end, (size, term, weight) in matches
    ):
        if -neg_end > max_end:
            total_weight = total_weight + weight
            max_end = -neg_end
            if weight:
                terms.add(term)
    return {
        "density": max(total_weight, 0.0) / (len(words) + PADDING_WORDS),
        "terms": sorted(terms),
    }


def _match_text_column(lexicon: Lexicon, text: Column) -> Column:
    """Return a struct column with each text's `density` and matched `terms`."""
    result_type = pa.struct({"density": pa.float64(), "terms": pa.list_(pa.string())})

    @arrow_udf("struct<density: double, terms: array<string>>")
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_text = partial(_match_text, _build_automaton(lexicon))
        for batch in batches:
            yield pa.array([match_text(value.as_py()) for value in batch], result_type)

    return match_batches(text)


def _density_to_score(lexicon: Lexicon, density: Column) -> Column:
    return density / (density + lexicon.threshold)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each `doc_id` with a `score` from 0 to 1 and its matched `terms`. Null and empty texts score 0."""
    matched = select_texts(docs).select(
        "doc_id", _match_text_column(lexicon, col("text")).alias("matches")
    )
    return matched.select(
        "doc_id",
        _density_to_score(lexicon, col("matches.density")).alias("score"),
        "matches.terms",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows that score below 0.5, preserving all columns. Null and empty texts are kept."""
    matches_col = get_unused_column_name(docs, "matches")
    matched = docs.withColumn(matches_col, _match_text_column(lexicon, text_or_empty()))
    return matched.filter(
        _density_to_score(lexicon, col(matches_col)["density"]) < 0.5
    ).drop(matches_col)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents per label and deduplicate them by normalized text.

    A text is toxic if any of its sampled duplicates is labelled toxic.
    """

    @arrow_udf("string")
    def normalize(text: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(normalize_and_tokenize(value.as_py())) for value in text],
            pa.string(),
        )

    binary_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .distinct()
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    toxic, clean = (
        binary_labels.filter(cond).orderBy(sort_keys).limit(max_examples)
        for cond in ("toxic", "NOT toxic")
    )
    labelled = (
        select_texts(docs)
        .join(broadcast(toxic.union(clean)), "doc_id")
        .select(normalize("text").alias("text"), "toxic")
    )
    return materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))


def _fit_term_weights(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> dict[str, float]:
    """Weight each discriminative term by the log ratio of its rates in toxic and clean texts.

    Many terms are frequent in toxic texts only because they co-occur with abuse, such as the words of a widely
    copied text. To filter them out, each toxic text votes for the best term of each of its highest-weighted words.
    A term is kept only if its votes exceed the number of clean texts that contain it by at least one.
    """
    prior = n_toxic / (n_toxic + n_clean)
    terms_sql = (
        f"array_distinct(flatten(transform({_WORDS_SQL}, word -> {_WORD_TERMS_SQL})))"
    )
    terms = examples.selectExpr("toxic", f"explode({terms_sql}) AS term")
    counts = terms.groupBy("term").agg(
        expr("count_if(toxic) AS in_toxic"), expr("count_if(NOT toxic) AS in_clean")
    )
    weight = log((col("in_toxic") + prior) / n_toxic) - log(
        (col("in_clean") + 1 - prior) / n_clean
    )
    # Scale the cutoff with sample size: in larger samples, more rare words occur only in toxic texts by chance.
    min_doc_freq = max(2, round(math.log(n_toxic)) - 2)
    is_discriminative = f"in_toxic >= {min_doc_freq} AND in_toxic > in_clean AND weight >= ln({_MIN_RATE_RATIO})"
    candidates = counts.withColumn("weight", weight).filter(is_discriminative)
    candidates = materialize(
        candidates.orderBy(desc("weight"), "term").limit(max_terms)
    )

    rank_key = struct("weight", (-length("term")).alias("brevity"), "term", "in_clean")
    words = examples.filter("toxic").selectExpr(
        "xxhash64(text) AS example", f"explode({_WORDS_SQL}) AS word"
    )
    word_terms = words.withColumn("term", explode(expr(_WORD_TERMS_SQL))).join(
        broadcast(candidates), "term"
    )
    best_terms = word_terms.groupBy("example", "word").agg(
        F.max(rank_key).alias("best")
    )
    ranked_terms = best_terms.groupBy("example").agg(
        sort_array(collect_set("best"), asc=False).alias("ranked")
    )
    top_terms = ranked_terms.select(posexplode(F.slice("ranked", 1, len(_VOTES))))
    votes = top_terms.selectExpr("col.*", f"array{_VOTES}[pos] AS votes").groupBy(
        "term", "weight", "in_clean"
    )
    selected_terms = votes.agg(F.sum("votes").alias("votes")).filter(
        "votes >= in_clean + 1"
    )
    return dict(sorted(selected_terms.select("term", "weight").collect()))


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Find the threshold that minimizes misclassified examples, midway between the density bands on either side."""
    density = _match_text_column(lexicon, col("text"))["density"]
    band = floor(_BANDS_PER_DOUBLING * log2(density)).alias("band")
    band_gains = (
        examples.select(band, "toxic")
        .groupBy("band")
        .agg(F.sum(expr("if(toxic, 1, -1)")))
    )
    rows = sorted(row for row in band_gains.collect() if row.band is not None)
    if not rows:
        return lexicon.threshold
    bands, gains = np.array(rows).T
    split_index = np.cumsum(gains[::-1])[::-1].argmax()
    lower_bound = (
        2 ** ((bands[split_index - 1] + 1) / _BANDS_PER_DOUBLING) if split_index else 0
    )
    return float(lower_bound + 2 ** (bands[split_index] / _BANDS_PER_DOUBLING)) / 2


@discarding_intermediates()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn words, stems, weights and the threshold from documents and their labels (`doc_id`, `toxic`).

    Training uses at most `max_examples` documents per label, sampled by hash, and keeps at most `max_terms`
    entries. Null labels and ids are ignored, and texts are deduplicated. Unless both labels occur, the lexicon is
    empty and flags nothing as toxic.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    counts = dict(examples.groupBy("toxic").count().collect())
    weights = (
        _fit_term_weights(examples, counts[True], counts[False], max_terms)
        if len(counts) == 2
        else {}
    )
    lexicon = Lexicon(weights, 1.0, tuple(exceptions))
    return lexicon._replace(threshold=_fit_threshold(examples, lexicon))
