"""Sentence-based license detection (German, Manabe and Inoue, ASE 2010) using Spark built-in functions.

Each text is split into sentences, and those containing a legal keyword are normalized and mapped to the IDs of
known license sentences. Ordered rules then map ID sequences to licenses. This detects notices regardless of line
wrapping or comment syntax, and distinguishes licenses that differ by a single clause.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyline.llm.arrays import let, quoted
from tallyline.llm.corpus import select_texts
from tallyline.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN = "unknown"
# Prefilter: every known sentence contains one of these keywords, so most texts and sentences can be skipped.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|permission|redistribution|software|altered|reserv|vorbehalten|réservés|domain|commons|"
    r"\b(?:cc[^a-z]|[al]?gpl|gfdl|[em]pl\b|bs[dl]\b|apache)"
)

_SENTENCE_END = r"(?i)\.(?<!\bv\.|\bver\.)\s+(?!\d+\.\d)|\n[ \t\r]*\n"
_NORMALISATIONS = [
    ("licence", "license"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\bversion|\bver|\bv|(?<=gpl)v?)[\s.]*(?=\d)", " "),
    (r"(?<=\d)\.0(?!\.?\d)", ""),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
]


def _normalise_sentence(sentence: str) -> str:
    sentence = f"lower({sentence})"
    for pattern, replacement in _NORMALISATIONS:
        sentence = (
            f"regexp_replace({sentence}, {quoted(pattern)}, {quoted(replacement)})"
        )
    return f"trim({sentence})"


def _match_sentence_ids(sentence: str, sentence_patterns: Mapping[str, str]) -> str:
    """Build SQL for the IDs of the patterns found in a sentence, by position. A list of clauses may match several."""
    match_positions = ", ".join(
        f"struct(regexp_instr(plain, {quoted(pattern)}) AS at, {quoted(name)} AS name)"
        for name, pattern in sentence_patterns.items()
    )
    return let(
        f"""CASE WHEN plain RLIKE {quoted(NEGATION_PATTERN)} THEN array('denial')
                 WHEN size(names) = 0 AND contains(plain, 'license') THEN array('{UNKNOWN}')
                 ELSE names END""",
        plain=_normalise_sentence(sentence),
        names=f"sort_array(filter(array({match_positions}), place -> place.at > 0)).name",
    )


def _apply_license_rules(sentence_ids: str, rules: Sequence[Rule]) -> str:
    """Build SQL that extracts licenses by rewriting `<id>` sequences to `[license]` in rule order, ignoring unknown IDs."""
    replacements = [
        ("<" + "><".join(rule.sentences) + ">", f"[{rule.license}]") for rule in rules
    ]
    replacements_sql = ", ".join(
        f"array({quoted(old)}, {quoted(new)})" for old, new in replacements
    )
    sequence = (
        f"concat('<', array_join(array_remove({sentence_ids}, '{UNKNOWN}'), '><'), '>')"
    )
    reduced = f"aggregate(array({replacements_sql}), {sequence}, (rest, rule) -> replace(rest, rule[0], rule[1]))"
    return rf"sort_array(array_distinct(regexp_extract_all({reduced}, r'\[([^\]]+)]')))"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect licenses and return `doc_id`, `sentences` (legal sentence IDs in order), sorted `licenses` and `category`.

    The category is the most restrictive match in `CATEGORIES`. If no license is detected, it is `unknown` when
    there are license sentences that match no rule, and `none` otherwise, including for null and empty texts.
    Licenses from repeated notices are deduplicated.
    """
    has_keyword = f"RLIKE {quoted(LEGAL_KEYWORD_PATTERN)}"
    legal_sentences = f"filter(split(text, {quoted(_SENTENCE_END)}), sentence -> sentence {has_keyword})"
    sentence_ids = f"flatten(transform({legal_sentences}, sentence -> {_match_sentence_ids('sentence', sentence_patterns)}))"
    category_cases = " ".join(
        f"WHEN arrays_overlap(licenses, array({license_ids})) THEN '{category}'"
        for category in CATEGORIES
        if (
            license_ids := ", ".join(
                quoted(rule.license) for rule in rules if rule.category == category
            )
        )
    )
    return (
        select_texts(docs)
        .selectExpr(
            "doc_id", f"if(text {has_keyword}, {sentence_ids}, array()) AS sentences"
        )
        .selectExpr(
            "*",
            f"if(size(sentences) > 0, {_apply_license_rules('sentences', rules)}, array()) AS licenses",
        )
        .selectExpr(
            "*",
            f"CASE {category_cases} WHEN size(sentences) > 0 THEN '{UNKNOWN}' ELSE 'none' END AS category",
        )
    )
