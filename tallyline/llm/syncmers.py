"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), in built-in functions only.

A text is read as a string of symbols: its words in lower case, and single characters in scripts written
without spaces. A k-mer of symbols is a closed syncmer if the smallest of its s-mers, by hash, is its first or
its last. That depends on the k-mer alone, so an edit never moves an anchor outside itself. Any k - s
consecutive k-mers hold an anchor, so texts that share 2k - s - 1 symbols in a row share one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    sort_array,
    try_divide,
)

from tallyline.llm.arrays import let, quoted
from tallyline.llm.corpus import select_texts

KMER_LENGTH = 5
SMER_LENGTH = 2

# Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
)
_SYMBOL_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]++|\S"


def _hashes(size: int, at: str) -> str:
    return f"xxhash64({', '.join(f'symbols[{at} + {step}]' for step in range(size))})"


def extract_anchors(text: str, k: int = KMER_LENGTH, s: int = SMER_LENGTH) -> Column:
    """The closed syncmers of a SQL text expression: an array of `position`, in symbols from 0, and `hash`.

    An edge that ties with an inner s-mer counts as smallest. A text too short to hold a syncmer has one anchor,
    the hash of all its symbols. A null or blank text has none.
    """
    if not 0 < s < k - 1:
        raise ValueError("An s-mer must be at least two symbols shorter than a k-mer")
    inner = [f"smers[at + {step}]" for step in range(1, k - s)]
    smallest_inner = f"least({', '.join(inner)})" if len(inner) > 1 else inner[0]
    is_closed = f"least(smers[at], smers[at + {k - s}]) <= {smallest_inner}"
    closed = let(
        f"filter(sequence(0, size(symbols) - {k}), at -> {is_closed})",
        smers=f"transform(sequence(0, size(symbols) - {s}), at -> {_hashes(s, 'at')})",
    )
    chosen = f"""if(size(starts) = 0 AND size(symbols) > 0,
        array(struct(0 AS position, xxhash64(symbols) AS hash)),
        transform(starts, at -> struct(at AS position, {_hashes(k, "at")} AS hash)))"""
    words = (
        f"regexp_extract_all(lower(coalesce({text}, '')), {quoted(_SYMBOL_PATTERN)}, 0)"
    )
    symbols = f"transform({words}, word -> xxhash64(word))"
    return expr(
        let(
            chosen,
            symbols=symbols,
            starts=f"if(size(symbols) < {k}, array(), {closed})",
        )
    )


def compute_fingerprint(anchored: Column) -> Column:
    """The sorted distinct hashes of an array of anchors."""
    return sort_array(array_distinct(anchored["hash"]))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints. Two empty ones are alike."""
    either = F.size(array_union(one, other))
    return coalesce(try_divide(F.size(one) + F.size(other), either) - 1, lit(1.0))


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> DataFrame:
    """`doc_id`, `anchors` and `fingerprint` of each row. Equal texts get equal ones; null texts empty ones."""
    anchored = select_texts(docs).select(
        "doc_id", extract_anchors("text", k, s).alias("anchors")
    )
    return anchored.withColumn("fingerprint", compute_fingerprint(col("anchors")))


def align(
    pairs: DataFrame, fingerprinted: DataFrame, k: int = KMER_LENGTH
) -> DataFrame:
    """Where the documents of each pair (`doc_id`, `other_id`) agree, given their `fingerprint_documents`.

    Each row is a diagonal: `n_anchors` anchors between the symbols `start` and `end` (exclusive) of the document
    recur `shift` symbols later in the other. An anchor that the other repeats is matched with its first place
    there. Repeated pairs count once, and pairs with a null or unknown id give no rows.
    """
    placed = fingerprinted.select("doc_id", inline("anchors"))
    theirs = placed.groupBy(col("doc_id").alias("other_id"), "hash").agg(
        F.min("position").alias("other")
    )
    ours = (
        pairs.select("doc_id", "other_id").distinct().join(placed.distinct(), "doc_id")
    )
    return (
        ours.join(theirs, ["other_id", "hash"])
        .groupBy("doc_id", "other_id", expr("other - position AS shift"))
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + k).alias("end"),
            count("*").alias("n_anchors"),
        )
    )
