"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced, with one bit per
language in every cell, so ANDing an n-gram's probed cells gives a bitmask of all languages that contain it.
Hits are counted per text and language. Filters with a higher fill ratio return more false positives, so each
count is corrected for its filter's false-positive rate before the highest-scoring language is selected.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, desc, expr, lit

from tallyline.llm.batches import rebatch_by_bytes
from tallyline.llm.corpus import select_texts
from tallyline.workspace import discarding_intermediates, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FILTER_BITS = 22
NUM_PROBES = 3
# The model uses one byte per cell for every eight languages, so this caps the broadcast size at 128 MiB.
MAX_LANGUAGES = 256
# Minimum frequency of an n-gram within a language. This limits each filter to one million n-grams.
MIN_RATE = 1e-6
# Minimum ratio to the n-gram's highest frequency in any language. This filters out quotations and mislabelled text.
MIN_RELATIVE_RATE = 0.25

_SLICE_BYTES = 1 << 17
_MAX_BUFFERED_COUNTS = 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 0x20


class LanguageFilters(NamedTuple):
    """Languages (most frequent first), their bit-sliced filters (eight per row) and their false-positive rates."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their source row indices for each length from 2 to `MAX_NGRAM_LENGTH`.

    Texts are lowercased and padded with a space at each end, and each run of non-letters collapses to one space.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
    letter_lookup = np.bincount(code_points) > 0
    letter_lookup[letter_lookup] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[code_points]
    keep_indices = np.flatnonzero(
        is_letter | np.append(True, is_letter[:-1] | (rows[1:] != rows[:-1]))
    )
    code_points = np.where(is_letter, code_points, _SPACE)[keep_indices].astype(
        np.uint64
    )
    rows = rows[keep_indices]
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 32 ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        in_same_text = rows[: len(hashes)] == rows[length - 1 :]
        yield hashes[in_same_text], rows[length - 1 :][in_same_text]


def _compute_bloom_probes(hashes: np.ndarray, filter_bits: int) -> Iterator[np.ndarray]:
    for _ in range(NUM_PROBES):
        hashes = hashes * _HASH_MULTIPLIER
        yield (hashes >> 64 - filter_bits).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(counts).group_by(
            ["language", "gram"], use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .to_batches()
        )

    buffer = []
    for batch in batches:
        for language in batch["language"].unique():
            for chunk in rebatch_by_bytes(
                [batch.filter(pc.equal(batch["language"], language))], 4 * _SLICE_BYTES
            ):
                for hashes, _ in _hash_ngrams(chunk["text"]):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    buffer.append(
                        pa.table(
                            {
                                "language": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "count": counts,
                            }
                        )
                    )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer)
                    buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_bloom_filter(filter_bits: int, ngrams: pa.Table) -> pa.Table:
    bitset = np.zeros(1 << filter_bits, bool)
    for cell_indices in _compute_bloom_probes(
        ngrams["gram"].to_numpy().view(np.uint64), filter_bits
    ):
        bitset[cell_indices] = True
    return pa.table(
        {"language": ngrams["language"][:1], "filled": [np.packbits(bitset).tobytes()]}
    )


@discarding_intermediates()
def learn_languages(docs: DataFrame, filter_bits: int = FILTER_BITS) -> LanguageFilters:
    """Build a Bloom filter of 2 ** `filter_bits` cells per language from documents with non-null `text` and `lang`."""
    examples = docs.select("lang", "text").dropna()
    language_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    languages = [row.lang for row in language_counts]

    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    indexed_examples = examples.select(language_index.alias("language"), "text")
    partial_counts = indexed_examples.mapInArrow(
        _count_ngrams, "language long, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    rates = counts.join(broadcast(totals), "language").withColumn(
        "rate", expr("count / total")
    )
    rates = rates.filter(col("rate") >= MIN_RATE).withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    selected_ngrams = rates.filter(
        col("rate") >= MIN_RELATIVE_RATE * col("highest")
    ).select("language", "gram")
    filters = selected_ngrams.groupBy("language").applyInArrow(
        lambda ngrams: _build_bloom_filter(filter_bits, ngrams),
        "language long, filled binary",
    )

    cells = np.zeros((-(-len(languages) // 8), 1 << filter_bits), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for language, packed in filters.collect():
        bitset = np.unpackbits(np.frombuffer(packed, np.uint8))
        cells[language // 8] |= bitset << language % 8
        false_positive_rates[language] = bitset.mean() ** NUM_PROBES
    return LanguageFilters(languages, cells, false_positive_rates)


def _compute_hit_rates(
    model: LanguageFilters, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit rate per language, corrected for false positives, and whether the text has any n-grams."""
    mask_counts = np.zeros((len(model.cells), len(texts) << 8))
    n_grams = np.zeros(len(texts))
    for hashes, rows in _hash_ngrams(texts):
        n_grams += np.bincount(rows, minlength=len(texts))
        probes = list(
            _compute_bloom_probes(hashes, model.cells.shape[1].bit_length() - 1)
        )
        for counts, cells in zip(mask_counts, model.cells):
            masks = np.bitwise_and.reduce([cells[probe] for probe in probes])
            counts += np.bincount(rows << 8 | masks, minlength=len(counts))
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    hits = np.hstack([counts.reshape(-1, 256) @ bits for counts in mask_counts])[
        :, : len(model.languages)
    ]
    excess_rates = hits / np.maximum(n_grams, 1)[:, None] - model.false_positive_rates
    return (
        np.maximum(excess_rates, 0) / np.maximum(1 - model.false_positive_rates, 1e-9),
        n_grams > 0,
    )


def _identify_batch_languages(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = LanguageFilters(*model.value)
    labels = pa.array([*filters.languages, UNDETERMINED])
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        rates, has_letters = _compute_hit_rates(filters, batch["text"])
        language = labels.take(
            np.where(has_letters, rates.argmax(axis=1), len(filters.languages))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "language": language,
                "score": rates.max(axis=1),
            }
        )


def identify_languages(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Return `doc_id`, the predicted `language` and its `score` (the n-gram hit rate corrected for false positives).

    Null texts and texts without letters are `UNDETERMINED` with a score of 0, as are all texts if the model has
    no languages. Ties, such as for an unknown script, resolve to the language with the most training documents.
    """
    if not model.languages:
        return select_texts(docs).select(
            "doc_id", lit(UNDETERMINED).alias("language"), lit(0.0).alias("score")
        )
    identify = partial(
        _identify_batch_languages,
        docs.sparkSession.sparkContext.broadcast(tuple(model)),
    )
    return select_texts(docs).mapInArrow(
        identify, "doc_id bigint, language string, score double"
    )
