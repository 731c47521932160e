"""Finding passages of a benchmark in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of the k-grams inside every window of words, the one with the smallest hash is a fingerprint. The choice depends
on the window alone, so a window that a document shares with an item gives both the same fingerprint. Equal
fingerprints are joined, and each hit is extended over the words on both sides. Extension compares the words
themselves, so the result is exact. An item shorter than a window is one k-gram, which is sought everywhere.

A Bloom filter of the items' fingerprints, of fixed size, keeps nearly all others out of the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    inline,
    least,
    lit,
    reverse,
    sort_array,
    split,
    struct,
    zip_with,
)

from tallyline.llm.batches import build_list_array, rebatch_by_bytes, get_utf8_buffers
from tallyline.llm.corpus import row_key, get_unused_column_name, text_or_empty
from tallyline.operators.skew import join_skewed
from tallyline.workspace import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 6
BLOOM_FILTER_BLOCKS = 1 << 21

_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINTS_TYPE = "array<struct<hash: bigint, gram: int, position: int, before: string, onward: string>>"
# Digits, letters and all that is not ASCII stay, in lower case. Any other byte becomes a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 32


class _TokenizedBatch:
    """The words of a batch of texts, numbered through."""

    def __init__(self, text: pa.Array):
        data, text_offsets = get_utf8_buffers(text)
        self._bytes = (
            np.insert(data, text_offsets, 0x20)
            .tobytes()
            .translate(_BYTE_NORMALIZATION_TABLE)
            + b" " * 8
        )
        in_word = np.frombuffer(self._bytes, np.uint8) != 0x20
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.text_of = np.repeat(np.arange(len(text)), np.diff(self.offsets))

        # A word's hash covers its length and its first and last eight bytes. Collisions only add candidates.
        lengths = self._ends - self._starts
        octets = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head, tail = (
            octets[at] << unused_bits
            for at in (self._starts, np.maximum(self._starts, self._ends - 8))
        )
        self._hashes = _mix_hashes(_mix_hashes(head + lengths.astype(np.uint64)) + tail)

    def winnow(self, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words and hashes of the k-grams that are smallest in some window of one text."""
        n_grams = len(self._hashes) - gram + 1
        n_windows = len(self._hashes) - window + 1
        if n_windows <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = self._hashes[:n_grams]
        for step in range(1, gram):
            hashes = hashes * _HASH_MULTIPLIER + self._hashes[step : step + n_grams]
        hashes = _mix_hashes(hashes)
        shifts = [slice(step, step + n_windows) for step in range(window - gram + 1)]
        smallest = np.minimum.reduce([hashes[shift] for shift in shifts])
        in_one_text = self.text_of[:n_windows] == self.text_of[window - 1 :]
        chosen = np.zeros(n_grams, bool)
        for shift in shifts:
            chosen[shift] |= in_one_text & (hashes[shift] == smallest)
        first_words = np.flatnonzero(chosen)
        return first_words, hashes[first_words]

    def passages(self, firsts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The text of each range of words."""
        stops = np.where(ends > firsts, self._ends[ends - 1], 0)
        spans = zip(self._starts[firsts].tolist(), stops.tolist())
        return pa.array(
            [b" ".join(self._bytes[start:stop].split()) for start, stop in spans],
            pa.string(),
        )


def _compute_bloom_probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the Bloom filter for each hash, and the three bits that it sets there."""
    one = np.uint64(1)
    return hashes % BLOOM_FILTER_BLOCKS, one << (hashes >> 32 & 63) | one << (
        hashes >> 38 & 63
    ) | one << (hashes >> 44 & 63)


def _build_fingerprint_lists(
    words: _TokenizedBatch, found: list[tuple[np.ndarray, np.ndarray, int, int]]
) -> pa.ListArray:
    """For each text its fingerprints, with the words that a window around each can reach."""
    columns = zip(*(np.broadcast_arrays(*entry) for entry in found))
    at, hashes, gram, window = (np.concatenate(column) for column in columns)
    text = words.text_of[at]
    first = words.offsets[text]
    end = words.offsets[text + 1]
    entries = pa.record_batch(
        {
            "hash": hashes.view(np.int64),
            "gram": gram.astype(np.int32),
            "position": (at - first).astype(np.int32),
            "before": words.passages(np.maximum(first, at + gram - window), at),
            "onward": words.passages(at, np.minimum(end, at + window)),
        }
    )
    order = np.argsort(at, kind="stable")
    return build_list_array(
        np.searchsorted(at[order], words.offsets), entries.to_struct_array().take(order)
    )


def _winnow_items(
    gram: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        words = _TokenizedBatch(batch["text"])
        found = [(*words.winnow(gram, window), gram, window)]
        lengths = np.diff(words.offsets)
        for length in np.unique(lengths[(lengths > 0) & (lengths < window)]).tolist():
            at, hashes = words.winnow(length, length)
            is_whole = lengths[words.text_of[at]] == length
            found.append((at[is_whole], hashes[is_whole], length, length))
        fingerprints = _build_fingerprint_lists(words, found)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "n_words": lengths,
                "fingerprints": fingerprints,
            }
        )


def _winnow_documents(
    shapes: list[tuple[int, int]], bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        words, found = _TokenizedBatch(batch["text"]), []
        for gram, window in shapes:
            at, hashes = words.winnow(gram, window)
            cells, bits = _compute_bloom_probes(hashes)
            may_hit = bloom.value[cells] & bits == bits
            found.append((at[may_hit], hashes[may_hit], gram, window))
        fingerprints = _build_fingerprint_lists(words, found)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": np.diff(words.offsets),
                "fingerprints": fingerprints,
            }
        )


def _build_bloom_filter(fingerprints: DataFrame) -> Broadcast:
    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = _compute_bloom_probes(
                batch["hash"].to_numpy().view(np.uint64)
            )
            yield pa.record_batch(
                {"cell": cells.astype(np.int32), "bits": bits.view(np.int64)}
            )

    probed = fingerprints.select("hash").mapInArrow(probes, "cell int, bits bigint")
    filled = probed.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(BLOOM_FILTER_BLOCKS, np.int64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _common_prefix_length(ours: Column, theirs: Column) -> Column:
    """How many leading words two arrays share."""
    same = zip_with(ours, theirs, lambda a, b: a.eqNullSafe(b) & (a != ""))
    return array_position(array_append(same, False), False) - 1


def _find_shared_spans(winnowed: DataFrame, items: DataFrame) -> DataFrame:
    """Extend each hit both ways, and keep those that cover a window: `key`, `item_id`, `start` and `end`."""
    theirs = items.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    hits = join_skewed(
        winnowed.select("key", inline("fingerprints")), theirs, ["hash", "gram"]
    )
    back = _common_prefix_length(
        *[reverse(split(side, " ")) for side in ("before", "item_before")]
    )
    ahead = _common_prefix_length(
        *[split(side, " ") for side in ("onward", "item_onward")]
    )
    spans = hits.withColumns(
        {"start": col("position") - back, "end": col("position") + ahead}
    )
    return spans.filter("end - start >= window").select(
        "key", "item_id", "start", "end"
    )


def _scan_for_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """The `key` and `n_words` of every document, and the spans that documents share with items."""
    gram = min(gram, window)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", text_or_empty()).mapInArrow(
        partial(_winnow_items, gram, window),
        f"item_id {id_type}, n_words bigint, fingerprints {_FINGERPRINTS_TYPE}",
    )
    items = items.select(
        "item_id", least("n_words", lit(window)).alias("window"), inline("fingerprints")
    )
    items = materialize(items.drop("position").distinct())
    shapes = sorted(
        {
            (gram, window),
            *map(tuple, items.select("gram", "window").distinct().collect()),
        }
    )

    keyed = docs.select(row_key().alias("key"), text_or_empty())
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, n_words bigint, fingerprints {_FINGERPRINTS_TYPE}"
    winnowed = materialize(
        keyed.mapInArrow(
            partial(_winnow_documents, shapes, _build_bloom_filter(items)), schema
        )
    )
    return winnowed.select("key", "n_words"), _find_shared_spans(winnowed, items)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """For each document, where it repeats a window of words from an item (`item_id`, `text`) of a benchmark.

    Returns `doc_id`, `n_words`, the `spans` of word positions (end exclusive; they may overlap), `n_hit`, the
    words in any span, and the sorted distinct `item_ids`. Words are runs of anything but ASCII punctuation,
    space and control characters, with A to Z in lower case. A null text has no words, an item without words
    matches nothing, and one with a null id hits words but is not listed. Any `gram_words` gives the same words
    and items.
    """
    lengths, spans = _scan_for_overlap(docs, benchmark, window_words, gram_words)
    found = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    covered = """aggregate(spans, struct(0L AS words, 0L AS reach), (so_far, span) -> struct(
        so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0) AS words,
        greatest(so_far.reach, span.end) AS reach)).words"""
    every = join_skewed(lengths, found, ["key"], "left")
    every = every.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    return every.selectExpr(
        "key.id AS doc_id", "n_words", "spans", f"{covered} AS n_hit", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """The rows, with all their columns, in which `find_contamination` hits no word. Null texts stay."""
    key = get_unused_column_name(docs, "key")
    _, spans = _scan_for_overlap(docs, benchmark, window_words, gram_words)
    # Written down, the keys have a known size, and the texts are shuffled only if they are too many to broadcast.
    hit = materialize(spans.select(col("key").alias(key)).distinct())
    return docs.withColumn(key, row_key()).join(hit, key, "left_anti").drop(key)
