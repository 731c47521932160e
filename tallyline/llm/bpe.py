"""BPE encoding via a lookup table of distinct words, and decoding via a lookup table of subword pieces.

Spark splits the texts on whitespace and counts the words, and the tokenizer encodes each distinct word
once. Two joins map the token ids back to their positions. The most frequent words, which include all hot keys,
are broadcast. The rest are shuffled and aggregated into one short list per document. For the join with that
list, each document is shuffled as the packed indices of its frequent words, which are smaller than its text.

The broadcast joins (words to ids, ids to pieces) run on Arrow lists inside the tasks. Spark joins would
explode every document into one row per token, and regrouping those rows costs several times as much.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
)
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from tallyline.llm import vocabulary
from tallyline.llm.batches import (
    build_list_array,
    concat_lists,
    lengths_to_offsets,
    slice_by_budget,
    rebatch_by_bytes,
)
from tallyline.llm.corpus import row_key, select_texts
from tallyline.workspace import (
    discarding_intermediates,
    materialize,
    new_folder_path,
    session_settings,
    write_table,
)

# These limits bound the broadcast size: the maximum number of words and the maximum bytes per word.
BROADCAST_WORDS = 1 << 19
BROADCAST_WORD_BYTES = 32

_END_OF_WORD = -1
_SLICE_BYTES = 6 << 20
_ENTRIES_PER_BATCH = 1 << 17
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _encode_words(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "ids", vocabulary.encode_each(tokenizer.value, batch["word"])
        )


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Split on ASCII whitespace and return each distinct `word` with its `count` and token `ids`."""
    words = split(regexp_replace("text", r"[\t-\r]", " "), " ")
    counts = (
        select_texts(docs)
        .select(explode(words).alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .count()
    )
    encode_words = partial(
        _encode_words, vocabulary.broadcast_tokenizer(docs.sparkSession, tokenizer)
    )
    return counts.mapInArrow(encode_words, "word string, count bigint, ids array<int>")


def _is_frequent(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate for up to `max_words` of the most frequent short words, taking whole frequency buckets."""
    is_short = octet_length("word") <= BROADCAST_WORD_BYTES
    bucket = floor(8 * log2("count"))
    for bucket_id, word_count in sorted(
        word_table.filter(is_short).groupBy(bucket).agg(count("*")).collect(),
        reverse=True,
    ):
        max_words -= word_count
        if max_words < 0:
            return is_short & (bucket > bucket_id)
    return is_short


def _pack_byte_planes(numbers: np.ndarray) -> bytes:
    """Pack int32 values by byte plane, least significant first, so runs of zeros compress well in a shuffle."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.ravel().view("<i4")


def _look_up_words(
    frequent: Broadcast, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up words in `frequent`. Yield either `numbers` (1-based indices, 0 if rare) or the rare `words`."""
    for docs in rebatch_by_bytes(batches, _SLICE_BYTES):
        words = pc.ascii_split_whitespace(docs["text"])
        word_indices = (
            pc.index_in(words.flatten(), frequent.value["word"])
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        offsets = words.offsets.to_numpy()
        rare_positions = np.flatnonzero(word_indices == 0)
        if column == "numbers":
            values = pa.array(
                map(_pack_byte_planes, np.split(word_indices, offsets[1:-1]))
            )
        else:
            values = build_list_array(
                np.searchsorted(rare_positions, offsets),
                words.flatten().take(rare_positions),
            )
        yield pa.record_batch({"key": docs["key"], column: values})


def _run_word_lookup(
    docs: DataFrame, frequent: Broadcast, column: str, data_type: str
) -> DataFrame:
    keyed = docs.select(row_key().alias("key"), "text")
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, {column} {data_type}"
    return keyed.mapInArrow(partial(_look_up_words, frequent, column), schema)


def _get_rare_token_ids(
    docs: DataFrame, frequent: Broadcast, rare_word_table: DataFrame
) -> DataFrame:
    """Return the token ids of each document's rare words in order, terminating each word with `_END_OF_WORD`."""
    rare_words = _run_word_lookup(docs, frequent, "words", "array<string>")
    exploded = rare_words.select("key", posexplode("words").alias("position", "word"))
    encoded = materialize(exploded.join(rare_word_table, "word").drop("word"))
    entries = collect_set(
        struct("position", array_append("ids", _END_OF_WORD).alias("ids"))
    )
    return (
        encoded.repartition("key")
        .groupBy("key")
        .agg(flatten(sort_array(entries)["ids"]).alias("rare_ids"))
    )


def _assemble_token_ids(
    frequent: Broadcast, pieces: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token ids, looking up frequent words by index and filling in rare words in order."""
    for docs in rebatch_by_bytes(batches, _SLICE_BYTES, "numbers"):
        delimited_ids = docs["rare_ids"].flatten().to_numpy()
        word_ends = np.flatnonzero(delimited_ids == _END_OF_WORD)
        rare_ids = build_list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(delimited_ids, word_ends),
        )
        word_indices = [
            _unpack_byte_planes(packed) for packed in docs["numbers"].to_pylist()
        ]
        row_indices = np.concatenate(word_indices) - 1
        offsets = lengths_to_offsets([len(indices) for indices in word_indices])
        row_indices[row_indices < 0] = len(frequent.value) + np.arange(len(rare_ids))
        id_lookup = pa.concat_arrays([frequent.value["ids"], rare_ids])
        for chunk in slice_by_budget(np.diff(offsets), _ENTRIES_PER_BATCH):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            ids = concat_lists(
                id_lookup.take(row_indices[chunk_offsets[0] : chunk_offsets[-1]]),
                chunk_offsets - chunk_offsets[0],
            )
            encoded = pa.record_batch({"doc_id": docs["doc_id"][chunk], "ids": ids})
            yield (
                encoded.append_column("text", _decode_token_ids(*pieces.value, ids))
                if pieces
                else encoded
            )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    broadcast_words: int = BROADCAST_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text and return `doc_id` and token `ids`, without adding special tokens.

    The tokenizer must discard whitespace. Null, empty or blank text produces no ids. Duplicate rows and ids are
    encoded independently. `broadcast_words` affects only performance, never the result.
    With `round_trip`, the same pass adds the `text` that `decode` would return, showing what tokenization loses.
    """
    spark = docs.sparkSession
    tokenizer = vocabulary.read_tokenizer(tokenizer_file)
    docs = select_texts(docs)
    sample_words = ["It's", "1999,", "naïve", "words"]
    vocabulary.require_separable(tokenizer, " \n".join(sample_words), sample_words)
    with session_settings(spark, _LOW_DISK_USAGE_CONF), discarding_intermediates():
        word_table = materialize(build_word_table(docs, tokenizer))
        is_frequent = _is_frequent(word_table, broadcast_words)
        # Splitting text with leading or trailing whitespace produces an empty word.
        empty_word = pa.table(
            {"word": [""], "ids": pa.array([[]], vocabulary.TOKEN_IDS_TYPE)}
        )
        ranked = (
            word_table.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending")])
            .drop_columns("count")
        )
        entries = pa.concat_tables([empty_word, ranked.cast(empty_word.schema)])
        frequent = spark.sparkContext.broadcast(
            entries.combine_chunks().to_batches()[0]
        )
        rare_ids = _get_rare_token_ids(
            docs, frequent, word_table.filter(~is_frequent).drop("count")
        )
        rare_ids = write_table(rare_ids, new_folder_path(spark, "rare-ids"))

    assemble = partial(
        _assemble_token_ids,
        frequent,
        _broadcast_piece_table(docs, tokenizer) if round_trip else None,
    )
    schema = "doc_id bigint, ids array<int>" + (", text string" if round_trip else "")
    indexed_docs = _run_word_lookup(docs, frequent, "numbers", "binary").join(
        rare_ids, "key", "left"
    )
    return indexed_docs.selectExpr(
        "key.id AS doc_id", "numbers", "rare_ids"
    ).mapInArrow(assemble, schema)


def _broadcast_piece_table(docs: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the vocabulary as a table of `id` and `piece`, along with the tokenizer's decoder."""
    vocab = tokenizer.get_vocab()
    piece_table = pa.record_batch(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )
    return docs.sparkSession.sparkContext.broadcast((piece_table, tokenizer.decoder))


def _decode_token_ids(
    piece_table: pa.RecordBatch, decoder: Decoder | None, ids: pa.ListArray
) -> pa.Array:
    """Decode each list of token ids by looking up its pieces and concatenating them in order, skipping unknown ids."""
    row_indices = pc.index_in(ids.flatten(), piece_table["id"])
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    unknown_before = np.searchsorted(
        pc.indices_nonzero(row_indices.is_null()).to_numpy(), offsets
    )
    pieces = build_list_array(
        offsets - unknown_before, piece_table["piece"].take(row_indices.drop_null())
    )
    return (
        pa.array(map(decoder.decode, pieces.to_pylist()))
        if decoder
        else pc.binary_join(pieces, " ")
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, including special tokens.

    Other columns are preserved, but an existing `text` is overwritten. A null or empty list decodes to an empty
    string, and null or out-of-vocabulary ids are skipped.
    """
    pieces = _broadcast_piece_table(encoded, vocabulary.read_tokenizer(tokenizer_file))

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = slice_by_budget(ids.value_lengths().to_numpy(), _ENTRIES_PER_BATCH)
        return pa.concat_arrays(
            [_decode_token_ids(*pieces.value, ids[chunk]) for chunk in chunks]
        )

    return encoded.withColumn(
        "text", decode_ids(coalesce("ids", array()).cast("array<int>"))
    ).drop("ids")
