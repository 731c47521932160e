"""Store token ids as Arrow IPC stream files of fixed-length sequences that can be memory-mapped for training.

Documents are concatenated in id order, each terminated by an EOS token (`end_id`), and split into sequences.
Each row of a file is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of booleans, false on the padding at the end of a file
    document_start  fixed-size list of booleans, true on the first token of each document
    doc_ids         list of the documents that start in the sequence

Each task writes one file for its range of document ids. The `manifest` Parquet table, written last, lists the files.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyline.llm import vocabulary
from tallyline.llm.batches import (
    build_list_array,
    concat_lists,
    lengths_to_offsets,
    strings_from_buffers,
    rebatch_by_bytes,
    get_utf8_buffers,
)
from tallyline.llm.corpus import select_texts
from tallyline.operators.skew import SplitWindow, running_sum
from tallyline.sources.files import Folder, publishing, resolve_task_filesystem
from tallyline.tasks import iter_rows, repartition_files
from tallyline.workspace import materialize, write_table

SEQUENCE_LENGTH = 2_048
SEQUENCES_PER_BATCH = 256
MANIFEST_SCHEMA = "file_name string, n_documents bigint, n_sequences bigint, n_tokens bigint, size_bytes bigint"

_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_RUN = 32
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class _Layout(NamedTuple):
    length: int
    end_id: int
    id_type: type

    @property
    def schema(self) -> pa.Schema:
        ids_type, mask_type = (
            pa.list_(value_type, self.length)
            for value_type in (pa.from_numpy_dtype(self.id_type), pa.bool_())
        )
        return pa.schema(
            {
                "input_ids": ids_type,
                "attention_mask": mask_type,
                "document_start": mask_type,
                "doc_ids": pa.list_(pa.int64()),
            }
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and each text's offset into them.

    Splits occur before a space or newline not preceded by whitespace, and before punctuation that follows an ASCII
    letter or digit. A byte-level tokenizer never merges across these boundaries.
    """
    data, text_offsets = get_utf8_buffers(texts)
    may_be_whitespace = data <= 0x20
    # In UTF-8, all other whitespace has the lead byte C2, E1, E2 or E3.
    may_be_whitespace[1:] |= data[:-1] == 0xC2
    may_be_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & ~may_be_whitespace[
        :-1
    ]
    punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punctuation_offsets] = _IS_ALPHANUMERIC[data[punctuation_offsets - 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _encode_in_runs(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Return each word's token ids. Words the tokenizer would re-split are encoded in runs, which is twice as fast."""
    data, offsets = get_utf8_buffers(words)
    is_plain_word = pc.match_substring_regex(words, r"^[ \n]\pL+$").to_numpy(
        zero_copy_only=False
    )
    is_boundary = np.ones(len(offsets), bool)
    is_boundary[1:-1] = ~(is_plain_word[1:] & is_plain_word[:-1])
    is_boundary[::_WORDS_PER_RUN] = True
    ids = vocabulary.encode_each(
        tokenizer, strings_from_buffers(data, offsets[is_boundary])
    ).flatten()
    return build_list_array(
        np.searchsorted(
            lengths_to_offsets(token_byte_lengths[ids.to_numpy()]), offsets
        ),
        ids,
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the decoded byte length of each token id. Byte-level tokens have one character per byte."""
    lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _encode(tokenizer: Tokenizer, memo: dict, texts: pa.Array) -> pa.ListArray:
    """Return each text's token ids, tokenizing only the words missing from the size-bounded `memo` cache."""
    if not memo or sum(column.nbytes for column in memo.values()) > _MAX_CACHE_BYTES:
        memo.update(
            words=pa.array([], pa.large_string()),
            ids=pa.array([], vocabulary.TOKEN_IDS_TYPE),
        )
        memo["token_bytes"] = _get_token_byte_lengths(tokenizer)
    words, offsets = _pretokenize(texts)
    dict_encoded = words.dictionary_encode()
    dict_indices = pc.index_in(memo["words"], dict_encoded.dictionary)
    cache_indices = np.full(len(dict_encoded.dictionary), -1)
    cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        dict_indices.is_valid()
    ).to_numpy()
    cache_misses = np.flatnonzero(cache_indices < 0)
    cache_indices[cache_misses] = len(memo["words"]) + np.arange(len(cache_misses))
    new_words = dict_encoded.dictionary.take(cache_misses)
    memo.update(
        words=pa.concat_arrays([memo["words"], new_words]),
        ids=pa.concat_arrays(
            [memo["ids"], _encode_in_runs(tokenizer, memo["token_bytes"], new_words)]
        ),
    )
    return concat_lists(
        memo["ids"].take(cache_indices[dict_encoded.indices.to_numpy()]), offsets
    )


def _build_sequence_batch(
    layout: _Layout, ids: np.ndarray, start_mask: np.ndarray, doc_ids: pa.Array
) -> pa.RecordBatch:
    """Convert a slice of the token stream to a record batch, padded to a whole number of sequences."""
    padding = (0, -len(ids) % layout.length)
    start_mask = np.pad(start_mask, padding)
    flat_columns = [
        np.pad(ids, padding, constant_values=layout.end_id),
        np.pad(np.ones(len(ids), bool), padding),
        start_mask,
    ]
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(values), layout.length)
        for values in flat_columns
    ]
    sequence_doc_ids = build_list_array(
        lengths_to_offsets(start_mask.reshape(-1, layout.length).sum(axis=1)), doc_ids
    )
    return pa.record_batch([*columns, sequence_doc_ids], schema=layout.schema)


def _pack_sequences(
    layout: _Layout, encoded_docs: Iterator[tuple[pa.Array, pa.ListArray]]
) -> Iterator[pa.RecordBatch]:
    """Pack tokenized documents into batches of sequences. Only the last batch may be partial."""
    ids = np.empty(0, layout.id_type)
    start_mask = np.empty(0, bool)
    doc_ids = pa.array([], pa.int64())
    tokens_per_batch = SEQUENCES_PER_BATCH * layout.length
    for new_doc_ids, new_ids in encoded_docs:
        offsets = new_ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            new_ids.values.to_numpy().astype(layout.id_type), offsets[1:], layout.end_id
        )
        new_start_mask = np.zeros(len(ids_with_eos), bool)
        new_start_mask[offsets[:-1] + np.arange(len(new_ids))] = True
        ids = np.concatenate([ids, ids_with_eos])
        start_mask = np.concatenate([start_mask, new_start_mask])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= tokens_per_batch:
            num_docs = np.count_nonzero(start_mask[:tokens_per_batch])
            yield _build_sequence_batch(
                layout,
                ids[:tokens_per_batch],
                start_mask[:tokens_per_batch],
                doc_ids[:num_docs],
            )
            ids = ids[tokens_per_batch:]
            start_mask = start_mask[tokens_per_batch:]
            doc_ids = doc_ids[num_docs:]
    if len(ids):
        yield _build_sequence_batch(layout, ids, start_mask, doc_ids)


def _write_file(
    location: str,
    layout: _Layout,
    tokenizer: Broadcast,
    memo: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a token file and yield its manifest row. Task retries write identical bytes."""
    chunks = rebatch_by_bytes(batches, _SLICE_BYTES)
    packed_batches = _pack_sequences(
        layout,
        (
            (chunk["doc_id"], _encode(tokenizer.value, memo.value, chunk["text"]))
            for chunk in chunks
        ),
    )
    first_batch = next(packed_batches, None)
    if first_batch is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.arrows"
    manifest_row = {
        "file_name": file_name,
        "n_documents": 0,
        "n_sequences": 0,
        "n_tokens": 0,
    }
    filesystem, folder = resolve_task_filesystem(location)
    filesystem.create_dir(folder)
    with publishing(filesystem, folder, file_name) as sink:
        with pa.ipc.new_stream(sink, layout.schema) as writer:
            for batch in chain([first_batch], packed_batches):
                writer.write_batch(batch)
                manifest_row["n_documents"] += len(batch["doc_ids"].values)
                manifest_row["n_sequences"] += len(batch)
                manifest_row["n_tokens"] += batch["attention_mask"].values.true_count
        manifest_row["size_bytes"] = sink.tell()
    yield pa.RecordBatch.from_pylist([manifest_row])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode documents with a byte-level tokenizer, write them to a new folder and return the manifest.

    The manifest has the `MANIFEST_SCHEMA` columns plus `start`, the total token count of all preceding files.
    A null or empty text encodes to just `end_id`, and a long text spans as many sequences as needed.
    Rows are ordered by id (nulls first), then text hash. Empty input produces no token files.
    """
    spark = docs.sparkSession
    tokenizer = vocabulary.read_tokenizer(tokenizer_file)
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError(
            "Token files need a byte-level tokenizer that leaves the text as it is"
        )
    special_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_text = f"It's  1,999.\n\n naïve e.g. www.site.com?! ...\n{special_tokens} end"
    vocabulary.require_separable(
        tokenizer, probe_text, _pretokenize(pa.array([probe_text]))[0].to_pylist()
    )
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(target.location)
    id_type = (
        np.uint16
        if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        else np.uint32
    )

    # Each Python worker keeps its own copy of a broadcast variable, so this cache persists across tasks.
    memo = spark.sparkContext.broadcast({})
    layout = _Layout(sequence_length, end_id, id_type)
    write_partition = partial(
        _write_file,
        target.location,
        layout,
        vocabulary.broadcast_tokenizer(spark, tokenizer),
        memo,
    )
    sort_keys = ["doc_id", xxhash64("text")]
    files = materialize(
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    running_totals = SplitWindow([], ["file_name"], files).apply(
        files, start=running_sum("n_tokens")
    )
    return write_table(
        running_totals.withColumn("start", expr("start - n_tokens")),
        f"{folder}/manifest",
    )


def _unpack_documents(
    sequences: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield a file's document ids and token ids, buffering each batch's last document until the next one starts."""
    pending_doc_id = pa.array([], pa.int64())
    pending_ids = [np.empty(0, np.int32)]
    for batch in sequences:
        num_tokens = batch["attention_mask"].values.true_count
        ids = batch["input_ids"].values.to_numpy()[:num_tokens].astype(np.int32)
        starts = (
            pc.indices_nonzero(batch["document_start"].values)
            .to_numpy()
            .astype(np.int64)
        )
        if len(starts):
            doc_ids = pa.concat_arrays([pending_doc_id, batch["doc_ids"].flatten()])
            offsets = np.concatenate(
                [
                    np.zeros(len(pending_doc_id), np.int64),
                    starts + sum(map(len, pending_ids)),
                ]
            )
            yield doc_ids[:-1], build_list_array(
                offsets, np.concatenate([*pending_ids, ids[: starts[-1]]])
            )
            pending_doc_id = doc_ids[-1:]
            pending_ids = []
            ids = ids[starts[-1] :]
        pending_ids.append(ids)
    yield pending_doc_id, build_list_array(
        np.array([0, sum(map(len, pending_ids))]), np.concatenate(pending_ids)
    )


def _read_files(
    location: str, as_bytes: bool, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_task_filesystem(location)
    for file_name, start in iter_rows(files):
        with filesystem.open_input_stream(
            f"{folder}/{file_name}", compression=None
        ) as stream:
            for doc_ids, ids in _unpack_documents(pa.ipc.open_stream(stream)):
                offsets = start + ids.offsets.to_numpy().astype(np.int64)
                if as_bytes:
                    ids = pa.array(
                        [np.asarray(row.values, "<u4").tobytes() for row in ids],
                        pa.binary(),
                    )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": offsets[:-1], "ids": ids}
                )
                start = offsets[-1]


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a folder of token files as one row per document: `doc_id`, `start` (global token offset) and `ids`.

    `ids` is an array or, if `as_bytes` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = repartition_files(manifest).select("file_name", "start")
    read_partition = partial(_read_files, Folder(spark, folder).location, as_bytes)
    return files.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )


class TokenFile:
    """Zero-copy random access to the sequences in a local token file, for use by data loaders."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return one sequence's columns as views into the memory-mapped file."""
        batch_index, row_index = divmod(
            index if index >= 0 else range(len(self))[index], len(self._batches[0])
        )
        return {
            name: self._batches[batch_index][name][row_index].values
            for name in self._batches[batch_index].column_names
        }
