"""Helpers for loading a `tokenizers` tokenizer once and broadcasting it to executors."""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyline.llm.batches import build_list_array

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 32


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], file_name))


def read_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file, disabling any configured truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a tokenizer so that executors do not need its file. Its size is bounded by its vocabulary."""
    return spark.sparkContext.broadcast(tokenizer)


def encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode each string into token ids independently, without adding special tokens."""
    # Each Spark task has one core, so the library's own threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    token_ids, offsets = array("i"), array("i", [0])
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            token_ids.fromlist(encoding.ids)
            offsets.append(len(token_ids))
    return build_list_array(np.asarray(offsets), np.asarray(token_ids))


def require_separable(tokenizer: Tokenizer, text: str, words: list[str]) -> None:
    """Raise ValueError if encoding `text` gives different token ids than encoding its `words` separately."""
    text_ids, per_word_ids = (
        encode_each(tokenizer, pa.array(parts)).flatten() for parts in ([text], words)
    )
    if text_ids != per_word_ids:
        raise ValueError("This tokenizer's ids for a word depend on the text around it")
