"""Prepare training tokens from raw documents: filter toxicity, deduplicate, decontaminate, redact PII, tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing its training and
reference tables. Each result is checkpointed as Parquet on shared storage, so losing an executor only requires
recomputing part of one stage.
"""

import argparse
import atexit
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from tallyline.llm import bpe, decontamination, pii, simhash, toxicity
from tallyline.llm.corpus import read_table
from tallyline.llm.pii_examples import generate_synthetic_examples
from tallyline.llm.plans import WORD_TOKENIZER, train_toxicity_lexicon
from tallyline.llm.vocabulary import tokenizer_path
from tallyline.session import build_session
from tallyline.workspace import (
    discarding_intermediates,
    new_folder_path,
    set_local_fallback_folder,
    write_table,
)

# Fallback used only by local sessions that do not set spark.checkpoint.dir.
_temp_dir = TemporaryDirectory(prefix="tallyline-")
atexit.register(_temp_dir.cleanup)
set_local_fallback_folder(_temp_dir.name)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    redacted = pii.redact(docs, pii.fit_span_model(generate_synthetic_examples(docs)))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids` and `n_tokens`. Null or blank text yields no tokens."""
    encoded = bpe.encode(docs, tokenizer_path(WORD_TOKENIZER))
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with discarding_intermediates():
            docs = write_table(stage(spark, docs, sf_dir), new_folder_path(spark, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
