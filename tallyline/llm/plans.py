"""Pipelines that run each operator on a data directory's `documents` table and report one row per document.

Large outputs, such as token ids and spans, are reported as counts and digests, which are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyline.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    pii,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from tallyline.llm.corpus import in_fold, read_table
from tallyline.llm.pii_candidates import KINDS
from tallyline.llm.pii_examples import generate_synthetic_examples
from tallyline.llm.vocabulary import tokenizer_path
from tallyline.workspace import new_folder_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
NUM_SHARDS = 40
# Folds held out of training, as (fold index, number of folds).
LANGUAGE_FOLD = (1, 3)
TOXICITY_FOLD = (0, 5)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files to a new folder, and read back each document's offset, length and CRC-32."""
    folder = folder or new_folder_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir), folder, tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    tokenized = token_files.read_token_files(spark, folder, as_bytes=True)
    return tokenized.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, their category and the supporting sentences."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    csv_columns = {
        name: array_join(name, ",").alias(name) for name in ("licenses", "sentences")
    }
    return scanned.select(
        "doc_id", csv_columns["licenses"], "category", csv_columns["sentences"]
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the ids and decoded text."""
    return bpe.encode(
        _read_documents(spark, data_dir),
        tokenizer_path(WORD_TOKENIZER),
        round_trip=True,
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap passages in the `benchmark` table, and which items match."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by bytes, so adding shards may move any document."""
    return sharding.assign_shards(
        _read_documents(spark, data_dir), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_FOLD)
    predictions = language.identify_languages(
        docs, language.learn_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's base PII spans, plus all its spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, data_dir)
    detections = pii.find_personal_data(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(count_base_spans, KINDS),
        _digest(format_spans(col("base")), ",").alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on four fifths of the `labels` table."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return toxicity.learn_lexicon(_read_documents(spark, data_dir), train_labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), "score", predicted
    )
