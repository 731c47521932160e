"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "Word",
    "ids",
    "score",
    "spans",
    "matches",
    "fingerprint",
    "size",
    "body",
    "found",
    "a.b",
]


def generate_text(
    seed,
    num_words,
    syllables=(
        "ka",
        "ro",
        "mi",
        "ten",
        "su",
        "do",
        "ba",
        "ne",
        "vu",
        "cho",
        "pe",
        "za",
    ),
):
    """Generate a deterministic synthetic text of `num_words` words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two  Words\n"),
    (6, "It's 1999, isn't it?  ## \n\n <|endoftext|>  <|startoftext|>x <|ENDOFTEXT|> "),
    (
        7,
        "ΟΔΟΣ İstanbul Straße e\u0301 \u0301a \u00a0 a\u00a0 b\u2003 \u3000 c\x85 d\x1c e\x00f \ufeffg",
    ),
    (8, "😀 emoji 👩\u200d👩\u200d👧 and 漢字かな交じり文は空白を使いません"),
    (9, generate_text(1, 40)),
    (9, generate_text(1, 40)),
    (9, generate_text(2, 40)),
    (None, generate_text(3, 30)),
    (None, None),
    (-5, "again " * 300),
    (2**62, "x" * 30_000),
    (10, generate_text(4, 60_000)),
]


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) rows, with null metadata and conflicting extra columns."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        partitions
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
        *extra_columns,
    )


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def read_sample_rows(data_dir):
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def save_corpus(data_dir, rows=(), labels=(), items=()):
    """Write documents (doc_id, text), labels (doc_id, toxic) and benchmark items (item_id, text) to `data_dir`."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, "xx", None, text and len(text) or 0)
                for doc_id, text in rows
            ],
        ),
        "labels": ({"doc_id": long_type, "toxic": pa.int32()}, labels),
        "benchmark": ({"item_id": long_type, "text": string_type}, items),
    }
    for name, (column_types, table_rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types),
        )
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)
