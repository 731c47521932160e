"""Export a ledger as CSV files for bulk loading into a relational database.

The database uses 32-bit surrogate keys, so rows are renumbered consecutively in source id order.
CSV files are written to `<table>/`, and the source-to-export id mapping to `id_map/<table>/` as Parquet.
"""

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    expr,
    lit,
    sha2,
    shiftright,
    struct,
    substring,
    to_json,
)

from tallyline.ledger import Ledger
from tallyline.operators import integrity
from tallyline.operators.skew import SplitWindow, join_skewed, rank
from tallyline.schemas import (
    FOREIGN_KEYS,
    INVOICE,
    LEDGER_SCHEMAS,
    LINE_VALUE_COLUMNS,
    ORDER,
    UNIQUE_KEYS,
)
from tallyline.sources.exports import CSV_OPTIONS
from tallyline.sources.files import Folder
from tallyline.workspace import run_concurrently, discarding_intermediates

MAX_ID = 2**31 - 1
RENUMBERED_TABLES = [name for name in LEDGER_SCHEMAS if name not in (ORDER, INVOICE)]
# Marker file written once the whole export has been read back and verified.
VERIFIED_MARKER = "_VERIFIED"
IDS_PER_BUCKET = 4096

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Quote every field so that loaders do not read empty strings as null.
_EXPORT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    **_TIMESTAMP_OPTIONS,
    "quoteAll": True,
    "lineSep": "\n",
}


def _count_rows_by_table(ledger: Ledger) -> dict[str, int]:
    names_df = reduce(
        DataFrame.union,
        [ledger[name].select(lit(name).alias("name")) for name in LEDGER_SCHEMAS],
    )
    return dict.fromkeys(LEDGER_SCHEMAS, 0) | dict(
        names_df.groupBy("name").count().collect()
    )


def _assign_export_ids(rows: DataFrame, row_count: int, map_folder: str) -> DataFrame:
    """Write a table's id map and return its rows with their export ids.

    The rows and the map share one ranking, avoiding a join. Duplicate ids are preserved for validation to detect.
    """
    if row_count > MAX_ID:
        raise OverflowError(f"{row_count} rows cannot be given 32-bit ids")
    source_df = rows.withColumnRenamed("id", "source_id").filter(
        "source_id IS NOT NULL"
    )
    window = SplitWindow(
        [], ["source_id"], like=source_df, row_count=row_count, reused=True
    )
    ranked_df = window.apply(source_df, id=rank()).withColumn(
        "id", col("id").cast("int")
    )
    ranked_df.select("source_id", "id").write.parquet(map_folder, compression="zstd")
    return ranked_df.select(rows.columns)


def _read_id_map(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema("source_id bigint, id int").parquet(
        f"{folder}/id_map/{name}"
    )


def _remap_ids(rows: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    mapped_df = join_skewed(rows, id_map.toDF(column, "new_id"), [column])
    return mapped_df.withColumn(column, col("new_id")).select(rows.columns)


def read_export(spark: SparkSession, folder: str) -> Ledger:
    """Read the six exported tables. No column is nullable, so empty fields are read as empty strings."""

    def read_table(name: str) -> DataFrame:
        reader = spark.read.schema(
            LEDGER_SCHEMAS[name].replace("bigint", "int")
        ).options(**_EXPORT_CSV_OPTIONS)
        rows = reader.csv(
            f"{folder}/{name}",
            multiLine=True,
            mode="FAILFAST",
            charToEscapeQuoteEscaping='"',
        )
        return rows.fillna("")

    return Ledger(read_table)


def _checksum(rows: DataFrame) -> Column:
    """Build a checksum aggregate that is independent of row order."""
    digest = sha2(to_json(struct(*rows.columns), _TIMESTAMP_OPTIONS), 256)
    row_hash = conv(substring(digest, 1, 15), 16, 10).cast("decimal(28,0)")
    # Coalesce first, because `sum` would evaluate a nullable expression several times per row.
    return F.sum(coalesce(row_hash, lit(0))).alias("checksum")


def _write_csv(rows: DataFrame, folder: str) -> Decimal | None:
    """Write rows as CSV and return their `_checksum`, observed during the write to avoid recomputing them."""
    observation = Observation()
    rows.observe(observation, _checksum(rows)).write.options(**_EXPORT_CSV_OPTIONS).csv(
        folder
    )
    return observation.get.get("checksum")


def _check_duplicate_ids(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute a duplicate flag (`repeats`) and `aggregates` per 64-id bucket. Ids are shuffled as a bitmap."""
    distinct_count = expr("bit_count(bit_or(shiftleft(1L, id & 63)))")
    return rows.groupBy(shiftright("id", 6)).agg(
        (count("*") > distinct_count).alias("repeats"), *aggregates
    )


def _compute_table_stats(exported: Ledger, name: str) -> DataFrame:
    """Compute a table's row count (`n`), `checksum` and duplicate numeric id flag (`repeats`) in one scan."""
    rows = exported[name]
    aggregates = [count("*").alias("n"), _checksum(rows)]
    if name not in RENUMBERED_TABLES:
        return rows.agg(*aggregates).withColumn("repeats", lit(False))
    bucket_stats = _check_duplicate_ids(rows, *aggregates)
    return bucket_stats.selectExpr(
        "coalesce(sum(n), 0) AS n",
        "sum(checksum) AS checksum",
        "any(repeats) AS repeats",
    )


def _find_integrity_violations(
    counts: dict[str, int], checksums: dict[str, Decimal | None], exported: Ledger
) -> DataFrame:
    """Find row count or checksum mismatches, duplicate keys and orphaned foreign keys in the export."""

    def label_violation(rows: DataFrame, name: str, description: str) -> DataFrame:
        return rows.select(lit(f"{name} has {description}"))

    def check_unique_key(name: str, key: list[str]) -> DataFrame:
        return label_violation(
            integrity.find_duplicate_keys(
                integrity.find_duplicate_key_candidates(exported[name], key), key
            ),
            name,
            "repeated keys",
        )

    keys = {ORDER: [["id"]], INVOICE: [["id"]], **UNIQUE_KEYS}
    key_checks = [
        partial(check_unique_key, name, key) for name in keys for key in keys[name]
    ]
    violations = run_concurrently(exported[ORDER].sparkSession, *key_checks)
    violations += [
        label_violation(
            integrity.find_missing_parent_ids(exported, key), key.child, "orphans"
        )
        for key in FOREIGN_KEYS
    ]
    for name, checksum in checksums.items():
        mismatch_sql = f"n != {counts[name]} OR coalesce(checksum, 0) != CAST('{checksum or 0}' AS DECIMAL(38,0))"
        checks_sql = f"stack(2, {mismatch_sql}, 'other rows than the store', repeats, 'repeated keys') AS (failed, what)"
        violations.append(
            _compute_table_stats(exported, name)
            .selectExpr(checks_sql)
            .filter("failed")
            .selectExpr(f"'{name} has ' || what")
        )
    return reduce(DataFrame.union, violations).distinct()


@discarding_intermediates()
def export_for_database(ledger: Ledger, folder: str) -> None:
    """Export a ledger to a new folder and verify it. The ledger must satisfy its constraints, as after `load_store`.

    Raises `OverflowError` if a table has more than `MAX_ID` rows, and `RuntimeError` if verification fails.
    """
    spark = ledger[ORDER].sparkSession
    counts = _count_rows_by_table(ledger)
    id_tasks = [
        partial(
            _assign_export_ids, ledger[name], counts[name], f"{folder}/id_map/{name}"
        )
        for name in RENUMBERED_TABLES
    ]
    tables = {name: ledger[name] for name in LEDGER_SCHEMAS} | dict(
        zip(RENUMBERED_TABLES, run_concurrently(spark, *id_tasks))
    )
    tables["report_invoice"] = _remap_ids(
        tables["report_invoice"], "report_id", _read_id_map(spark, folder, "report")
    )

    write_tasks = [
        partial(_write_csv, rows, f"{folder}/{name}") for name, rows in tables.items()
    ]
    checksums = dict(zip(tables, run_concurrently(spark, *write_tasks)))
    if violations := _find_integrity_violations(
        counts, checksums, read_export(spark, folder)
    ).collect():
        raise RuntimeError(
            f"The export is not fit to load: {'; '.join(sorted(row[0] for row in violations))}"
        )
    Folder(spark, folder).create_text(VERIFIED_MARKER, "")


def _with_source_ids(rows: DataFrame, id_map: DataFrame) -> DataFrame:
    """Look up each row's `source_id` by its offset within a bucket of consecutive export ids.

    Joining by bucket keeps adjacent rows together, which improves shuffle compression. Spark underestimates
    array sizes, so the merge hint is needed to prevent a broadcast join.
    """
    bucket = expr(f"(id - 1) DIV {IDS_PER_BUCKET} AS stretch")
    sorted_ids = expr("sort_array(collect_list(source_id)) AS source_ids")
    joined_df = rows.select("*", bucket).join(
        id_map.groupBy(bucket).agg(sorted_ids).hint("merge"), "stretch"
    )
    return joined_df.selectExpr(
        *rows.columns, f"source_ids[int((id - 1) % {IDS_PER_BUCKET})] AS source_id"
    )


def read_exported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Union all six exported tables, tagging each row with its `table_name`, `source_id` and `export_id`."""
    exported = read_export(spark, folder)

    def read_with_lineage(name: str) -> DataFrame:
        rows = exported[name].withColumn("source_id", col("id"))
        if name in RENUMBERED_TABLES:
            rows = _with_source_ids(exported[name], _read_id_map(spark, folder, name))
        id_exprs = ["string(source_id) AS source_id", "string(id) AS export_id"]
        return rows.selectExpr(
            f"'{name}' AS table_name", *id_exprs, "* EXCEPT (id, source_id)"
        )

    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_with_lineage, LEDGER_SCHEMAS),
    )
    foreign_key_cols = ["purchase_order_id", "invoice_id", "report_id"]
    line_cols = ["purchase_order_line_number", "item_code", *LINE_VALUE_COLUMNS]
    return rows.select(
        "table_name",
        "source_id",
        "export_id",
        *foreign_key_cols,
        *line_cols,
        "created_at",
        "updated_at",
    )
