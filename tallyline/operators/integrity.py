"""Checks that report violations of foreign key, unique and domain constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from tallyline.functions.cells import fits_integer, fits_price, parse_number
from tallyline.functions.checks import total_matches
from tallyline.functions.text import first_matching_label, string_array_literal
from tallyline.ledger import Ledger
from tallyline.operators.skew import join_skewed
from tallyline.operators.validation import extract_named_cells
from tallyline.schemas import (
    FOREIGN_KEYS,
    INVOICE,
    ORDER,
    UNIQUE_KEYS,
    ForeignKey,
    get_foreign_keys,
)
from tallyline.sources.tables import Sheets
from tallyline.workspace import run_concurrently, materialize

# Reasons a row cannot be loaded, highest priority first.
REJECTION_REASONS = ["ORPHAN", "PARENT_REFUSED", "BAD_LINE", "REPEATED_KEY"]


def join_to_parents(
    parents: DataFrame, children: DataFrame, key: ForeignKey, how: str
) -> DataFrame:
    """Join child rows to their parents by matching the foreign key to the parent `id`."""
    return join_skewed(
        children, parents.withColumnRenamed("id", key.column), [key.column], how
    )


def find_orphans_by_key(ledger: Ledger, key: ForeignKey) -> DataFrame:
    """Return the child rows that have no parent for the given foreign key."""
    return join_to_parents(
        ledger[key.parent].select("id"), ledger[key.child], key, "left_anti"
    )


def find_orphan_rows(ledger: Ledger) -> DataFrame:
    """Return one row per stored row and violated foreign key. The result is empty for a consistent ledger."""
    orphans_by_key = [
        find_orphans_by_key(ledger, key).selectExpr(
            f"'{key.child}' AS child_table",
            "CAST(id AS STRING) AS child_id",
            f"'{key.parent}' AS parent_table",
            f"CAST({key.column} AS STRING) AS missing_id",
        )
        for key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, orphans_by_key)


def find_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the duplicated key values, with the lowest id for each as `first_id`."""
    return (
        df.groupBy(key)
        .agg(F.min("id").alias("first_id"), count("*").alias("n"))
        .filter("n > 1")
    )


def find_duplicate_key_candidates(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows with a duplicated key hash: all true duplicates, plus rare hash collisions.

    Only the hashes are shuffled for counting. The duplicated hashes are materialized, so when there are few
    of them the rows are filtered without a shuffle.
    """
    hashed = df.withColumn("key_hash", xxhash64(*key))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    return hashed.join(duplicate_hashes, "key_hash", "left_semi").drop("key_hash")


def find_missing_parent_ids(ledger: Ledger, key: ForeignKey) -> DataFrame:
    """Return the distinct foreign key values with no matching parent, including null, as `id`."""
    referenced_ids = ledger[key.child].selectExpr(f"{key.column} AS id").distinct()
    return referenced_ids.join(ledger[key.parent], "id", "left_anti")


def find_rejected_rows(
    ledger: Ledger, table_name: str, rejected_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `id` and `outcome` of a child table's invalid rows, given its parent tables' rejected rows.

    Invalid key values are found first, which avoids shuffling the rows when there are few such values.
    One pass per foreign key then detects null keys, missing or rejected parents, and incorrect totals.
    """
    rows = ledger[table_name]
    ranks = {outcome: lit(rank) for rank, outcome in enumerate(REJECTION_REASONS)}

    def find_invalid_rows(key: ForeignKey) -> DataFrame:
        parents = materialize(find_missing_parent_ids(ledger, key)).withColumn(
            "parent_rank", ranks["ORPHAN"]
        )
        if key.parent in rejected_by_table:
            parents = parents.union(
                rejected_by_table[key.parent].select("id", ranks["PARENT_REFUSED"])
            )
        error_ranks = [col("parent_rank"), when(isnull(key.column), ranks["ORPHAN"])]
        if "total_price" in rows.columns:
            error_ranks.append(when(~total_matches(), ranks["BAD_LINE"]))
        return (
            join_to_parents(parents, rows, key, "left")
            .withColumn("rank", least(*error_ranks))
            .filter("rank IS NOT NULL")
        )

    def find_duplicate_rows(key: list[str]) -> DataFrame:
        candidates = find_duplicate_key_candidates(rows.select("id", *key), key)
        duplicates = join_skewed(
            candidates, find_duplicate_keys(candidates, key), key
        ).filter("id > first_id")
        return duplicates.withColumn(
            "rank",
            ranks[
                "BAD_LINE" if "purchase_order_line_number" in key else "REPEATED_KEY"
            ],
        )

    violations = run_concurrently(
        rows.sparkSession,
        *[partial(find_invalid_rows, key) for key in get_foreign_keys(table_name)],
        *[partial(find_duplicate_rows, key) for key in UNIQUE_KEYS.get(table_name, ())],
    )
    ranked = [df.select("id", "rank") for df in violations]
    primary_reason = get(string_array_literal(REJECTION_REASONS), F.min("rank"))
    return (
        reduce(DataFrame.union, ranked)
        .groupBy("id")
        .agg(primary_reason.alias("outcome"))
    )


def find_unique_violations(ledger: Ledger, sheets: Sheets) -> DataFrame:
    """Return the unique keys that would be duplicated by loading all order and invoice sheets without validation.

    Keys are compared as strings, so line numbers 1 and 1.0 are distinct.
    """

    def stack_keys(df: DataFrame, stored: bool, **rules: tuple[str, str]) -> DataFrame:
        entries = (
            f"'{rule}', string({parent}), string({member})"
            for rule, (parent, member) in rules.items()
        )
        stack_sql = f"stack({len(rules)}, {', '.join(entries)}) AS (rule_name, parent_id, member)"
        return df.selectExpr(stack_sql, f"{stored} AS stored")

    order_id, invoice_id = (
        f"if(kind = '{kind}', document_id, NULL)" for kind in (ORDER, INVOICE)
    )
    keys_by_source = [
        stack_keys(
            ledger.order_lines,
            stored=True,
            order_line=("purchase_order_id", "purchase_order_line_number"),
            order_item=("purchase_order_id", "item_code"),
        ),
        stack_keys(
            ledger.invoice_lines, stored=True, invoice_item=("invoice_id", "item_code")
        ),
        stack_keys(
            ledger.links, stored=True, report_invoice=("report_id", "invoice_id")
        ),
        stack_keys(
            extract_named_cells(sheets),
            stored=False,
            order_line=(order_id, "po_line"),
            order_item=(order_id, "item_code"),
            invoice_item=(invoice_id, "item_code"),
        ).dropna(),
    ]
    return (
        reduce(DataFrame.union, keys_by_source)
        .groupBy("rule_name", "parent_id", "member")
        .agg(
            count_if("stored").alias("stored_count"),
            count_if(~col("stored")).alias("incoming_count"),
        )
        .filter("stored_count + incoming_count > 1")
    )


def find_domain_violations(sheets: Sheets) -> DataFrame:
    """Return the cells that violate the target schema because they are blank or have the wrong type."""
    type_checks = {
        "po_line": fits_integer,
        "quantity": fits_integer,
        "unit_price": fits_price,
        "total_price": fits_price,
    }
    kind_specific_columns = {"purchase_order_id": INVOICE, "po_line": ORDER}

    def check_column(column: str) -> Column:
        cases = {"NOT_NULL": isnull(column)}
        if column in type_checks:
            cases["TYPE"] = ~type_checks[column](f"parsed_{column}")
        violation = first_matching_label(cases)
        if column in kind_specific_columns:
            violation = when(col("kind") == kind_specific_columns[column], violation)
        return array(lit(column), column, violation)

    rows = extract_named_cells(sheets).filter("kind IS NOT NULL")
    column_checks = [
        check_column(column)
        for column in rows.drop("file_name", "kind", "row_idx").columns
    ]
    return (
        rows.withColumns(
            {f"parsed_{column}": parse_number(column) for column in type_checks}
        )
        .select("file_name", "row_idx", explode(array(*column_checks)).alias("f"))
        .selectExpr(
            "file_name",
            "row_idx",
            "f[0] AS column_name",
            "f[1] AS cell_text",
            "f[2] AS violation",
        )
        .filter("violation IS NOT NULL")
    )
