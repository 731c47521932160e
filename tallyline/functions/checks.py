"""Document validation rules.

File-level checks on the name and header come first. The remaining checks aggregate over a file's rows;
their numeric arguments are the names of columns produced by `cells.parse_number`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, when

from tallyline.functions.cells import (
    fits_integer,
    fits_price,
    is_product,
    is_within_bounds,
)
from tallyline.functions.text import first_matching_label, string_array_literal
from tallyline.schemas import HEADERS, NAME_PREFIXES


def has_rows(line_count: str = "line_count") -> Column:
    """Check that the sheet has at least one data row below its header."""
    return expr(f"({line_count} > 0) IS TRUE")


def infer_kind_from_file_name(file_name: str = "file_name") -> Column:
    """Infer the document kind from the case-sensitive file name prefix. Null if no prefix matches."""
    return first_matching_label(
        {
            kind: col(file_name).startswith(prefix)
            for kind, prefix in NAME_PREFIXES.items()
        }
    )


def is_valid_file_name(file_name: str = "file_name") -> Column:
    """Check for an order or invoice prefix. The name makes a file eligible but does not determine its kind."""
    return infer_kind_from_file_name(file_name).isNotNull()


def identify_document(header: str = "header") -> Column:
    """Return the document kind whose header matches exactly (text, case, count and order), or null."""
    return first_matching_label(
        {
            kind: col(header) == string_array_literal(labels)
            for kind, labels in HEADERS.items()
        }
    )


def all_rows_pass(condition: Column) -> Column:
    """Check that every row meets the condition. Nulls count as failures, whereas plain `bool_and` ignores them."""
    return bool_and(coalesce(condition, lit(False)))


def all_rows_pass_or_null(condition: Column) -> Column:
    """Aggregate with three-valued AND: false if any row fails, else null if any result is null, else true."""
    return when(~bool_and(condition), False).when(bool_and(condition.isNotNull()), True)


def is_constant(column: str) -> Column:
    """Check that all rows have the same non-null value."""
    return expr(f"count({column}) = count(*) AND min({column}) = max({column})")


def is_unique(column: str) -> Column:
    """Check that the column has no duplicates. Repeated nulls count as duplicates."""
    return expr(f"count(DISTINCT struct({column})) = count(*)")


def is_line_sequence(number: str, position: str) -> Column:
    """Check that line numbers are consecutive from 1 in sheet order."""
    return all_rows_pass(expr(f"{number}.value = {position}"))


def is_integer(number: str) -> Column:
    """Check that all values are integers; 2.0 passes."""
    return all_rows_pass(col(f"{number}.whole"))


def has_two_decimals(number: str) -> Column:
    """Check that all values are multiples of 0.01; 1.500 passes."""
    return all_rows_pass(col(f"{number}.cents"))


def in_range(quantity: str, unit_price: str, total_price: str) -> Column:
    """Check that all quantities and prices fit the store's types exactly. Assumes whole units and cents."""
    return all_rows_pass(
        fits_integer(quantity) & fits_price(unit_price) & fits_price(total_price)
    )


def total_matches(
    quantity: str = "quantity",
    unit_price: str = "unit_price",
    total_price: str = "total_price",
) -> Column:
    """Check that quantity times unit price exactly equals the total on a single row. Never null."""
    return expr(f"({quantity} * {unit_price} = {total_price}) IS TRUE")


def line_totals_match(quantity: str, unit_price: str, total_price: str) -> Column:
    """Check every line total, assuming `in_range`. Uses decimals because 3 x 1.10 != 3.30 in floating point."""
    return all_rows_pass(
        total_matches(
            f"{quantity}.value", f"{unit_price}.value", f"{total_price}.value"
        )
    )


def exactly_in_range(quantity: str, unit_price: str, total_price: str) -> Column:
    """Like `in_range`, but for `cells.parse_exact_number` columns of any scale: 1.5 is in range."""
    price_checks = [
        is_within_bounds(price, "-99999999.99", "99999999.99")
        for price in (unit_price, total_price)
    ]
    return all_rows_pass_or_null(
        is_within_bounds(quantity, "-2147483648", "2147483647")
        & price_checks[0]
        & price_checks[1]
    )


def exact_totals_match(quantity: str, unit_price: str, total_price: str) -> Column:
    """Like `line_totals_match`, but for `cells.parse_exact_number` columns, with no preconditions: 2 x 1.005 = 2.01."""
    return all_rows_pass_or_null(is_product(quantity, unit_price, total_price))
