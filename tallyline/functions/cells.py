"""Spreadsheet cell parsing: blank handling and lossless numeric parsing.

A plain cast would hide the errors that validation checks for: it rounds 1.005 to 1.01 and 1E-40 to 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SIMPLE_NUMBER_PATTERN = r"\\A-?[0-9]{1,12}(\\.[0-9]{1,2})?\\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = (
    r"\\A *+([+-]?)(?=\\.?[0-9])([0-9]*+)\\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\\z"
)

# Represent a number as its significant digits and scale (`places`), which is negative for integers with trailing
# zeros. Each `transform` over a single-element array just binds an intermediate value to a name.
_EXACT_NUMBER_SQL = """
CASE WHEN {text} RLIKE '{number}' THEN transform(
  array(trim(TRAILING '0' FROM regexp_replace({text}, '{number}', '$2$3'))),
  kept -> named_struct(
    'sign', if(kept = '', 0, if(regexp_extract({text}, '{number}', 1) = '-', -1, 1)),
    'digits', trim(LEADING '0' FROM kept),
    'places', if(kept = '', 0, length(kept) - length(regexp_extract({text}, '{number}', 2))
                 - coalesce(try_cast(regexp_extract({text}, '{number}', 4) AS DOUBLE), 0))))[0]
END
"""
# Fast path: cast simple numbers directly. All others are parsed via the exact representation.
_PARSE_NUMBER_SQL = """
CASE
  WHEN {text} IS NULL THEN NULL
  WHEN {text} RLIKE '{ordinary}' THEN named_struct(
    'whole', CAST({text} AS DECIMAL(14,2)) = CAST({text} AS DECIMAL(14,0)),
    'cents', true,
    'value', CAST({text} AS DECIMAL(14,2)))
  ELSE transform(array({exact}), n -> named_struct(
    'whole', n.places <= 0,
    'cents', n.places <= 2,
    'value', CASE WHEN n.places <= 2 AND length(n.digits) - n.places <= 12 THEN CAST(
      concat(if(n.sign < 0, '-0', '0'), n.digits, 'E', CAST(-n.places AS INT)) AS DECIMAL(14,2)) END))[0]
END
"""


def get_cell(position: int, cells_col: str = "cells") -> Column:
    """Return the cell text at a 1-based position, or null if the cell is null, empty or missing."""
    return expr(f"nullif(get({cells_col}, {position - 1}), '')")


def parse_number(column: str) -> Column:
    """Parse a string column into `struct<whole, cents, value>`, or null for a blank cell.

    `whole` and `cents` flag integers and multiples of 0.01 respectively, regardless of magnitude.
    Both are null for non-numeric text. `value` is exact and is only set for whole cents below 10^12.
    """
    exact_sql = _EXACT_NUMBER_SQL.format(text=f"`{column}`", number=_NUMBER_PATTERN)
    return expr(
        _PARSE_NUMBER_SQL.format(
            text=f"`{column}`", ordinary=_SIMPLE_NUMBER_PATTERN, exact=exact_sql
        )
    )


def parse_exact_number(column: str) -> Column:
    """Parse a string column into an arbitrary-precision `struct<sign, digits, places>`, or null if non-numeric."""
    return expr(_EXACT_NUMBER_SQL.format(text=f"`{column}`", number=_NUMBER_PATTERN))


def is_within_bounds(number: str, lower_bound: str, upper_bound: str) -> Column:
    """Check that a `parse_exact_number` column is between a negative and a positive bound. Neither may end in 0."""

    def abs_at_most_sql(bound: str) -> str:
        integer, _, fraction = bound.lstrip("-").partition(".")
        magnitude = f"length({number}.digits) - {number}.places"
        return f"if({magnitude} = {len(integer)}, {number}.digits <= '{integer}{fraction}', {magnitude} < {len(integer)})"

    return expr(
        f"if({number}.sign < 0, {abs_at_most_sql(lower_bound)}, {abs_at_most_sql(upper_bound)})"
    )


def is_product(a: str, b: str, product: str) -> Column:
    """Check that `a * b = product` for `parse_exact_number` columns. Null if this needs more than 38 digits."""
    factors = ", ".join(
        f"try_cast('0' || {number}.digits AS DECIMAL(38,0))" for number in (a, b)
    )
    digits = f"string(try_multiply({factors}))"
    magnitude = f"length({digits}) - {a}.places - {b}.places"
    return expr(f"""{a}.sign * {b}.sign = {product}.sign AND ({product}.sign = 0
            OR trim(TRAILING '0' FROM {digits}) = {product}.digits
            AND {magnitude} = length({product}.digits) - {product}.places)""")


def fits_integer(number: str) -> Column:
    """Check that a parsed number is a signed 32-bit integer. Never null."""
    value = f"{number}.value"
    return expr(
        f"({number}.whole AND {value} >= -2147483648 AND {value} <= 2147483647) IS TRUE"
    )


def fits_price(number: str) -> Column:
    """Check that a parsed number fits the store's price type. Never null."""
    return expr(f"(abs({number}.value) <= 99999999.99) IS TRUE")
