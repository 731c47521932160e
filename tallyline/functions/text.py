"""Locale-independent text normalization. Case folding and trimming affect only ASCII letters and spaces."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, translate, trim, when


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def normalize_description(description: Column | str) -> Column:
    """Trim and lowercase a description, and collapse repeated spaces."""
    return regexp_replace(normalize_text(description), " {2,}", " ")


def normalize_item_code(code: Column | str) -> Column:
    """Keep only the ASCII letters and digits of an item code, and uppercase it."""
    return translate(
        regexp_replace(code, "[^A-Za-z0-9]", ""), ascii_lowercase, ascii_uppercase
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from constant strings in one JVM call instead of several per element."""
    literals = ", ".join(f"'{value}'" for value in values)
    return expr(f"array({literals})")


def first_matching_label(
    cases: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)
