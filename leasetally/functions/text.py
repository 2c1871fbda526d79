"""Text rules shared by staging, items and names: missing markers, keys, prefixes, codes.

All comparisons are exact: case-sensitive, never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that spreadsheets and CSV readers use for "no value"; they are treated as null.
NA_TEXT = ("", "N/A", "n/a", "NA", "NULL", "null", "None", "nan", "NaN", "#N/A", "#NA", "<NA>")

# The title word that marks an equipment export.
EQUIPMENT_WORD = "Equipment"

# A quantity as typed: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def na_to_null(c: Column) -> Column:
    """Null for missing markers, the value otherwise."""
    return F.when(c.isin(*NA_TEXT), F.lit(None).cast("string")).otherwise(c)


def is_present(c: Column) -> Column:
    """True when a text cell holds a value that is not a missing marker."""
    return c.isNotNull() & ~c.isin(*NA_TEXT)


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def client_key_from_title(title: Column) -> Column:
    """Last space-separated word of the title, up to its first dot."""
    return F.substring_index(F.substring_index(title, " ", -1), ".", 1)


def export_kind(title: Column) -> Column:
    """``equipment`` when a title word is exactly ``Equipment``, else ``lease``."""
    return F.when(
        F.array_contains(F.split(title, " "), EQUIPMENT_WORD), F.lit("equipment")
    ).otherwise(F.lit("lease"))


def starts_with_any(value: Column, prefixes: Column) -> Column:
    """True when ``value`` starts with an element of the array ``prefixes``.

    A null value or a null prefix list never matches.
    """
    return F.coalesce(F.exists(prefixes, lambda p: F.startswith(value, p)), F.lit(False))


def starts_with_literal(value: Column, prefixes: Sequence[str]) -> Column:
    """:func:`starts_with_any` for a fixed list of prefixes."""
    return starts_with_any(value, F.array(*[F.lit(p) for p in prefixes]))


def type_code(customer: Column, lx_type: Column, suffix: Column | None = None) -> Column:
    """``<customer>_<line type>``, optionally followed by a suffix such as ``' - Europe'``.

    ``concat`` keeps nulls visible: a null part gives a null code.
    """
    parts = [customer, F.lit("_"), lx_type]
    if suffix is not None:
        parts.append(suffix)
    return F.concat(*parts)


def is_decimal_text(c: Column) -> Column:
    """True for text like ``3``, ``-2.5`` or ``+08.00``."""
    return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))


def truncated_quantity(c: Column) -> Column:
    """Whole part of decimal text, truncated toward zero: ``'2.9'`` → 2, ``'-2.9'`` → -2.

    Works on the digits, so it is exact for any length; values beyond ``bigint`` give null.
    """
    return F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
