"""Cleaning rules for the all-text transaction lines.

Raw lines arrive as text with stray blanks, lower-case store codes, thousands
separators and placeholders such as ``N/A``.  These expressions type them
without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.dates import sale_date_from_text

# An optional minus, digits (plain, or grouped by commas in threes), then an
# optional decimal point with one or two digits.
AMOUNT_PATTERN = r"^-?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?\z"
# An optional minus and digits, optionally followed by a point and zeros only.
COUNT_PATTERN = r"^-?\d+(\.0+)?\z"

TXN_FIELDS = ("sku", "store", "sales", "units", "date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim blanks at both ends; an empty result becomes null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def canonical_sku(c: Column | str) -> Column:
    """A SKU code trimmed of blanks; leading zeros are kept."""
    return blank_to_null(c)


def canonical_store(c: Column | str) -> Column:
    """A store code trimmed of blanks and upper-cased."""
    return F.upper(blank_to_null(c))


def parse_amount(c: Column | str) -> Column:
    """Parse a money amount such as ``-1,234.50`` into ``decimal(18,2)``."""
    t = blank_to_null(c)
    return F.when(t.rlike(AMOUNT_PATTERN), F.regexp_replace(t, ",", "").try_cast("decimal(18,2)"))


def parse_count(c: Column | str) -> Column:
    """Parse a unit count such as ``-2`` or ``2.0`` into an int."""
    t = blank_to_null(c)
    whole = F.regexp_replace(t, r"\.0+\z", "")
    return F.when(t.rlike(COUNT_PATTERN), whole.try_cast("int"))


def parse_sale_day(c: Column | str) -> Column:
    """Parse a trimmed sale day written ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    return sale_date_from_text(blank_to_null(c))


def parsed_txn_columns(prefix: str = "") -> dict[str, Column]:
    """Typed versions of the five declared transaction fields, keyed by output name."""
    return {
        "sku": canonical_sku(prefix + "sku"),
        "store": canonical_store(prefix + "store"),
        "sales": parse_amount(prefix + "sales"),
        "units": parse_count(prefix + "units"),
        "sale_date": parse_sale_day(prefix + "date"),
    }
