"""Parsing of raw text fields as the file contracts define them.

Every parser trims spaces first and returns NULL for a value that breaks the
rule, so a violation is simply "present but NULL after parsing". All of it is
built-in Spark expressions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that source systems write for "no value"; compared after trimming.
MISSING_TOKENS = ("NULL", "null", "N/A", "n/a", "NA", "NaN", "nan", "None")


# Patterns end with \z: $ would also match before a final line break.
# Whole number: optional minus, digits, optionally '.' and zeros ('5.0' is 5).
_WHOLE = r"^(-?[0-9]+)(\.0+)?\z"
# Day-first dates with one- or two-digit day and month, and ISO dates.
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    return F.trim(_col(c))


def is_missing(c: Column | str) -> Column:
    """NULL, empty after trimming, or one of the missing-value tokens."""
    t = trimmed(c)
    return _col(c).isNull() | (t == "") | t.isin(*MISSING_TOKENS)


def whole_of(t: Column, target: str = "int") -> Column:
    """``parse_whole`` of an already trimmed value, as ``target`` (int,
    smallint or bigint): one regex pass, and ``try_cast`` turns a number out of
    the target's range into NULL."""
    return F.regexp_extract(t, _WHOLE, 1).try_cast(target)


def date_of(t: Column) -> Column:
    """``parse_date`` of an already trimmed value."""
    return (F.when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy"))
             .when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd")))


def decimal_of(t: Column, integer_digits: int, fraction_digits: int) -> Column:
    """``parse_decimal`` of an already trimmed value."""
    pattern = rf"^-?[0-9]{{1,{integer_digits}}}(\.[0-9]{{1,{fraction_digits}}})?\z"
    precision = integer_digits + fraction_digits
    return F.when(t.rlike(pattern), t.try_cast(f"decimal({precision},{fraction_digits})"))


def missing_of(raw: Column, t: Column) -> Column:
    """``is_missing`` given the raw value and its trimmed form."""
    return raw.isNull() | (t == "") | t.isin(*MISSING_TOKENS)


def parse_whole(c: Column | str, target: str = "int") -> Column:
    """A whole number within the range of ``target`` (int, smallint or
    bigint), else NULL."""
    return whole_of(trimmed(c), target)


def parse_date(c: Column | str) -> Column:
    """A real calendar date written d/M/yyyy or yyyy-MM-dd, else NULL."""
    return date_of(trimmed(c))


def parse_decimal(c: Column | str, integer_digits: int, fraction_digits: int) -> Column:
    """A plain decimal with at most the given digits, exact, else NULL."""
    return decimal_of(trimmed(c), integer_digits, fraction_digits)


def text_fits(c: Column | str, max_len: int) -> Column:
    """True when the trimmed text has at most ``max_len`` characters."""
    return F.char_length(trimmed(c)) <= max_len
