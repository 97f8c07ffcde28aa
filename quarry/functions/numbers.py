"""Lenient number parsing as column expressions (no exceptions under ANSI mode)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, surrounded by optional white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_int(col) -> Column:
    """Text to int: sign, digits and a fraction dropped toward zero; anything else or out of range is NULL."""
    whole = F.regexp_extract(_c(col), _INTEGER_TEXT, 1)
    as_dec = F.when(whole != "", whole).try_cast("decimal(38,0)")
    return F.when(as_dec.between(_INT_MIN, _INT_MAX), as_dec.cast("int"))


def parse_number(col, strip: str = r"[\s ,()%€]|km") -> Column:
    """Text to double after removing separators and decorations; brackets do not negate.

    Removes white space, no-break spaces, thousands commas, brackets, '%', '€'
    and 'km' by default; what remains must read as a signed decimal, else NULL.
    """
    cleaned = F.regexp_replace(_c(col), strip, "")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.try_cast("double"))


def digits_int(col, strip: str = r"[\s ,€]|km") -> Column:
    """The digits of a text after removing decorations, as int; NULL when none remain or out of range."""
    cleaned = F.regexp_replace(_c(col), strip, "")
    found = F.regexp_extract(cleaned, r"([0-9]+)", 1)
    return F.when(found != "", found).try_cast("int")
