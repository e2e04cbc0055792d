"""Parsing of the number-like text fields of scraped listings.

Scraped numbers arrive as text with padding, sentinels (``Invalid``, ``-``),
``NaN``, thousands commas and values too large for their type. Spark's own
cast accepts more than a plain decimal (``Infinity``, ``1.5d``), so every
parse is guarded by an explicit pattern and then done with ``try_cast``,
which never raises under ANSI mode.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Union[Column, str]

# ``\z`` is the very end of a text; ``$`` would also match before a last line break.
# Optionally signed decimal: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# The same, with an optional exponent.
DECIMAL_OR_EXPONENT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The same, and ``NaN``, with outer white space.
PADDED_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"
PADDED_NAN_PATTERN = r"^\s*NaN\s*\z"
# Optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: ColumnOrName) -> Column:
    """Remove outer white space (spaces, tabs, line breaks) from a text."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_decimal(c: ColumnOrName, exponent: bool = True) -> Column:
    """True when the already stripped text is a decimal number."""
    pattern = DECIMAL_OR_EXPONENT_PATTERN if exponent else DECIMAL_PATTERN
    return _col(c).rlike(pattern)


def parse_double(c: ColumnOrName) -> Column:
    """Text to double: decimal or exponent notation, outer white space ignored; ``NaN``
    gives NaN; anything else (``Invalid``, ``-``, ``1,200``, NULL) gives NULL.

    Every listing passes through here, so a number is matched once and never rewritten:
    the cast ignores outer white space itself."""
    t = _col(c)
    return F.when(t.rlike(PADDED_NUMBER_PATTERN), t.try_cast(T.DoubleType())).when(
        t.rlike(PADDED_NAN_PATTERN), F.lit(float("nan"))
    )


def integer_part(c: ColumnOrName) -> Column:
    """Integer part of a stripped decimal text, as text ('-3.7' -> '-3',
    '.5' -> '0'). Only meaningful where ``is_decimal(c, exponent=False)``."""
    t = _col(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    return F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))


def parse_int32(c: ColumnOrName) -> Column:
    """Text to a 32-bit integer, truncating toward zero.

    After outer white space is removed, a decimal number (no exponent) keeps
    its integer part; the result is NULL for NULL, non-numbers (``Invalid``,
    ``NaN``) and values outside the signed 32-bit range. The integer part is
    taken textually, so long digit strings never lose precision on the way.
    """
    t = strip_white_space(c)
    return F.when(is_decimal(t, exponent=False), integer_part(t).try_cast(T.IntegerType()))


def fits_int32(c: ColumnOrName) -> Column:
    """True when a stripped decimal's integer part fits a signed 32-bit int."""
    return integer_part(c).try_cast(T.IntegerType()).isNotNull()


def number_label(c: ColumnOrName) -> Column:
    """A double written as the shortest decimal that reads back exactly, in
    plain notation with at least one digit after the point: 450.0 -> '450.0',
    3.7 -> '3.7', 1e16 -> '10000000000000000.0'.

    Spark prints doubles with scientific notation from 1e7 upwards, so the
    text is produced by a vectorised pandas UDF. It is meant for label columns
    over distinct values, not for every row of a large table.
    """
    return _format_plain(_col(c))


@F.pandas_udf(T.StringType())
def _format_plain(values):  # runs in Python workers
    import numpy as np

    def fmt(x):
        if x is None or (isinstance(x, float) and np.isnan(x)):
            return None if x is None else "NaN"
        return np.format_float_positional(float(x), unique=True, trim="0")

    return values.map(fmt)
