"""Column expressions shared by the operators."""

from menuscope.functions.numbers import (
    DECIMAL_PATTERN,
    DECIMAL_OR_EXPONENT_PATTERN,
    is_decimal,
    number_label,
    parse_double,
    parse_int32,
    strip_white_space,
)
from menuscope.functions.text import split_list, trim_spaces

__all__ = [
    "DECIMAL_PATTERN",
    "DECIMAL_OR_EXPONENT_PATTERN",
    "is_decimal",
    "number_label",
    "parse_double",
    "parse_int32",
    "split_list",
    "strip_white_space",
    "trim_spaces",
]
