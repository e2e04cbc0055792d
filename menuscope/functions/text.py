"""Text expressions: trimming and splitting of packed list fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from menuscope.functions.numbers import ColumnOrName, _col


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and line breaks stay.

    ``F.trim`` with an explicit trim string is used so that other white space
    is never touched. NULL stays NULL.
    """
    return F.trim(_col(c), F.lit(" "))


def split_list(c: ColumnOrName, separator: str = ",") -> Column:
    """Split a packed list on a literal separator.

    Every piece between separators is kept, including padding and empty pieces:
    ``'a, b,,'`` gives ``['a', ' b', '', '']``, ``''`` gives ``['']`` and NULL
    gives NULL. The separator is a plain string, not a pattern.
    """
    import re

    return F.split(_col(c), re.escape(separator), -1)
