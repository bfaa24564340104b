"""Numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[\x00-\x20]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)[\x00-\x20]*+\z"


def decimal_number(name: str) -> Column:
    """Column ``name`` as a double, ignoring surrounding characters up to U+0020; null unless a finite decimal number."""
    number = F.regexp_extract(name, _DECIMAL, 1).try_cast("double")  # no match gives "", which is no number
    return F.when(F.abs(number) < float("inf"), number)
