"""Key validity and search predicates.

A key is *blank* when it is empty or made only of characters up to U+0020
(space, tab and the other control characters).  That is the rule of Java's
``String.trim``; Spark's ``trim`` strips spaces only, so a regular expression
is used instead.  Keys are never trimmed or case-folded for matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020 makes a value present.
PRESENT_PATTERN = r"[^\x00-\x20]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the value holds at least one character above U+0020."""
    return F.coalesce(_col(c).rlike(PRESENT_PATTERN), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace/control-only values."""
    return ~present(c)


def missing_keys(*names: str) -> Column:
    """Array of the names whose column is blank, in the given order."""
    marks = F.array(*[F.when(is_blank(n), F.lit(n)) for n in names])
    return F.filter(marks, lambda x: x.isNotNull())


def contains_ignore_case(c: str | Column, term: str | Column) -> Column:
    """Literal, case-insensitive substring test (no wildcards, no accent folding)."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.upper(_col(c)).contains(F.upper(t))
