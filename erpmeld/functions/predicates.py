"""Row filters of the material and order extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Old material numbers (MARA.BISMT) that mark a retired material record.
# Compared exactly: case-sensitive and untrimmed.
RETIRED_OLD_NUMBERS = ("ARCHIVE", "DUPLICATE", "RENUMBERED")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_live_old_number(c: str | Column = "BISMT") -> Column:
    """Old material number is null or not one of the retirement markers."""
    c = _col(c)
    return c.isNull() | ~c.isin(*RETIRED_OLD_NUMBERS)


def not_deleted(c: str | Column = "LVORM", blank_is_active: bool = False) -> Column:
    """Deletion flag unset.

    Strict (default): only null counts as active.  With ``blank_is_active``,
    an empty flag or one made only of spaces also counts as active; a tab
    does not.
    """
    c = _col(c)
    if blank_is_active:
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def all_present(*cols: str) -> Column:
    """Every given column is non-null."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond


def is_blank_or_null(c: str | Column) -> Column:
    """Null, empty, or spaces only."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")
