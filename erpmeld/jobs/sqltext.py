"""Fragments for the SQL statements kept beside the jobs (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Sequence

from erpmeld.functions.dates import DEFAULT_AS_OF
from erpmeld.functions.predicates import RETIRED_OLD_NUMBERS

AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
RETIRED_SQL = ", ".join(f"'{v}'" for v in RETIRED_OLD_NUMBERS)


def text_date(col: str) -> str:
    """A text column as a date if it is a real yyyy-MM-dd date, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({col} AS DATE) END"
    )


def nulls_last(cols: Sequence[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def live_old_number(col: str = "BISMT") -> str:
    return f"({col} IS NULL OR {col} NOT IN ({RETIRED_SQL}))"
