"""Date rules.

Extracts deliver dates as text.  A value counts as a date only when it is a
real calendar date written ``yyyy-MM-dd``; empty strings, ``00000000``,
impossible dates (``2023-02-29``) and other layouts (``20230115``,
``2023-6-5``) become null.  The layout check is a regular expression and the
calendar check is a ``try_cast`` to date (which rejects impossible days), so
parsing never fails a job and stays in generated code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

ISO_DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Reporting date used when none is given: the month a missing planned start
# falls back to.  Pinned so that products are reproducible; pass
# ``as_of=None`` to use the current date instead.
DEFAULT_AS_OF = dt.date(2024, 12, 1)

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_date(c: str | Column) -> Column:
    """A text value as a date if it is a real ``yyyy-MM-dd`` date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_LAYOUT), c.try_cast("date"))


def is_missing_text_date(c: str | Column) -> Column:
    """Null, empty, blanks only, or the ``00000000`` placeholder."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "") | (c == "00000000")


def is_bad_text_date(c: str | Column) -> Column:
    """Present (not missing) but not a valid ``yyyy-MM-dd`` date."""
    c = _col(c)
    return ~is_missing_text_date(c) & parse_text_date(c).isNull()


def with_parsed_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given columns to dates; columns already typed as dates pass through.

    All columns are parsed in one projection.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parsed = {}
    for name in columns:
        kind = types[name]
        if isinstance(kind, DateType):
            continue
        if isinstance(kind, StringType):
            parsed[name] = parse_text_date(name)
        elif isinstance(kind, TimestampType):
            parsed[name] = utc_date(name)
        else:
            parsed[name] = F.lit(None).cast("date")
    return df.withColumns(parsed) if parsed else df


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date as a column; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def month_start(c: str | Column, as_of: dt.date | str | None = DEFAULT_AS_OF) -> Column:
    """First day of the date's month, or of the reporting date's month if null."""
    return F.trunc(F.coalesce(_col(c), as_of_date(as_of)), "month")


def utc_midnight(c: str | Column) -> Column:
    """A date as the timestamp of its 00:00 UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("long") * 86400)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(c), "month")
