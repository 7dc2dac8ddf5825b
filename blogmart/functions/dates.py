"""Reading the free-text dates of the exports as UTC times.

Posts and comments carry their time as text in one of three shapes:

* ``space``: ``YYYY-MM-DD HH:MM:SS``
* ``iso``:   ``YYYY-MM-DDTHH:MM:SSZ``
* ``us``:    ``MM/DD/YYYY HH:MM``

A text is a time only when it has exactly one of these shapes (no trimming)
and names a real calendar instant.  Everything here is a native column
expression, so it stays inside whole-stage code generation, and none of it
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted date shapes.
SPACE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
US_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"

# Start and length of year, month, day, hour, minute and (where present) second.
# A text of one of these shapes has them at fixed places.
_YEAR_FIRST = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
_MONTH_FIRST = ((7, 4), (1, 2), (4, 2), (12, 2), (15, 2))

_MICROS_PER_DAY = 86_400_000_000


def _make(text: Column, pattern: str, parts: tuple[tuple[int, int], ...], ntz: bool) -> Column:
    y, mo, d, h, mi, *rest = (F.substring(text, start, length).try_cast("int") for start, length in parts)
    sec = rest[0] if rest else F.lit(0)
    valid = text.rlike(pattern) & (h < 24) & (mi < 60) & (sec < 60)
    if ntz:
        ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, sec.cast("decimal(8,6)"))
    else:
        ts = F.try_make_timestamp(y, mo, d, h, mi, sec.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(valid, ts)


def _parse(text: Column, ntz: bool) -> Column:
    return F.coalesce(
        _make(text, SPACE_PATTERN, _YEAR_FIRST, ntz),
        _make(text, ISO_PATTERN, _YEAR_FIRST, ntz),
        _make(text, US_PATTERN, _MONTH_FIRST, ntz),
    )


def blog_time(text: Column) -> Column:
    """The instant a date text names, read as UTC; NULL when unreadable."""
    return _parse(text, ntz=False)


def blog_wall_time(text: Column) -> Column:
    """The same instant as a UTC wall-clock ``TIMESTAMP_NTZ``.

    Calendar parts (day, hour, weekday, month) taken from it are UTC parts
    whatever the session time zone is.
    """
    return _parse(text, ntz=True)


def blog_time_format(text: Column) -> Column:
    """'space', 'iso' or 'us' for a readable date text, NULL otherwise."""
    return (F.when(_make(text, SPACE_PATTERN, _YEAR_FIRST, True).isNotNull(), F.lit("space"))
            .when(_make(text, ISO_PATTERN, _YEAR_FIRST, True).isNotNull(), F.lit("iso"))
            .when(_make(text, US_PATTERN, _MONTH_FIRST, True).isNotNull(), F.lit("us")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a ``TIMESTAMP`` instant, independent of session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(wall: Column) -> Column:
    """'YYYY-MM' of a UTC wall-clock time."""
    return F.date_format(wall, "yyyy-MM")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of an instant, with microsecond fraction."""
    return F.unix_micros(ts) / 1_000_000
