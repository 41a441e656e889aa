"""Date and time expressions: strict parsing, durations, ages and calendars."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text accepted by the clinical extracts:
# yyyy-MM-ddTHH:mm:ss, an optional fraction and an optional zone (Z or an
# offset such as +01:00 / +0100 / +01). Text without a zone is UTC.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?\z"

# Upper bounds (inclusive) and labels of the age bands.
AGE_BANDS = [(12, "0-12"), (17, "13-17"), (25, "18-25"), (35, "26-35"),
             (45, "36-45"), (60, "46-60"), (75, "61-75")]
OLDEST_BAND = "75+"

# Portuguese weekday names, Monday first.
WEEKDAYS_PT = ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]

DEFAULT_AS_OF = _dt.date(2025, 10, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of) -> Column:
    """A literal date for a ``date`` / ISO text argument (the report's 'today')."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"


def parse_iso_timestamp(c) -> Column:
    """Parse ISO date-time text to a timestamp; any other text gives NULL.

    The shape is checked first, so forms that a plain cast would also accept
    (a space instead of 'T', a bare date) are rejected; impossible dates such
    as 2019-02-30 fail the ``try_cast``. Text without a zone is read as UTC
    whatever the session time zone.
    """
    text = _col(c)
    zoned = F.when(text.rlike(ISO_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def duration_hours(start, stop) -> Column:
    """Fractional hours from start to stop; negative when stop precedes start."""
    micros = F.unix_micros(_col(stop)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def wait_minutes(booked, visit) -> Column:
    """Whole minutes between two dates: days times 1440, negative allowed."""
    return (F.datediff(_col(visit), _col(booked)).cast("bigint") * F.lit(1440))


def age_band_by_days(birth, as_of=DEFAULT_AS_OF) -> Column:
    """Age band from ``floor(days / 365)``; age 0 or less and NULL birth give NULL."""
    age = F.floor(F.datediff(as_of_date(as_of), _col(birth)) / F.lit(365))
    expr = F.when(age <= F.lit(0), F.lit(None).cast("string"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age <= F.lit(upper), F.lit(label))
    return expr.when(age.isNotNull(), F.lit(OLDEST_BAND))


def age_band_by_calendar(birth, as_of=DEFAULT_AS_OF) -> Column:
    """Age band from completed calendar years; age up to 12 (or negative) is
    ``0-12`` and a NULL birth falls through to ``75+``."""
    age = F.timestamp_diff("YEAR", _col(birth), as_of_date(as_of))
    expr = None
    for upper, label in AGE_BANDS:
        cond = age <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def weekday_pt(c) -> Column:
    """Portuguese weekday name of a date (Monday is Segunda)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_PT])
    return F.element_at(names, F.weekday(_col(c)) + F.lit(1))


def format_epoch_micros(c, missing: str = "N/A") -> Column:
    """Epoch microseconds as UTC text ``yyyy-MM-dd HH:mm:ss`` (fraction dropped);
    NULL gives ``missing``."""
    text = F.date_format(F.timestamp_micros(_col(c)), "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(text, F.lit(missing))
