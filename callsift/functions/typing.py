"""Typing expressions for call fields: dates, ISO weeks, call timestamps, integers, phones.

Each function takes already trimmed text (see ``callsift.functions.text``) and returns a
typed ``Column``; invalid input becomes NULL instead of failing the job. All of them are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.text import _col

# Date layouts tried in order; the first that matches the whole value and names a
# real calendar date wins. Each has a regex guard because the lenient datetime parser
# also accepts, say, a three-digit month.
_MONTH_FIRST_LAYOUTS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$", "yyyy-M-d H:mm:ss"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
)
_DAY_FIRST_LAYOUTS = _MONTH_FIRST_LAYOUTS[:3] + ((r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),)

# H:mm, H:mm:ss or H:mm:ss.f (1-9 fraction digits); hour 0-23, minute and second 0-59.
_TIME = r"^([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?$"

# A plain integer that always fits in 64 bits.
_PLAIN_INT = r"^[+-]?\d{1,18}$"

# A decimal number: optional sign, digits with optional fraction, optional exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_call_date(c: Column | str, dayfirst: bool = False) -> Column:
    """Parse a call date per row; anything that is not a real date is NULL.

    Layouts: yyyy-M-d, yyyy-M-d H:mm:ss (time dropped), yyyy/M/d, then M/d/yyyy, or
    d/M/yyyy when ``dayfirst``.
    """
    c = _col(c)
    layouts = _DAY_FIRST_LAYOUTS if dayfirst else _MONTH_FIRST_LAYOUTS
    return F.coalesce(
        *[F.when(c.rlike(guard), F.try_to_date(c, fmt)) for guard, fmt in layouts]
    )


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (1-53) of a date, without its year."""
    return F.weekofyear(_col(d)).cast("int")


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-based year of a date (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def valid_time(t: Column | str) -> Column:
    """True when the text is a clock time the call timestamp accepts."""
    return _col(t).rlike(_TIME)


def call_timestamp(d: Column | str, t: Column | str) -> Column:
    """Zone-less timestamp from a parsed date and a time text.

    A NULL time means midnight; an invalid time or a NULL date gives NULL. Fractions
    are kept to microseconds, extra digits truncated. One regex validates the text;
    the parts are then taken with ``split``.
    """
    d, t = _col(d), _col(t)
    parts = F.split(t, ":")
    hours = F.try_element_at(parts, F.lit(1)).cast("int")
    minutes = F.try_element_at(parts, F.lit(2)).cast("int")
    # 'ss' or 'ss.ffffff…': keep at most 'ss.ffffff' (truncation, not rounding).
    seconds = F.coalesce(F.substring(F.try_element_at(parts, F.lit(3)), 1, 9), F.lit("0")).cast("decimal(8,6)")
    midnight = d.cast("timestamp_ntz")
    offset = F.make_dt_interval(F.lit(0), hours, minutes, seconds)
    return (
        F.when(d.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(t.isNull(), midnight)
        .when(valid_time(t), midnight + offset)
    )


def clock_micros(t: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, whatever the session's time zone."""
    t = _col(t)
    minutes = (F.unix_date(t.cast("date")).cast("bigint") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def to_int64(c: Column | str) -> Column:
    """Exact 64-bit integer from decimal text; fractions, junk and overflow are NULL.

    '007' is 7, '12.0' is 12, '1e3' is 1000 and '9007199254740993' stays exact, while
    '12.5', '1.00000000000000000001e0', 'inf', '12d' and '9223372036854775808' are NULL.
    """
    c = _col(c)
    exact = c.try_cast("decimal(38,18)")
    # Digits beyond the decimal's scale are rounded away, so the place of the last digit other
    # than 0 is found in the text: the exponent must bring it to the left of the point.
    units = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    fraction = F.rtrim(F.regexp_extract(c, r"\.([0-9]*)", 1), F.lit("0"))
    place = F.when(fraction != "", F.length(fraction)).otherwise(F.length(F.rtrim(units, F.lit("0"))) - F.length(units))
    exponent = F.coalesce(F.regexp_extract(c, r"[eE]([+-]?[0-9]+)$", 1).try_cast("double"), F.lit(0.0))
    whole = (place <= exponent) | ~c.rlike(r"^[^eE]*[1-9]")
    # Plain integers of up to 18 digits always fit: cast them directly.
    return F.when(c.rlike(_PLAIN_INT), c.try_cast("bigint")).when(
        c.rlike(_NUMBER) & whole, exact.try_cast("bigint")
    )


def phone_digits(c: Column | str) -> Column:
    """Keep every Unicode decimal digit in order; NULL when none is left."""
    return F.nullif(F.regexp_replace(_col(c), r"\P{Nd}+", ""), F.lit(""))
