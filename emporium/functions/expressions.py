"""Column expressions shared by the loads and the reports.

Everything here is a plain ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a warehouse date-time text field: ``YYYY-MM-DD HH:MM:SS``.
DATETIME_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text ('' exactly) becomes NULL; any other value is kept as given."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def strip_carriage_returns(c: str | Column) -> Column:
    """Removes every carriage return from a text value."""
    return F.regexp_replace(col(c), "\r", "")


def parse_datetime_text(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD HH:MM:SS`` text to ``timestamp_ntz``.

    The value must have exactly that layout and name a real calendar date and
    time; anything else (empty text, a zero date, 30 February, month 13, a bare
    year, prose, second 60) gives NULL instead of an error.
    """
    c = col(c)
    parts = [F.regexp_extract(c, DATETIME_TEXT_PATTERN, i).cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    well_formed = c.rlike(DATETIME_TEXT_PATTERN) & (second < 60)
    return F.when(
        well_formed,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Signed calendar days between the dates of two timestamps (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_label(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month as text ``YYYY-MM-01``."""
    return F.date_format(col(ts), "yyyy-MM-01")


def year_month(ts: str | Column) -> Column:
    """The ``YYYYMM`` period of a timestamp or date, as an integer."""
    ts = col(ts)
    return F.year(ts) * 100 + F.month(ts)


def period_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months between two ``YYYYMM`` periods (January 31 to February 1 is 1)."""
    later, earlier = col(later), col(earlier)
    return (
        (F.floor(later / 100) - F.floor(earlier / 100)) * 12 + (later % 100) - (earlier % 100)
    ).cast("int")


def months_between_calendar(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``."""
    return period_diff(year_month(later), year_month(earlier))


def _integer_units(c: Column, scale: int, shift: int) -> Column:
    """``c * 10**(shift)`` as an exact ``decimal(38,0)``, for a value of the given scale."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**shift).cast("decimal(38,0)")).cast(
        "decimal(38,0)"
    )


def round_half_up_ratio(
    numerator: str | Column,
    denominator: str | Column,
    places: int,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
) -> Column:
    """``numerator / denominator`` rounded once to ``places``, halves away from zero.

    Both inputs are exact (integers, or decimals with the given scales), and the
    rounding is of the exact quotient: the division is done in integers, so a
    quotient like 0.44995 never rounds twice. NULL when either input is NULL or
    the denominator is 0. Returns ``decimal(38, places)``.
    """
    num = col(numerator)
    den = col(denominator)
    # value * 10**places = A / B with A and B integers.
    a = _integer_units(num, numerator_scale, numerator_scale + denominator_scale + places)
    b = _integer_units(den, denominator_scale, denominator_scale + numerator_scale)
    abs_a, abs_b = F.abs(a), F.abs(b)
    top = abs_a * 2 + abs_b
    bottom = abs_b * 2
    units = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -units).otherwise(units)
    result = (signed.cast(f"decimal(38,{places})") / F.lit(10**places)).cast(
        f"decimal(38,{places})"
    )
    return F.when(b != 0, result)


def rounded_share(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part * 100 / whole`` as a percentage, rounded half away from zero."""
    return round_half_up_ratio(col(part) * F.lit(100), whole, places)


def key_text(*parts: str | Column) -> Column:
    """Key parts as text joined by ``|``; NULL when any part is NULL."""
    cols = [col(p).cast("string") for p in parts]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.concat_ws("|", *cols))


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points on a sphere, in kilometres; NULL if a coordinate is."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lng2)) - F.radians(col(lng1))
    h = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    # ``least`` skips NULLs, so a missing coordinate needs a test of its own.
    return F.when(h.isNotNull(), F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h))))
