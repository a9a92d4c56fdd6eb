"""Column expressions that turn raw text fields into typed values.

Every raw field arrives as text, so parsing happens once, at the boundary,
with expressions that never raise: a value that does not have the expected
form becomes NULL instead of failing the job. All of them run inside the JVM
(regular expressions, ``try_cast`` and ``try_to_timestamp``), so they stay in
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report and occurrence timestamps: month/day/four-digit year, a space, then a
# 12-hour clock with seconds and an AM/PM marker. Leading zeros are optional.
US_DATETIME_REGEX = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$"
US_DATETIME_FORMAT = "M/d/yyyy h:mm:ss a"

# Whole numbers: an optional sign and digits, surrounding white space allowed.
INTEGER_REGEX = r"^\s*([+-]?\d+)\s*$"

# Decimal numbers: optional sign, digits with an optional fraction, or a bare
# fraction, then an optional exponent; surrounding white space allowed.
DECIMAL_REGEX = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_timestamp(c: Column | str) -> Column:
    """Timestamp of ``M/d/yyyy h:mm:ss AM`` text; NULL for any other or impossible text."""
    c = _col(c)
    return F.when(c.rlike(US_DATETIME_REGEX), F.try_to_timestamp(c, F.lit(US_DATETIME_FORMAT)))


def us_date(c: Column | str) -> Column:
    """Calendar date of ``M/d/yyyy h:mm:ss AM`` text; NULL when it is not a real date."""
    return F.to_date(us_timestamp(c))


def integer_text(c: Column | str, sql_type: str = "int") -> Column:
    """Whole-number text as a number, else NULL (``'25.0'``, ``'X'`` and ``''`` give NULL)."""
    return F.regexp_extract(_col(c), INTEGER_REGEX, 1).try_cast(sql_type)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a whole number; NULL input gives False."""
    return F.coalesce(_col(c).rlike(INTEGER_REGEX), F.lit(False))


def decimal_text(c: Column | str) -> Column:
    """Decimal-number text as a double; NULL for anything else, ``NaN`` and ``Infinity`` included."""
    return F.regexp_extract(_col(c), DECIMAL_REGEX, 1).try_cast("double")


def currency_amount(c: Column | str) -> Column:
    """Money text such as ``$62,417`` as a double: every ``$`` and ``,`` removed, then :func:`decimal_text`."""
    return decimal_text(F.regexp_replace(_col(c), r"[$,]", ""))


def nonzero(c: Column) -> Column:
    """The value itself unless it is NULL or zero; zero marks an unknown coordinate."""
    return F.when(c != 0, c)


def coordinate(c: Column | str) -> Column:
    """A latitude or longitude in degrees; NULL when unparseable or 0."""
    return nonzero(decimal_text(c))


def clock_time(c: Column | str) -> Column:
    """``HHMM`` time of day as an int when it is 0..2359 with minutes below 60, else NULL."""
    v = integer_text(c)
    return F.when((v >= 0) & (v <= 2359) & (v % 100 < 60), v)
