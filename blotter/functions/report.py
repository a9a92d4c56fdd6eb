"""Printable report lines as column expressions.

Each line is built inside Spark (``format_string``/``concat``), so a report of any
size is rendered by the executors and can be written as text; nothing is formatted
row by row on the driver. ``format_string`` rounds half up on the exact binary
value of a double (Java's formatter), and a NULL number prints as ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def fixed(c: Column, digits: int) -> Column:
    """A number with exactly ``digits`` decimals, or ``NULL``."""
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.format_string(f"%.{digits}f", c))


def closure_line(year: Column, area: Column, rate: Column, rank: Column) -> Column:
    """``Year: 2015, Area: Central Quay, Rate: 31.25%, Ranking: 1``."""
    return F.concat(F.lit("Year: "), _text(year), F.lit(", Area: "), _text(area),
                    F.lit(", Rate: "), _text(rate), F.lit("%, Ranking: "), _text(rank))


def division_distance_line(division: Column, km: Column, count: Column) -> Column:
    """``CENTRAL QUAY 2.360 576``: division, mean km to 3 decimals, incidents."""
    return F.concat_ws(" ", _text(division), fixed(km, 3), _text(count))


def band_line(group: Column, count: Column) -> Column:
    """``adult: 1095``."""
    return F.concat(_text(group), F.lit(": "), _text(count))


def income_line(zip_code: Column, amount: Column) -> Column:
    """``Zip Code 00001: $12364.11 per person``."""
    return F.concat(F.lit("Zip Code "), _text(zip_code), F.lit(": $"), _text(amount), F.lit(" per person"))
