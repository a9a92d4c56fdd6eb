"""Great-circle distance as one native column expression (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the haversine formula.
EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), d = 2R · atan2(√a, √(1−a)).
    ``a`` is clamped to [0, 1] against rounding. The clamp has no branches, so
    code generation evaluates ``a`` once: ``least``/``greatest`` would turn a
    NULL into a bound, so ``a * 0`` (NULL for a NULL input, else zero) is added
    to carry a missing coordinate through as NULL.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    c = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)) + a * F.lit(0.0)
    return F.lit(2 * radius_m) * F.atan2(F.sqrt(c), F.sqrt(F.lit(1.0) - c))
