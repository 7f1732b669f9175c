"""Net Promoter Score arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nps_weight(score: Column) -> Column:
    """+1 for a promoter (score >= 9), -1 for a detractor (<= 6), else 0.

    Out-of-range scores are weighed like any other (11 promotes, -1 detracts)
    and a NULL score weighs 0.
    """
    return F.when(score >= 9, F.lit(1)).when(score <= 6, F.lit(-1)).otherwise(F.lit(0))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to one
    decimal, computed from the exact integer quotient.

    Doing the division in floating point first can round 28.75 down to 28.7; here
    ``round(1000 * n / d)`` is found with integer arithmetic only:
    ``floor((2000 * |n| + d) / (2 * d))``.
    """
    num = F.abs(numerator.cast("long")) * F.lit(2000) + denominator.cast("long")
    den = denominator.cast("long") * F.lit(2)
    tenths = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.signum(numerator).cast("long") * tenths
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast("double")) \
        .when(signed == 0, F.lit(0.0)) \
        .otherwise(signed.cast("double") / F.lit(10.0))
