"""Vector expressions: bfloat16 rounding and angular closeness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bfloat16_value(x: Column) -> Column:
    """Round one float to the nearest value with 8 significant bits, ties to even.

    With ``u = 2^(floor(log2|x|) - 7)`` (the spacing of bfloat16 values around x)
    the result is ``bround(x / u) * u``; both the division and the product are
    exact in double precision, so the only rounding is the intended one.
    """
    xd = x.cast("double")
    unit = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(xd))) - F.lit(7))
    rounded = F.bround(xd / unit, 0) * unit
    return (F.when(xd.isNull(), F.lit(None).cast("double"))
            .when((xd == 0) | F.isnan(xd) | (F.abs(xd) == float("inf")), xd)
            .otherwise(rounded)).cast("float")


def to_bfloat16(vector: Column) -> Column:
    """Round every element of a float array to bfloat16 precision."""
    return F.transform(vector, bfloat16_value)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays, in double precision.

    Arrays of different lengths raise an error instead of being padded.
    """
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(a) != F.size(b),
                  F.raise_error(F.lit("vectors of unequal length")).cast("double")).otherwise(total)


def norm(a: Column) -> Column:
    """Euclidean length of an array, in double precision."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def is_usable_vector(a: Column) -> Column:
    """True for a non-NULL vector with at least one non-zero element."""
    return a.isNotNull() & F.exists(a, lambda v: v != 0)


def closeness_from_cosine(cosine: Column) -> Column:
    """``1 / (1 + acos(c))`` with ``c`` clamped to [-1, 1].

    The clamp uses ``when`` so a NULL cosine stays NULL.
    """
    c = F.when(cosine > 1.0, F.lit(1.0)).when(cosine < -1.0, F.lit(-1.0)).otherwise(cosine)
    return F.lit(1.0) / (F.lit(1.0) + F.acos(c))


def angular_closeness(a: Column, b: Column) -> Column:
    """Closeness built on angular distance; NULL when either vector is NULL or zero."""
    na, nb = norm(a), norm(b)
    cosine = F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(dot(a, b) / (na * nb))
    return closeness_from_cosine(cosine)
