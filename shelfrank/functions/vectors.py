"""Array-column arithmetic for latent-factor vectors, kept inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(c: str | Column, dims: int) -> Column:
    """Non-null, exactly ``dims`` long, and no element null or NaN."""
    v = _col(c)
    return (v.isNotNull() & (F.size(v) == dims)
            & ~F.exists(v, lambda x: x.isNull() | F.isnan(x)))


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element-wise products of two equal-length arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, x: acc + x)


def norm(a: str | Column) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(F.transform(_col(a), lambda x: x * x),
                              F.lit(0.0), lambda acc, x: acc + x))


def as_doubles(a: str | Column) -> Column:
    """Widen a float or numeric array to doubles."""
    return _col(a).cast("array<double>")
