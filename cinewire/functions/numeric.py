"""Numeric column helpers shared by the ratings and news jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, as NumPy does.

    ``rint(x * 10**n) / 10**n`` is exactly NumPy's ``around``; Spark's
    ``round`` (half up) and ``bround`` (decimal half even on the printed
    value) both disagree with it on some binary fractions.
    """
    value = F.col(col) if isinstance(col, str) else col
    scale = F.lit(float(10 ** places))
    return F.rint(value * scale) / scale


def exact(col: Column) -> Column:
    """Widen an integral sum to decimal(38,0) so products cannot overflow."""
    return col.cast(T.DecimalType(38, 0))


def sample_stddev_from_sums(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from exact integer moments.

    ``var = (n*sum(x^2) - sum(x)^2) / (n*(n-1))``, with the numerator computed
    in decimal so the result does not depend on how rows were partitioned.
    Null when ``n < 2``.
    """
    numerator = exact(n) * exact(squares) - exact(total) * exact(total)
    denominator = exact(n) * (exact(n) - F.lit(1))
    return F.when(n >= 2, F.sqrt(numerator.cast("double") / denominator.cast("double")))


def mean_from_sums(total: Column, n: Column) -> Column:
    """``total / n`` as a double, null when ``n`` is zero."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))
