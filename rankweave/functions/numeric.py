"""Fixed-point arithmetic of the compat ranking mode.

Global sums (dangling mass, total mass, rank change) are accumulated as
integer counters: each row contributes ``q(x) = min(floor(x * S), 2^31 - 1)``
and the sum is divided by ``S`` afterwards.  ``S`` is ``100 * 10^k`` with
``k`` the number of decimal digits of the node count ``N``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647


def scale_for_count(n: int) -> int:
    """``S`` for a node count ``n``: 1,000 for 1-9 lines, 10,000 for 10-99,
    and 0 for an empty input."""
    if n <= 0:
        return 0
    return 100 * 10 ** len(str(n))


def scale_for_count_col(n: Column) -> Column:
    """Column form of :func:`scale_for_count`."""
    digits = F.length(n.cast("string"))
    return F.when(n > 0, (F.lit(100) * F.pow(F.lit(10), digits)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def truncated(x: Column, scale) -> Column:
    """``q(x)``: the truncating, saturating int conversion of ``x * S``.

    The product is clamped before ``floor`` so that huge (diverging) ranks
    saturate instead of overflowing a long."""
    scaled = x * F.lit(float(scale)) if not isinstance(scale, Column) else x * scale.cast("double")
    return F.floor(F.least(scaled, F.lit(float(INT_MAX)))).cast("bigint")
