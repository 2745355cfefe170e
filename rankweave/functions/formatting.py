"""Decimal text for doubles, as the ranking output writes them.

The text is the shortest digit string that reads back as the same double,
with at least one digit after the point.  Magnitudes in ``[1e-3, 1e7)`` are
written plainly (``0.02907545454545455``); others as mantissa, ``E`` and
exponent (``9.5E-4``, ``1.2E7``).  The digits are found JVM-side by
formatting with 15, 16 and 17 significant digits and keeping the first that
round-trips; trailing zeros are then dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _significant(x: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits - 1}E", x)


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double column."""
    ax = F.abs(x)
    sci = None
    for digits in (15, 16):
        candidate = _significant(ax, digits)
        cond = candidate.cast("double") == ax
        sci = F.when(cond, candidate) if sci is None else sci.when(cond, candidate)
    sci = sci.otherwise(_significant(ax, 17))

    mantissa = F.substring_index(sci, "E", 1)
    exponent = F.substring_index(sci, "E", -1).cast("int")
    raw_digits = F.regexp_replace(mantissa, r"\.", "")
    digits = F.regexp_replace(raw_digits, r"(?<=.)0+$", "")
    n_digits = F.length(digits)

    # plain notation for 1e-3 <= |x| < 1e7
    int_len = exponent + 1
    int_part = F.rpad(digits.substr(F.lit(1), int_len), int_len, F.lit("0"))
    frac_after = F.when(n_digits > int_len, digits.substr(int_len + 1, n_digits)).otherwise(F.lit("0"))
    plain_big = F.concat(int_part, F.lit("."), frac_after)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, plain_big).otherwise(plain_small)

    # computerised scientific notation otherwise
    frac_sci = F.when(n_digits > 1, digits.substr(F.lit(2), n_digits)).otherwise(F.lit("0"))
    scientific = F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), frac_sci, F.lit("E"), exponent.cast("string"))

    body = F.when((ax >= 1e-3) & (ax < 1e7), plain).otherwise(scientific)
    signed = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body)
    # zero, NaN and infinities read the same in Spark's own cast
    special = F.isnan(x) | (ax == float("inf")) | (x == 0)
    return F.when(special, x.cast("string")).otherwise(signed)
