"""Rounding and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (Spark's `round`, not banker's `bround`)."""
    return F.round(c, places)


def rate(numerator, denominator, places: int = 4) -> Column:
    """numerator / denominator rounded to `places`; NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


# Exact sums and means for reporting. Each value is split into its whole part
# and its fraction in millionths, and both are summed as 64-bit integers:
# integer addition does not depend on the order rows arrive in, so the result is
# the same however the rows are split across tasks, and it runs at the speed of
# a plain numeric sum. The parts are combined and rounded once per group.
# Groups with infinite, NaN or huge values, or whose sums outgrow 64 bits, are
# summed as doubles instead.
MICROS = 1_000_000
EXACT_BELOW = 1e15


def _round_once(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator of whole decimals, rounded half away from zero in one step."""
    twice = F.abs(numerator) * F.lit(2 * 10 ** places).cast("decimal(6,0)") + denominator
    divisor = denominator * F.lit(2).cast("decimal(1,0)")
    rounded = ((twice - twice % divisor) / divisor).cast("double") / float(10 ** places)
    return F.when(numerator < 0, -rounded).otherwise(rounded)


def _parts(n: Column, whole: Column, fraction: Column, inexact: Column, total: Column) -> Column:
    overflown = (n > 0) & (whole.isNull() | fraction.isNull())
    return F.struct(n.alias("n"), whole.alias("whole"), fraction.alias("fraction"),
                    (inexact | overflown).alias("inexact"), total.alias("total"))


def exact_parts(c) -> Column:
    """Aggregate of a group's values from which `exact_value` gives their sum or mean."""
    d = (F.col(c) if isinstance(c, str) else c).cast("double")
    exact = F.abs(d) < EXACT_BELOW
    whole = F.when(exact, F.floor(d))
    # The fraction is in [0, 1), so adding one half and truncating rounds it
    # half up in plain double arithmetic.
    fraction = F.when(exact, ((d - F.floor(d)) * MICROS + 0.5).cast("bigint"))
    return _parts(F.count(d), F.try_sum(whole), F.try_sum(fraction), F.count(F.when(~exact, 1)) > 0, F.sum(d))


def merged_parts(c: str) -> Column:
    """Aggregate of stored `exact_parts`, equal to the parts of all their values together."""
    return _parts(F.sum(f"{c}.n"), F.try_sum(f"{c}.whole"), F.try_sum(f"{c}.fraction"),
                  F.bool_or(f"{c}.inexact"), F.sum(f"{c}.total"))


def exact_value(parts: Column, places: int = 2, mean: bool = False, divisor: int = 1) -> Column:
    """Sum or mean (divided by `divisor`) of the values behind `exact_parts`, rounded once; NULL without values."""
    n = parts["n"]
    micros = (parts["whole"].cast("decimal(20,0)") * F.lit(MICROS).cast("decimal(7,0)")
              + parts["fraction"].cast("decimal(20,0)")).cast("decimal(27,0)")
    scale = F.lit(MICROS * divisor).cast("decimal(14,0)")
    denominator = (n.cast("decimal(13,0)") * scale if mean else scale).cast("decimal(27,0)")
    double_value = (parts["total"] / n if mean else parts["total"]) / F.lit(float(divisor))
    return F.when(n > 0, F.when(parts["inexact"], F.round(double_value, places))
                  .otherwise(_round_once(micros, denominator, places)))


def exact_sum(c, places: int = 2, divisor: int = 1) -> Column:
    """Sum (divided by `divisor`) rounded half away from zero, independent of row order."""
    return exact_value(exact_parts(c), places, divisor=divisor)


def exact_avg(c, places: int = 2) -> Column:
    """Mean of the non-NULL values rounded half away from zero, independent of row order."""
    return exact_value(exact_parts(c), places, mean=True)
