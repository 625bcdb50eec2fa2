"""The screening rules and report arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default rule parameters: amounts strictly above 5000 are high value; a
# different location within ten minutes of the anchor is impossible.
HIGH_VALUE_THRESHOLD = 5000.0
LOCATION_WINDOW = "10 minutes"

NORMAL = "NORMAL"
FRAUD = "FRAUD"


def high_value(amount: Column, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Amount strictly above the threshold; null and NaN never fire.

    Spark orders NaN above every number, so NaN must be excluded explicitly.
    """
    return F.coalesce((amount > F.lit(float(threshold))) & ~F.isnan(amount), F.lit(False))


def is_validated(flag: Column) -> Column:
    """Flag exactly ``NORMAL``; null is not validated."""
    return F.coalesce(flag == F.lit(NORMAL), F.lit(False))


def is_fraud(flag: Column) -> Column:
    """Any flag other than exactly ``NORMAL``, null included."""
    return ~is_validated(flag)


def clean_amount(amount: Column) -> Column:
    """Amount for money sums: null and NaN contribute nothing."""
    return F.when(~F.isnan(amount), amount)


def money_sum(amount: Column) -> Column:
    return F.coalesce(F.sum(clean_amount(amount)), F.lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """100 * part / total rounded half-to-even to two decimals, computed on the
    exact ratio with integer arithmetic; 0.0 when the total is 0."""
    scaled = part.cast("long") * F.lit(10_000)
    t = total.cast("long")
    r = F.pmod(scaled, t)
    q = ((scaled - r) / t).cast("long")
    rounded = (F.when(r * 2 > t, q + 1)
               .when((r * 2 == t) & (F.pmod(q, F.lit(2)) == 1), q + 1)
               .otherwise(q))
    return F.when(t > 0, rounded / F.lit(100.0)).otherwise(F.lit(0.0))
