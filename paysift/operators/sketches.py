"""Cheap estimates for monitoring: distinct users, amount quantiles and heavy
hitters.  All are mergeable aggregates (HyperLogLog++, the
Greenwald-Khanna-style quantile summary of ``percentile_approx``, plain counts),
so every task reduces its share before the shuffle and no group is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.timeparts import SIX_HOURS
from paysift.operators.windows import WINDOW_COLUMNS, timed

# Relative standard deviation asked of the HyperLogLog++ sketch.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(stored: DataFrame, duration=SIX_HOURS, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (timed(stored, duration).groupBy(*WINDOW_COLUMNS)
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def amount_quantiles(stored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = stored.where(F.col("merchant_category").isNotNull()
                        & F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("merchant_category", "rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitters(stored: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of the rows with a user.

    Counting per user is already a map-side combined aggregate, so the counts
    are exact; the total is one scalar aggregate read back as a literal.
    """
    with_user = stored.where(F.col("user_id").isNotNull())
    total = with_user.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("rows") >= F.lit(share * total))
            .select("user_id", F.col("rows").cast("double").alias("rows_estimate")))
