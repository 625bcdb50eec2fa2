"""Cases for review: bursts of a user's transactions with short gaps between them.

Sorting all rows of a user would put a busy one into a single task.  Here time is
first cut into cells no longer than the gap.  Rows in one cell always belong
together, so each cell shrinks to a summary inside the tasks that read it, and
only summaries are put in order.  A user has at most one cell for each ``gap`` of
the time covered, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.rules import clean_amount
from paysift.functions.timeparts import duration_us


def cases(rows: DataFrame, gap="10 minutes") -> DataFrame:
    """Group each user's rows into cases: a row at most ``gap`` after the one
    before it belongs to the same case, a later one starts a new case.

    ``rows`` needs ``user_id``, ``timestamp``, ``amount`` and ``location``.  Rows
    without a user or a time belong to no case.
    """
    gap_us = duration_us(gap)
    us = F.unix_micros("timestamp")
    # Both ends of a cell are in it, so it spans exactly the gap.
    cell = us - F.pmod(us, F.lit(gap_us + 1))
    # One summary for each location in a cell, as cases count their locations.
    cells = (rows.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("user_id", cell.alias("cell"), "location")
             .agg(F.min(us).alias("first"), F.max(us).alias("last"), F.count(F.lit(1)).alias("n"),
                  F.sum(clean_amount(F.col("amount"))).alias("amount")))
    same = Window.partitionBy("user_id").orderBy("cell")
    before = F.max("last").over(same.rangeBetween(Window.unboundedPreceding, -1))
    first = F.min("first").over(same.rangeBetween(0, 0))
    starts = cells.withColumn("start", F.when(before.isNull() | (first - before > gap_us), first))
    return (starts.withColumn("start", F.max("start").over(same.rangeBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "start")
            .agg(F.max("last").alias("end"), F.sum("n").alias("transactions"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
                 F.countDistinct("location").alias("locations"))
            .select("user_id", F.timestamp_micros("start").alias("case_start"), F.timestamp_micros("end").alias("case_end"),
                    "transactions", "amount_sum", "locations"))
