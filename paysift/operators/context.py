"""What a user had done before each of their transactions.

A window over all rows of a user would put a busy one into a single task.  Here
time is cut into short cells.  What happened in a cell is one summary, and only
summaries are put in order for each user.  Rows meet just those cells that their
spans cut through: a row is also sent, moved ahead by each span, to the cell in
which it falls out of that span.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.rules import clean_amount
from paysift.functions.timeparts import duration_us
from paysift.session import materialize

# Divides every span.
CELL_US = 60_000_000
HOUR = duration_us("1 hour")
DAY = duration_us("1 day")


def _summed(*parts: Column) -> Column:
    return reduce(add, [F.coalesce(p, F.lit(0)) for p in parts])


def transaction_context(rows: DataFrame) -> DataFrame:
    """For each transaction, its user's transactions before it: how many in the
    last hour and day, the money of that day, the seconds since the latest one,
    and how many were at the same location, at any time.

    ``rows`` holds each ``txn_id`` once.  Only strictly earlier times count as
    before; both ends of a span belong to it.  Rows without a user or a time have
    no context and are left out; without a location, ``same_location_count`` is null.
    """
    at = F.unix_micros("timestamp")
    own = materialize(
        rows.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("txn_id", "user_id", "timestamp", "fraud_flag", "location", at.alias("at"),
                clean_amount(F.col("amount")).alias("amount")), "transaction-context")
    cell = F.col("at") - F.pmod("at", F.lit(CELL_US))

    places = (own.groupBy("user_id", cell.alias("cell"), "location")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.max("at").alias("last")))
    cells = places.groupBy("user_id", "cell").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"),
                                                  F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("cell")
    # Cells that a span holds in full, wherever in its own cell the row is.
    full_hour, full_day = (by_time.rangeBetween(CELL_US - span, -CELL_US) for span in (HOUR, DAY))
    cells = cells.select("user_id", "cell", F.sum("n").over(full_hour).alias("hour_cells"),
                         F.sum("n").over(full_day).alias("day_cells"), F.sum("amount").over(full_day).alias("amount_cells"),
                         F.max("last").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("last_cells"))
    by_place = Window.partitionBy("user_id", "location").orderBy("cell").rangeBetween(Window.unboundedPreceding, -1)
    places = places.where("location IS NOT NULL").select("user_id", "cell", "location", F.sum("n").over(by_place).alias("place_cells"))

    moved = (own.withColumn("span", F.explode(F.array(*map(F.lit, (0, HOUR, DAY)))))
             .withColumn("at", F.col("at") + F.col("span")).withColumn("cell", cell))
    inside = Window.partitionBy("user_id", "cell")
    before = inside.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # Moved rows at or after a row are still in its span.
    since = inside.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("user_id", "cell", "location").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def of(span: int, value: Column) -> Column:
        return F.when(F.col("span") == span, value)

    one, amount = F.lit(1), F.col("amount")
    met = moved.select(
        "txn_id", "user_id", "timestamp", "fraud_flag", "location", "at", "cell", "span",
        F.count(of(0, one)).over(before).alias("own_n"), F.sum(of(0, amount)).over(before).alias("own_amount"),
        F.max(of(0, F.col("at"))).over(before).alias("own_last"),
        F.count(of(HOUR, one)).over(since).alias("hour_n"), F.count(of(DAY, one)).over(since).alias("day_n"),
        F.sum(of(DAY, amount)).over(since).alias("day_amount"), F.count(of(0, one)).over(same).alias("place_n"))
    return (met.where("span = 0").join(cells, ["user_id", "cell"]).join(places, ["user_id", "cell", "location"], "left")
            .select("txn_id", "user_id", "timestamp", "fraud_flag",
                    _summed(F.col("own_n"), F.col("hour_cells"), F.col("hour_n")).alias("hour_count"),
                    _summed(F.col("own_n"), F.col("day_cells"), F.col("day_n")).alias("day_count"),
                    _summed(F.col("own_amount"), F.col("amount_cells"), F.col("day_amount")).alias("day_amount"),
                    ((F.col("at") - F.coalesce("own_last", "last_cells")) / F.lit(1e6)).alias("seconds_since_previous"),
                    F.when(F.col("location").isNotNull(), _summed(F.col("place_n"), F.col("place_cells")))
                    .alias("same_location_count")))
