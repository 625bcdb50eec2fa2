"""Re-running the screening rules over stored history and over the topic.

Stored history is scored one row per transaction (the copy the de-duplication
keeps) with a user and an event time, in (timestamp, txn_id) order per user.
Topic transactions are the valid decoded records, each record its own
transaction.  Variants: explanations of each verdict, a rule breakdown, a
parameter sweep, drift against the stored verdicts, the documented
"previous transaction" reading of the location rule, and arrival-order
scoring as a live stream sees the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import FRAUD, HIGH_VALUE_THRESHOLD, LOCATION_WINDOW, NORMAL, high_value
from paysift.functions.timeparts import seconds_between
from paysift.operators import topic, windows
from paysift.operators.scoring import score
from paysift.operators.stored import dedup_stored
from paysift.sources.tables import stored_table, topic_records

SCORED_COLUMNS = ["txn_id", "user_id", "timestamp", "merchant_category", "amount", "location",
                  "is_high_value", "is_impossible_location", "fraud_flag"]

# Grid of the rule parameter sweep: amount thresholds and time bounds (s).
SWEEP_THRESHOLDS = (3000.0, 5000.0, 7000.0)
SWEEP_WITHIN_SECONDS = (300, 600, 1800)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions to re-score, with their stored verdict kept aside."""
    return (dedup_stored(stored_table(spark, data_dir))
            .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("txn_id", "user_id", "timestamp", "merchant_category", "amount", "location",
                    F.col("fraud_flag").alias("stored_flag")))


def rescored(spark: SparkSession, data_dir: str, threshold=HIGH_VALUE_THRESHOLD,
             within=LOCATION_WINDOW) -> DataFrame:
    return score(stored_history(spark, data_dir), threshold, within)


def score_batch(spark: SparkSession, data_dir: str, threshold=HIGH_VALUE_THRESHOLD,
                within=LOCATION_WINDOW) -> DataFrame:
    """Score stored history with the two rules."""
    return rescored(spark, data_dir, threshold, within).select(*SCORED_COLUMNS)


def scoring_sql(threshold: float = 5000.0, within_us: int = 600_000_000,
                every_row: bool = False) -> str:
    """Reference scorer: a recursive walk over each user's rows in order,
    carrying the anchor; one step per row."""
    move = "true" if every_row else "NOT (hv OR il)"
    return f"""
WITH RECURSIVE d AS (
  SELECT * FROM scored_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1
), t AS (
  SELECT txn_id, user_id, "timestamp", merchant_category, amount, location, fraud_flag AS stored_flag,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id) AS rn
  FROM d WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), walk(user_id, rn, a_has, a_loc, a_us, b_has, b_loc, b_us, hv, il) AS (
  SELECT DISTINCT user_id, 0::BIGINT, false, NULL::VARCHAR, NULL::BIGINT,
         false, NULL::VARCHAR, NULL::BIGINT, false, false FROM t
  UNION ALL
  SELECT user_id, rn,
         CASE WHEN {move} THEN true ELSE a_has END,
         CASE WHEN {move} THEN location ELSE a_loc END,
         CASE WHEN {move} THEN us ELSE a_us END,
         a_has, a_loc, a_us, hv, il
  FROM (
    SELECT t.user_id, t.rn, t.location, epoch_us(t."timestamp") AS us,
           w.a_has, w.a_loc, w.a_us,
           coalesce(t.amount > {threshold} AND NOT isnan(t.amount), false) AS hv,
           coalesce(w.a_has AND w.a_loc <> '' AND t.location IS DISTINCT FROM w.a_loc
                    AND epoch_us(t."timestamp") - w.a_us <= {within_us}, false) AS il
    FROM walk w JOIN t ON t.user_id = w.user_id AND t.rn = w.rn + 1)
)
SELECT t.txn_id, t.user_id, t."timestamp", t.merchant_category, t.amount, t.location, t.stored_flag,
       walk.hv AS is_high_value, walk.il AS is_impossible_location,
       CASE WHEN walk.hv OR walk.il THEN 'FRAUD' ELSE 'NORMAL' END AS fraud_flag,
       CASE WHEN walk.b_has THEN walk.b_loc END AS anchor_location,
       CASE WHEN walk.b_has THEN make_timestamp(walk.b_us)::TIMESTAMPTZ END AS anchor_time
FROM t JOIN walk USING (user_id, rn)
"""


SCORE_BATCH_SQL = f"""
SELECT txn_id, user_id, "timestamp", merchant_category, amount, location,
       is_high_value, is_impossible_location, fraud_flag
FROM ({scoring_sql()})
"""


def high_value_flags(spark: SparkSession, data_dir: str, threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Stateless high-value flag, one row per stored transaction."""
    return (dedup_stored(stored_table(spark, data_dir))
            .select("txn_id", "amount", high_value(F.col("amount"), threshold).alias("is_high_value")))


HIGH_VALUE_FLAGS_SQL = """
SELECT txn_id, any_value(amount) AS amount, coalesce(any_value(amount) > 5000 AND NOT isnan(any_value(amount)), false) AS is_high_value
FROM (SELECT * FROM scored_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1)
GROUP BY txn_id
"""


def impossible_location_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location rule for every rescored transaction, with its anchor."""
    return rescored(spark, data_dir).select(
        "txn_id", "user_id", "location", "anchor_location", "anchor_time", "is_impossible_location")


IMPOSSIBLE_LOCATION_FLAGS_SQL = f"""
SELECT txn_id, user_id, location, anchor_location, anchor_time, is_impossible_location
FROM ({scoring_sql()})
"""


def flag_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each FRAUD verdict with the rules that fired and the anchor compared."""
    return (rescored(spark, data_dir).where(F.col("fraud_flag") == FRAUD)
            .select("txn_id", "user_id", "timestamp", "amount", "location",
                    "is_high_value", "is_impossible_location", "anchor_location", "anchor_time",
                    seconds_between(F.col("timestamp"), F.col("anchor_time")).alias("seconds_since_anchor")))


FLAG_EXPLANATIONS_SQL = f"""
SELECT txn_id, user_id, "timestamp", amount, location, is_high_value, is_impossible_location,
       anchor_location, anchor_time,
       (epoch_us("timestamp") - epoch_us(anchor_time)) / 1e6 AS seconds_since_anchor
FROM ({scoring_sql()}) WHERE fraud_flag = 'FRAUD'
"""

RULE_CLASSES = ("high_value_only", "impossible_location_only", "both", "none")


def rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescored transactions by which rules fired, with their money sums.

    The four classes are one conditional aggregate each, so the result has
    exactly four rows even when a class is empty.
    """
    hv, il = F.col("is_high_value"), F.col("is_impossible_location")
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    classes = {"high_value_only": hv & ~il, "impossible_location_only": ~hv & il,
               "both": hv & il, "none": ~hv & ~il}
    aggs = []
    for name in RULE_CLASSES:
        cond = classes[name]
        aggs += [F.count_if(cond).alias(f"n_{name}"),
                 F.coalesce(F.sum(F.when(cond, amount)), F.lit(0.0)).alias(f"a_{name}")]
    one = rescored(spark, data_dir).agg(*aggs)
    stack = ", ".join(f"'{n}', n_{n}, a_{n}" for n in RULE_CLASSES)
    return one.selectExpr(f"stack({len(RULE_CLASSES)}, {stack}) AS (rule, transactions, amount_sum)")


RULE_BREAKDOWN_SQL = f"""
WITH s AS ({scoring_sql()}),
c AS (SELECT CASE WHEN is_high_value AND NOT is_impossible_location THEN 'high_value_only'
                  WHEN is_impossible_location AND NOT is_high_value THEN 'impossible_location_only'
                  WHEN is_high_value AND is_impossible_location THEN 'both' ELSE 'none' END AS rule,
             amount FROM s)
SELECT r.rule, count(c.rule) AS transactions,
       coalesce(sum(c.amount) FILTER (WHERE NOT isnan(c.amount)), 0.0) AS amount_sum
FROM (VALUES ('high_value_only'), ('impossible_location_only'), ('both'), ('none')) r(rule)
LEFT JOIN c ON c.rule = r.rule GROUP BY r.rule
"""


def rule_parameter_sweep(spark: SparkSession, data_dir: str, thresholds=SWEEP_THRESHOLDS,
                         within_seconds=SWEEP_WITHIN_SECONDS) -> DataFrame:
    """Recomputed fraud counts for every (threshold, time bound) pair.

    The history is replicated once per pair and scored in one job, each pair
    being its own independent group of per-user state.
    """
    grid = F.array(*[
        F.struct(F.lit(i).alias("_grid"), F.lit(float(t)).alias("threshold"),
                 F.lit(int(w)).cast("long").alias("within_seconds"))
        for i, (t, w) in enumerate((t, w) for t in thresholds for w in within_seconds)])
    rows = (stored_history(spark, data_dir)
            .withColumn("_p", F.explode(grid))
            .select("*", "_p._grid", "_p.threshold", "_p.within_seconds").drop("_p"))
    scored = score(rows, threshold=F.col("threshold"),
                   within=F.col("within_seconds") * F.lit(1_000_000), group="_grid")
    return (scored.groupBy("threshold", "within_seconds")
            .agg(F.count_if(F.col("fraud_flag") == FRAUD).alias("fraud"),
                 F.count_if("is_high_value").alias("high_value"),
                 F.count_if("is_impossible_location").alias("impossible_location")))


def rule_parameter_sweep_sql() -> str:
    parts = []
    for t in SWEEP_THRESHOLDS:
        for w in SWEEP_WITHIN_SECONDS:
            parts.append(
                f"SELECT {t}::DOUBLE AS threshold, {w}::BIGINT AS within_seconds, "
                f"count(*) FILTER (WHERE fraud_flag = 'FRAUD') AS fraud, "
                f"count(*) FILTER (WHERE is_high_value) AS high_value, "
                f"count(*) FILTER (WHERE is_impossible_location) AS impossible_location "
                f"FROM ({scoring_sql(t, w * 1_000_000)})")
    return "\nUNION ALL\n".join(parts)


RULE_PARAMETER_SWEEP_SQL = rule_parameter_sweep_sql()


def rescore_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose stored verdict differs from the recomputed one.

    The stored flag rides through the scorer as a passenger column, so no
    join of two data-sized tables is needed.
    """
    return (rescored(spark, data_dir)
            .where(~F.col("stored_flag").eqNullSafe(F.col("fraud_flag")))
            .select("txn_id", "user_id", "timestamp", "stored_flag",
                    F.col("fraud_flag").alias("recomputed_flag")))


RESCORE_DRIFT_SQL = f"""
SELECT txn_id, user_id, "timestamp", stored_flag, fraud_flag AS recomputed_flag
FROM ({scoring_sql()}) WHERE stored_flag IS DISTINCT FROM fraud_flag
"""


def lag_rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the coded rule (against the last legitimate transaction) and the
    documented reading (against the immediately preceding transaction)
    disagree.  The second reading is the same fold with the anchor moving on
    every row; the first verdict rides through it as a passenger column."""
    coded = rescored(spark, data_dir).select(
        "txn_id", "user_id", "timestamp", "amount", "location",
        F.col("fraud_flag").alias("code_flag"))
    previous = score(coded, every_row=True)
    return (previous.where(F.col("code_flag") != F.col("fraud_flag"))
            .select("txn_id", "user_id", "timestamp", "code_flag",
                    F.col("fraud_flag").alias("previous_txn_flag")))


LAG_RULE_MISMATCH_SQL = f"""
SELECT a.txn_id, a.user_id, a."timestamp", a.fraud_flag AS code_flag, b.fraud_flag AS previous_txn_flag
FROM ({scoring_sql()}) a JOIN ({scoring_sql(every_row=True)}) b USING (txn_id)
WHERE a.fraud_flag <> b.fraud_flag
"""


def topic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic records, each its own transaction, with position.

    Invalid records (no user or no event time) are kept here; the scorer
    leaves them out after writing its input once, which keeps the payload
    parse from being evaluated twice.
    """
    d = topic.decoded_with_position(topic_records(spark, data_dir))
    return d.select("txn_id", "user_id", "timestamp", "merchant_category", "amount", "location",
                    "arrival", "partition", "offset")


def arrival_order_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topic transactions in arrival order, as a live stream meets them."""
    scored = score(topic_transactions(spark, data_dir), order=("arrival", "partition", "offset"))
    return scored.select("txn_id", F.col("user_id").cast("int").alias("user_id"),
                         "timestamp", "arrival", "fraud_flag")


def event_order_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topic transactions in event-time order (the whole topic as one
    micro-batch of the streaming scorer)."""
    return score(topic_transactions(spark, data_dir))


def order_sensitive_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic transactions whose verdict depends on the processing order."""
    event = event_order_score(spark, data_dir).select(
        "txn_id", "user_id", "timestamp", "amount", "location", "arrival", "partition", "offset",
        F.col("fraud_flag").alias("event_order_flag"))
    both = score(event, order=("arrival", "partition", "offset"))
    return (both.where(F.col("event_order_flag") != F.col("fraud_flag"))
            .select("txn_id", F.col("user_id").cast("int").alias("user_id"), "timestamp", "arrival",
                    "event_order_flag", F.col("fraud_flag").alias("arrival_order_flag")))


def screen_and_report(spark: SparkSession, data_dir: str, duration="6 hours") -> DataFrame:
    """Decode and score the whole topic, then count and rate each window."""
    scored = event_order_score(spark, data_dir)
    counts = (windows.timed(scored, duration).groupBy(*windows.WINDOW_COLUMNS)
              .agg(F.count(F.lit(1)).alias("total_ingress_count"),
                   F.count_if(F.col("fraud_flag") == NORMAL).alias("validated_count"),
                   F.count_if(F.col("fraud_flag") == FRAUD).alias("fraud_count")))
    return windows.with_percentages(counts)



def expiry_verdict_effect(spark: SparkSession, data_dir: str, state_ttl="10 minutes") -> DataFrame:
    """Topic transactions whose arrival-order verdict changes because the
    live scorer forgets a user's anchor after ``state_ttl`` without a row,
    taking each record's arrival as its processing time."""
    order = ("arrival", "partition", "offset")
    plain = score(topic_transactions(spark, data_dir), order=order)
    rows = plain.select("txn_id", "user_id", "timestamp", "merchant_category", "amount", "location", "arrival",
                        "partition", "offset", F.col("fraud_flag").alias("without_expiry"))
    with_expiry = score(rows, order=order, idle=state_ttl)
    return (with_expiry.where(F.col("fraud_flag") != F.col("without_expiry"))
            .select("txn_id", F.col("user_id").cast("int").alias("user_id"), "timestamp", "arrival",
                    "without_expiry", F.col("fraud_flag").alias("with_expiry")))


def live_replay_report(spark: SparkSession, data_dir: str, state_ttl="10 minutes", duration="6 hours") -> DataFrame:
    """The reports the live system would have published for this topic.

    Two clocks run through one pass over each user's records.  Arrival decides
    in which order they are judged and when an idle user's anchor is forgotten;
    event time decides the location rule and the window.  A window is closed
    once, at its end, and counts only records that had arrived by then; the
    others are its ``late_rows``.
    """
    scored = score(topic_transactions(spark, data_dir), order=("arrival", "partition", "offset"), idle=state_ttl)
    seen = F.col("arrival") < F.col("window_end")
    counts = (windows.timed(scored, duration).groupBy(*windows.WINDOW_COLUMNS)
              .agg(F.count_if(seen).alias("total_ingress_count"),
                   F.count_if(seen & (F.col("fraud_flag") == NORMAL)).alias("validated_count"),
                   F.count_if(seen & (F.col("fraud_flag") == FRAUD)).alias("fraud_count"),
                   F.count_if(~seen).alias("late_rows")))
    return windows.with_percentages(counts).select(
        *windows.WINDOW_COLUMNS, "total_ingress_count", "validated_count", "fraud_count",
        "validated_percentage", "fraud_percentage", "late_rows")
