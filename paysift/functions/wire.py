"""The wire format of the transactions topic.

A record's value is a UTF-8 JSON object::

    {"user_id": 1042, "timestamp": "2026-05-07T21:04:00.123456",
     "merchant_category": ["food"], "amount": 42.5, "location": "UK"}

Decoding keeps every record and marks which ones can be scored; encoding is
its inverse, for republishing stored rows.  Both are single projections of
built-in functions, identical for batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed wire schema of the JSON payload; unknown fields are ignored.
WIRE_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("merchant_category", T.ArrayType(T.StringType())),
    T.StructField("amount", T.DoubleType()),
    T.StructField("location", T.VariantType()),
])

# Accepted event-time text: ISO-8601 date, 'T' or one space, hh:mm:ss with an
# optional fraction of up to six digits, optional 'Z' or +hh:mm / -hh:mm.
TIMESTAMP_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?"
                     r"(Z|[+-]\d{2}:\d{2})?$")

# An amount given as text (not inside another string).
_QUOTED_AMOUNT = r'(?<!\\)"amount"\s*:\s*"'

# Multiplier that packs topic position into one transaction id.
PARTITION_SHIFT = 1 << 40

REJECT_UNREADABLE = "unreadable"
REJECT_NO_USER = "no_user_id"
REJECT_NO_TIMESTAMP = "no_timestamp"

ENCODED_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def payload_text(value: Column) -> Column:
    """Record bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def parse_event_time(text: Column) -> Column:
    """Event-time text to a UTC instant; anything not matching is null.

    The strict pattern check comes first.  Text without an offset is given
    'Z', so it means UTC whatever the session zone, and ``try_cast`` gives
    null for impossible dates instead of failing the query.
    """
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    parsed = F.concat(text, F.when(zoned, F.lit("")).otherwise(F.lit("Z"))).try_cast("timestamp")
    return F.when(text.rlike(TIMESTAMP_PATTERN), parsed)


def parse_payload(text: Column) -> Column:
    """First step of decoding: the payload text and its parse, produced by a
    one-element ``inline`` generator.

    Spark never pushes a filter on a generator's output below the
    generator, so filtering decoded rows (``is_valid``) cannot copy the JSON
    parse into the filter once per reference: each payload is parsed once.

    The text is parsed as the first of two elements of an array, because the
    parser passes over whatever follows a complete value at the top level: text
    after the object, a closing bracket included, changes the number of
    elements or spoils the parse.
    """
    listed = F.concat(F.lit("["), text, F.lit(',{"user_id":-1}]'))
    return F.inline(F.array(F.struct(text.alias("_text"), F.from_json(listed, T.ArrayType(WIRE_SCHEMA)).alias("_json"))))


def payload_fields() -> list[Column]:
    """Second step: typed fields from ``_json`` / ``_text``."""
    text = F.col("_text")
    only = F.try_element_at(F.col("_json"), F.lit(1))
    readable = F.coalesce((F.size("_json") == 2) & only.isNotNull(), F.lit(False))

    def field(name: str) -> Column:
        return F.when(readable, only.getField(name))

    # The parser also takes quoted "NaN" and "Infinity" for numbers.
    amount, location = field("amount"), field("location")
    odd = F.isnan(amount) | (F.abs(amount) == float("inf"))

    return [
        field("user_id").alias("user_id"),
        parse_event_time(field("timestamp")).alias("timestamp"),
        F.concat_ws(",", field("merchant_category")).alias("merchant_category"),
        F.when(~odd | ~text.rlike(_QUOTED_AMOUNT), amount).alias("amount"),
        F.when(F.schema_of_variant(location) == "STRING", location.cast("string")).alias("location"),
        readable.alias("_readable"),
    ]


def txn_id(partition: Column, offset: Column) -> Column:
    """Transaction id from the topic position: partition * 2^40 + offset."""
    return partition.cast("long") * F.lit(PARTITION_SHIFT) + offset


def decode(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records into transactions, one row per record.

    Output: ``txn_id, user_id, timestamp, merchant_category, amount,
    location, is_valid`` plus the ``keep`` columns of the record.  A record is
    valid when it has both a user id and an event time.  ``_readable`` tells
    whether the value was one complete JSON object (used for reject reasons).
    """
    parsed = records.select(
        txn_id(F.col("partition"), F.col("offset")).alias("txn_id"),
        *[F.col(c) for c in keep], parse_payload(payload_text(F.col("value"))))
    staged = parsed.select("txn_id", *payload_fields(), *[F.col(c) for c in keep])
    return staged.select(
        "txn_id", "user_id", "timestamp", "merchant_category", "amount", "location",
        (F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).alias("is_valid"),
        "_readable", *keep)


def decode_valid(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the records that can be scored."""
    return decode(records, keep).where("is_valid").drop("is_valid", "_readable")


def reject_reason(readable: Column, user_id: Column) -> Column:
    """Why a record cannot be scored; first match wins."""
    return (F.when(~readable, F.lit(REJECT_UNREADABLE))
            .when(user_id.isNull(), F.lit(REJECT_NO_USER))
            .otherwise(F.lit(REJECT_NO_TIMESTAMP)))


def amount_token(amount: Column) -> Column:
    """An amount as a JSON number token: bare ``NaN`` for NaN, ``null`` for
    null, otherwise the shortest decimal that reads back as the same double
    (``to_json`` would quote NaN as a string)."""
    return (F.when(amount.isNull(), F.lit("null"))
            .when(F.isnan(amount), F.lit("NaN"))
            .otherwise(amount.cast("string")))


def encode(rows: DataFrame) -> DataFrame:
    """Stored transactions to topic records ``txn_id, key, value``.

    The key is the user id as decimal text so a keyed producer keeps each
    user's records in one partition, in order.  Rows without user id or
    event time cannot be decoded again and are not encoded.
    """
    head = F.to_json(F.struct(
        F.col("user_id").alias("user_id"),
        F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                         F.col("timestamp").cast("timestamp_ntz")),
                      ENCODED_TIME).alias("timestamp"),
        F.split(F.col("merchant_category"), ",", -1).alias("merchant_category"),
        F.col("location").alias("location"),
    ), {"ignoreNullFields": "false"})
    value = F.concat(F.regexp_replace(head, "}$", ""), F.lit(',"amount":'),
                     amount_token(F.col("amount")), F.lit("}"))
    return (rows.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("txn_id",
                    F.col("user_id").cast("string").cast("binary").alias("key"),
                    value.cast("binary").alias("value")))
