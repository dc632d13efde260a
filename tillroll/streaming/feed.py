"""Sales lines delivered by a partitioned message log.

Each message carries a JSON payload describing an upsert or a delete of a
sales line. Payloads are parsed with Spark's native ``VARIANT`` type, which
keeps the JSON type of every field, so a number sent as text or a missing
field can be told apart from a valid value without any Python per row.

A message is valid when its payload is a JSON object with

* ``row_id`` an integer, ``op`` 'upsert' or 'delete' and ``updated_at`` an
  ISO 8601 UTC time, always;
* for upserts, ``order_date`` a real ``yyyy-MM-dd`` date, ``sales`` a JSON
  number and ``region`` and ``category`` strings;
* optional ``ship_date`` (a date), ``order_id``, ``ship_mode``,
  ``customer_id``, ``segment``, ``product_id`` (strings) and ``discount`` (a
  number): absent or null gives null, a wrong type or an impossible date makes
  the message invalid.

Invalid messages are kept with a reason: 'not_json' (null, empty, not JSON or
not an object), else 'missing_field', else 'bad_value'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import parse_iso_date

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), True),
])

LOG_COLUMNS = ("msg_id", "topic_partition", "msg_offset", "arrived_at")
OPTIONAL_TEXT = ("order_id", "ship_mode", "customer_id", "segment", "product_id")
LINE_COLUMNS = (
    "msg_id", "topic_partition", "msg_offset", "arrived_at", "row_id", "op", "order_id",
    "order_date", "ship_date", "ship_mode", "customer_id", "segment", "region", "category",
    "product_id", "sales", "discount", "updated_at",
)
QUARANTINE_COLUMNS = ("msg_id", "arrived_at", "payload", "reason")

_LINE_TYPES = {
    "msg_id": T.LongType(), "topic_partition": T.IntegerType(), "msg_offset": T.LongType(),
    "arrived_at": T.TimestampType(), "row_id": T.LongType(), "order_date": T.DateType(),
    "ship_date": T.DateType(), "sales": T.DoubleType(), "discount": T.DoubleType(),
    "updated_at": T.TimestampType(),
}
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True), T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True), T.StructField("reason", T.StringType(), True),
])
LINE_SCHEMA = T.StructType([T.StructField(c, _LINE_TYPES.get(c, T.StringType()), True) for c in LINE_COLUMNS])

# ISO 8601 time in UTC: date, 'T', time with optional fraction, 'Z' or a zero offset.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:?00)\z"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_integer(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS)


def _is_number(k: Column) -> Column:
    return _is_integer(k) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


_FIELDS = ("row_id", "op", "updated_at", "order_date", "sales", "region", "category", "ship_date",
           "discount", *OPTIONAL_TEXT)
_TEXT_FIELDS = ("op", "updated_at", "order_date", "ship_date", "region", "category", *OPTIONAL_TEXT)


def classify(feed: DataFrame) -> DataFrame:
    """Add the parsed payload fields and ``reason`` (null for a valid message).

    The work is staged in projections so that each payload is parsed once and
    each field is looked up once: the JSON type of every field (``k_<field>``:
    null when absent, 'VOID' for JSON null) and its text, then the checks.
    """
    # The parser stops where the first value ends. With the payload's hash behind it in a list, text after the
    # object leaves the hash out of its place.
    end = F.xxhash64("payload")
    listed = F.concat(F.lit("["), F.col("payload"), F.lit(","), end.cast("string"), F.lit("]"))
    parsed = feed.select("*", F.try_parse_json(listed).alias("_v"))
    v = F.col("_v")
    whole = F.try_variant_get(v, "$[1]", "bigint") == end
    is_object = F.schema_of_variant(F.variant_get(v, "$[0]", "variant")).startswith("OBJECT")
    kinds = parsed.select(
        *feed.columns,
        F.coalesce(whole & is_object, F.lit(False)).alias("_object"),
        *[F.schema_of_variant(F.variant_get(v, f"$[0].{f}", "variant")).alias(f"k_{f}") for f in _FIELDS],
        *[F.try_variant_get(v, f"$[0].{f}", "string").alias(f"s_{f}") for f in _TEXT_FIELDS],
        F.try_variant_get(v, "$[0].row_id", "bigint").alias("v_row_id"),
        F.try_variant_get(v, "$[0].sales", "double").alias("v_sales"),
        F.try_variant_get(v, "$[0].discount", "double").alias("v_discount"),
    )

    def k(f: str) -> Column:
        return F.col(f"k_{f}")

    def text(f: str) -> Column:
        return F.when(k(f) == "STRING", F.col(f"s_{f}"))

    def absent(f: str) -> Column:
        return k(f).isNull() | (k(f) == "VOID")

    values = kinds.select(
        "*",
        text("op").alias("v_op"),
        F.coalesce(text("op") == "upsert", F.lit(False)).alias("v_upsert"),
        F.when(text("updated_at").rlike(ISO_UTC), text("updated_at").try_cast("timestamp")).alias("v_updated_at"),
        parse_iso_date(text("order_date")).alias("v_order_date"),
        parse_iso_date(text("ship_date")).alias("v_ship_date"),
    )
    upsert = F.col("v_upsert")
    missing = F.lit(False)
    for f in ("row_id", "op", "updated_at"):
        missing = missing | absent(f)
    for f in ("order_date", "sales", "region", "category"):
        missing = missing | (upsert & absent(f))
    bad = (
        ~_is_integer(k("row_id"))
        | ~F.coalesce(F.col("v_op").isin("upsert", "delete"), F.lit(False))
        | F.col("v_updated_at").isNull()
    )
    upsert_bad = (
        F.col("v_order_date").isNull()
        | ~_is_number(k("sales"))
        | (k("region") != "STRING")
        | (k("category") != "STRING")
        | (~absent("ship_date") & F.col("v_ship_date").isNull())
        | (~absent("discount") & ~F.coalesce(_is_number(k("discount")), F.lit(False)))
    )
    for f in OPTIONAL_TEXT:
        upsert_bad = upsert_bad | (~absent(f) & (k(f) != "STRING"))
    bad = bad | (upsert & F.coalesce(upsert_bad, F.lit(True)))
    reason = (
        F.when(~F.col("_object"), "not_json")
        .when(missing, "missing_field")
        .when(F.coalesce(bad, F.lit(True)), "bad_value")
    )

    def only_upsert(c: Column) -> Column:
        return F.when(upsert, c)

    return values.select(
        *LOG_COLUMNS, "payload",
        F.col("v_row_id").alias("row_id"),
        F.col("v_op").alias("op"),
        only_upsert(text("order_id")).alias("order_id"),
        only_upsert(F.col("v_order_date")).alias("order_date"),
        only_upsert(F.col("v_ship_date")).alias("ship_date"),
        only_upsert(text("ship_mode")).alias("ship_mode"),
        only_upsert(text("customer_id")).alias("customer_id"),
        only_upsert(text("segment")).alias("segment"),
        only_upsert(text("region")).alias("region"),
        only_upsert(text("category")).alias("category"),
        only_upsert(text("product_id")).alias("product_id"),
        only_upsert(F.col("v_sales")).alias("sales"),
        only_upsert(F.col("v_discount")).alias("discount"),
        F.col("v_updated_at").alias("updated_at"),
        reason.alias("reason"),
    )


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One delivery per ``msg_id``.

    Copies of a message are identical, arrival time included. A stream keeps
    one state entry per message id, so the result is exact whatever the order
    of files and batches.
    """
    return feed.dropDuplicates(["msg_id"])


def valid_lines(classified: DataFrame) -> DataFrame:
    """Valid messages with their log columns and payload fields."""
    return classified.filter(F.col("reason").isNull()).select(*LINE_COLUMNS)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Invalid messages as delivered, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a static DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files arriving in ``folder``; with
    ``file_pattern`` only file names matching that glob are read."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
