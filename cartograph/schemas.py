"""Fixed schemas of the source tables and of the CSV files they are loaded from."""

from pyspark.sql import types as T

EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]
ITEM_COLUMNS = ["product_id", "category_id", "category_code", "brand"]
ENRICHED_COLUMNS = EVENT_COLUMNS + ["category_id", "category_code", "brand"]

# One row per line of an event CSV file, bound by position.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

# The event log as stored: the six event columns and the file each row came from.
EVENT_LOG_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

# Category ids are 19-digit numbers: kept as exact decimals, never as doubles.
CATEGORY_ID_TYPE = T.DecimalType(38, 0)

# Raw catalogue rows as stored; category_id is still text there.
CATALOG_ROW_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", CATEGORY_ID_TYPE),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

# Lines of CSV files that have landed and are not loaded yet.
LANDING_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])
