"""Cleaning and enrichment of the event log and the product catalogue.

Events are compared on their six event columns; the file a row was loaded from
does not make it a different event.  The catalogue is reduced to one row per
product by taking, for each attribute on its own, the greatest value that is
neither null nor the text 'NaN'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartograph.functions.cleaning import nan_to_null, text_or_null
from cartograph.schemas import CATEGORY_ID_TYPE, ENRICHED_COLUMNS, EVENT_COLUMNS, ITEM_COLUMNS

PURCHASE = "purchase"


def clean_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six event columns with a NaN price read as null, after any ``keep`` columns."""
    return raw.select(
        *keep,
        F.col("event_time"), F.col("event_type"), F.col("product_id").cast("bigint").alias("product_id"),
        nan_to_null(F.col("price").cast("double")).alias("price"),
        F.col("user_id").cast("bigint").alias("user_id"), F.col("user_session"))


def _alike() -> WindowSpec:
    """Events that agree in all but their time, in time order."""
    return Window.partitionBy(*EVENT_COLUMNS[1:]).orderBy("event_time")


def dedup_events(raw: DataFrame, in_chains: bool = False) -> DataFrame:
    """One row per distinct event over the six event columns (nulls equal, no time tolerance).

    Plans as a partial aggregate before the shuffle and a final one after it,
    hashed on all six columns, so a hot product or shopper spreads over every
    partition.  Filters on event columns applied afterwards are pushed below
    the shuffle into the scan.

    With ``in_chains`` the events are shuffled by all but their time and sorted by it
    instead, as ``drop_near_repeats`` needs them, so that it adds no shuffle of its own.
    """
    events = clean_events(raw)
    if not in_chains:
        return events.distinct()
    price = F.when(F.col("price") == 0, F.lit(0.0)).otherwise(F.col("price"))  # -0.0 equals 0.0 and is kept as such
    first = F.row_number().over(_alike()) == F.rank().over(_alike())
    return events.withColumn("price", price).withColumn("first", first).where("first").drop("first")


def purchases(events: DataFrame, cols: list[str] | None = None,
              event_type: str = PURCHASE) -> DataFrame:
    """Events whose type is exactly ``event_type`` (case and blanks matter)."""
    out = events.where(F.col("event_type") == F.lit(event_type))
    return out.select(*(cols or events.columns))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches with the same columns (UNION ALL); follow with a dedup for UNION."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def typed_items(rows: DataFrame) -> DataFrame:
    """Catalogue rows with 'NaN' markers as null and the category id as an exact decimal."""
    return rows.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        text_or_null(F.col("category_id").cast("string")).cast(CATEGORY_ID_TYPE).alias("category_id"),
        text_or_null(F.col("category_code")).alias("category_code"),
        text_or_null(F.col("brand")).alias("brand"))


def consolidate_items(rows: DataFrame) -> DataFrame:
    """One row per product_id (null is one group) with each attribute's greatest real value.

    Category ids compare as integers, text in binary code-point order with case
    and blanks kept.  Values may come from different rows of a product; repeats
    change nothing, and consolidating consolidated rows again is a no-op, so
    updates can be merged in any order.
    """
    return (typed_items(rows)
            .groupBy("product_id")
            .agg(F.max("category_id").alias("category_id"),
                 F.max("category_code").alias("category_code"),
                 F.max("brand").alias("brand"))
            .select(*ITEM_COLUMNS))


def enrich_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add category_id, category_code and brand by product (many-to-one left join).

    Events without a catalogue match, or with a null product, keep null
    attributes.  The join strategy is left to Spark: adaptive execution turns
    it into a broadcast join when the consolidated catalogue measures under the
    broadcast threshold and otherwise keeps a sort-merge join whose skewed
    partitions (a hot product) it splits.
    """
    attrs = catalog.select("product_id", "category_id", "category_code", "brand")
    return events.join(attrs, on="product_id", how="left").select(
        *EVENT_COLUMNS, "category_id", "category_code", "brand")


def catalog_versions(history: DataFrame) -> DataFrame:
    """One row per product and moment at which its attributes changed, valid from then to before ``valid_to``.

    Of rows that begin at the same moment, each attribute is the greatest real value, as in the catalogue.
    Category ids that are not all digits are missing.  Rows without product or time are left out.
    """
    digits = F.when(F.col("category_id").rlike("^[0-9]+$"), F.col("category_id")).alias("category_id")
    rows = history.where(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull())
    versions = (rows.select("product_id", "valid_from", digits, text_or_null(F.col("category_code")).alias("category_code"),
                            text_or_null(F.col("brand")).alias("brand"))
                .groupBy("product_id", "valid_from")
                .agg(F.max(F.col("category_id").try_cast(CATEGORY_ID_TYPE)).alias("category_id"),
                     F.max("category_code").alias("category_code"), F.max("brand").alias("brand")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following)


def enrich_events_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the attributes that each event's product had at the event's time.

    A product's versions don't overlap, so an event meets one at most; without one its attributes are null.
    """
    v = versions.withColumnRenamed("product_id", "item")
    valid = (F.col("event_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to")))
    return events.join(v, (F.col("product_id") == F.col("item")) & valid, "left").select(*ENRICHED_COLUMNS)


def drop_near_repeats(events: DataFrame, seconds: float = 1) -> DataFrame:
    """The first event of every chain of alike events, and ``repeats``, how many followed it.

    ``events`` must be distinct.  Alike events agree in all but their time, nulls included; neighbours in a chain lie at most
    ``seconds`` apart, however long the chain gets.  Events are dealt by all five columns, so a hot product
    is spread over its shoppers and sessions.  An event without a time is its own chain.
    """
    alike = _alike()
    gap = F.timestamp_diff("MICROSECOND", F.lag("event_time").over(alike), F.col("event_time"))
    numbered = events.withColumns({"gap": gap, "place": F.row_number().over(alike),
                                   "size": F.count(F.lit(1)).over(Window.partitionBy(*EVENT_COLUMNS[1:]))})
    firsts = numbered.where(F.col("gap").isNull() | (F.col("gap") > int(seconds * 1_000_000)))
    following = F.coalesce(F.lead("place").over(alike), F.col("size") + 1)
    return firsts.select(*EVENT_COLUMNS, (following - F.col("place") - 1).cast("long").alias("repeats"))


def dedup_audit(raw_events: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Row counts of the event log and the catalogue before and after cleaning."""
    ev_before = raw_events.agg(F.count(F.lit(1)).alias("n"))
    ev_after = dedup_events(raw_events).agg(F.count(F.lit(1)).alias("n"))
    it_before = raw_items.agg(F.count(F.lit(1)).alias("n"))
    it_after = raw_items.select("product_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    spark = raw_events.sparkSession
    return spark.range(1).select(
        F.explode(F.array(
            F.struct(F.lit("events").alias("table_name"),
                     ev_before.select("n").scalar().alias("rows_before"),
                     ev_after.select("n").scalar().alias("rows_after")),
            F.struct(F.lit("items").alias("table_name"),
                     it_before.select("n").scalar().alias("rows_before"),
                     it_after.select("n").scalar().alias("rows_after")))).alias("r")
    ).select("r.*")


def unmatched_products(events: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Products referenced by events that have no catalogue row, with event and user counts.

    A left anti join against the catalogue's product ids; a null product never
    matches and forms one row.  Events are counted per product and user first,
    so a hot product reaches the join as one row per user.
    """
    known = raw_items.select(F.col("product_id").cast("bigint").alias("product_id")).where(
        F.col("product_id").isNotNull())
    return (events.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .join(known, on="product_id", how="left_anti")
            .groupBy("product_id")
            .agg(F.sum("n").alias("events"), F.count("user_id").alias("users")))


def source_file_profile(raw: DataFrame) -> DataFrame:
    """Per loaded file: rows, distinct rows, missing values, bad prices and time range.

    Two aggregation levels in one plan, (file, event) then file, so the distinct
    row count needs no join and every level aggregates partially before its
    shuffle.
    """
    per_event = (clean_events(raw, keep=("source_file",))
                 .groupBy("source_file", *EVENT_COLUMNS)
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_event.groupBy("source_file").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("event_time").isNull(), F.col("n")).otherwise(0)).alias("null_times"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("null_users"),
        F.sum(F.when(F.col("product_id").isNull(), F.col("n")).otherwise(0)).alias("null_products"),
        F.sum(F.when(F.col("price").isNull() | (F.col("price") < 0), F.col("n")).otherwise(0)).alias("bad_prices"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
        F.count_distinct(F.trunc(F.to_date("event_time"), "month")).alias("months"))
        .select("source_file", F.col("row_count").cast("bigint"), "distinct_rows",
                F.col("null_times").cast("bigint"), F.col("null_users").cast("bigint"),
                F.col("null_products").cast("bigint"), F.col("bad_prices").cast("bigint"),
                "min_time", "max_time", "months"))
