"""Report jobs.  Each takes a session and the folder holding the source tables
(``shop_events``, ``catalog_rows``, ``landing_lines`` as Parquet) and returns
the report as a DataFrame, with the reference parameters as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions.calendar import ntz_literal
from cartograph.operators import baskets, cohorts, reach
from cartograph.operators import customers as C
from cartograph.operators import distributions as D
from cartograph.operators import products as P
from cartograph.operators import segments as S
from cartograph.operators import trends as T
from cartograph.operators import warehouse as W
from cartograph.operators.quantiles import approx_quantiles
from cartograph.plans.common import catalog, events, purchase_rows, purchase_rows_with_repeats, store_in_run
from cartograph.plans.loads import distinct_in_time_order
from cartograph.schemas import EVENT_COLUMNS
from cartograph.sources.tables import catalog_history, catalog_rows, shop_events

# Cleaning and enrichment


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_rows(spark, tables_dir)


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir)


def consolidate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.consolidate_items(catalog_rows(spark, tables_dir))


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.enrich_events(events(spark, tables_dir), catalog(spark, tables_dir))


def enrich_events_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events with the product data of their time, stored.

    The versions are stored before they are joined, so that a hot product's events can be split over tasks.
    """
    versions = store_in_run(spark, W.catalog_versions(catalog_history(spark, tables_dir)), "enrich_events_as_of", "versions")
    return store_in_run(spark, distinct_events_as_of(shop_events(spark, tables_dir), versions), "enrich_events_as_of", "events")


def distinct_events_as_of(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """The distinct events of ``raw`` with the product data of their time.

    Equal events get equal attributes, so they are made distinct on their way to the files, in time order.
    """
    return distinct_in_time_order(W.enrich_events_as_of(W.clean_events(raw), versions))


def drop_near_repeats(spark: SparkSession, tables_dir: str, seconds: float = 1) -> DataFrame:
    return W.drop_near_repeats(events(spark, tables_dir, in_chains=True), seconds)


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.dedup_audit(shop_events(spark, tables_dir), catalog_rows(spark, tables_dir))


def unmatched_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.unmatched_products(events(spark, tables_dir), catalog_rows(spark, tables_dir))


def source_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.source_file_profile(shop_events(spark, tables_dir))


# Activity and sales over time


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.event_type_counts(events(spark, tables_dir))


def event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.event_type_share(events(spark, tables_dir))


def daily_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.daily_event_type_counts(events(spark, tables_dir))


def daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.daily_customers(purchase_rows_with_repeats(spark, tables_dir))


def daily_spend_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.daily_spend_per_customer(purchase_rows(spark, tables_dir))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers of the last 7 and 30 days, from the stored daily summaries."""
    sketches = reach.daily_buyer_sketches(purchase_rows_with_repeats(spark, tables_dir))
    return reach.active_customers(store_in_run(spark, sketches, "active_customers", "daily_buyers"))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.monthly_sales(purchase_rows(spark, tables_dir))


def monthly_purchase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.monthly_purchase_count(purchase_rows(spark, tables_dir))


def monthly_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.monthly_order_value(purchase_rows(spark, tables_dir))


def monthly_trend_report(spark: SparkSession, tables_dir: str, start: dt.datetime = T.PERIOD_START,
                         end: dt.datetime = T.PERIOD_END) -> DataFrame:
    return T.monthly_trend_report(purchase_rows(spark, tables_dir), start, end)


def purchases_in_period(spark: SparkSession, tables_dir: str, start: dt.datetime = T.PERIOD_START,
                        end: dt.datetime = T.PERIOD_END) -> DataFrame:
    kept = T.purchases_in_period(purchase_rows(spark, tables_dir), start, end)
    return W.enrich_events(kept, catalog(spark, tables_dir)).select(
        "event_time", "price", "user_id", "category_id", "brand")


def approx_daily_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per day estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    p = purchase_rows_with_repeats(spark, tables_dir)
    return (p.groupBy(F.to_date("event_time").alias("purchase_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("estimate"))
            .orderBy(F.asc_nulls_last("purchase_date")))


# Prices

APPROX_PRICE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.summary(purchase_rows(spark, tables_dir), "price")


def price_box(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    return D.box_stats(purchase_rows(spark, tables_dir), "price", whis)


def price_outliers(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    return D.outliers(purchase_rows(spark, tables_dir), "price", whis).select("price", "side")


def approx_price_quantiles(spark: SparkSession, tables_dir: str, levels=APPROX_PRICE_LEVELS,
                           accuracy: int = 10_000) -> DataFrame:
    """p, value: observed prices within n/accuracy ranks of each percentile (one pass)."""
    names = {f"q{i}": p for i, p in enumerate(levels)}
    row = approx_quantiles(purchase_rows(spark, tables_dir), "price", names, accuracy)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.col(n).alias("value")) for n, p in names.items()])).alias("r")
    ).select("r.*")


# Buyers


def user_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_avg_price(purchase_rows(spark, tables_dir))


def user_avg_price_box(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    return D.box_stats(C.user_avg_price(purchase_rows(spark, tables_dir)), "avg_basket_price", whis)


def user_avg_price_outliers(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    avgs = C.user_avg_price(purchase_rows(spark, tables_dir))
    return D.outliers(avgs, "avg_basket_price", whis).select("user_id", "avg_basket_price", "side")


def user_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_frequency(purchase_rows(spark, tables_dir))


def user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_spend(purchase_rows(spark, tables_dir))


def users_below_spend(spark: SparkSession, tables_dir: str, limit: float = C.SPEND_LIMIT) -> DataFrame:
    return C.users_below_spend(purchase_rows(spark, tables_dir), limit)


def users_within_frequency(spark: SparkSession, tables_dir: str, limit: int = C.FREQUENCY_LIMIT) -> DataFrame:
    return C.users_within_frequency(purchase_rows(spark, tables_dir), limit)


def occasional_buyers(spark: SparkSession, tables_dir: str, limit: int = C.OCCASIONAL_LIMIT) -> DataFrame:
    return C.occasional_buyers(purchase_rows(spark, tables_dir), limit)


def customer_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.customer_ranges(purchase_rows(spark, tables_dir))


def frequency_histogram(spark: SparkSession, tables_dir: str, limit: int = C.FREQUENCY_LIMIT,
                        bins: int = 5) -> DataFrame:
    return C.frequency_histogram(purchase_rows(spark, tables_dir), limit, bins)


def spend_histogram(spark: SparkSession, tables_dir: str, limit: float = C.SPEND_LIMIT,
                    bins: int = 5) -> DataFrame:
    return C.spend_histogram(purchase_rows(spark, tables_dir), limit, bins)


def frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.frequency_distribution(purchase_rows(spark, tables_dir))


def spend_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.spend_bands(purchase_rows(spark, tables_dir))


def profile(spark: SparkSession, tables_dir: str, as_of: dt.datetime = C.AS_OF) -> DataFrame:
    """The per-buyer profile, stored in a run folder so every later pass reads it once."""
    prof = C.customer_profile(purchase_rows(spark, tables_dir), as_of)
    return store_in_run(spark, prof, "customer_profile", "profile")


def customer_profile(spark: SparkSession, tables_dir: str, as_of: dt.datetime = C.AS_OF) -> DataFrame:
    return profile(spark, tables_dir, as_of)


# Segments


def segmented(spark: SparkSession, tables_dir: str, as_of: dt.datetime = C.AS_OF) -> DataFrame:
    return S.assign_segments(profile(spark, tables_dir, as_of))


def assign_segments(spark: SparkSession, tables_dir: str, as_of: dt.datetime = C.AS_OF) -> DataFrame:
    return segmented(spark, tables_dir, as_of).select(
        "user_id", "purchase_count", "total_spent", "days_since_last", "segment")


def approx_assign_segments(spark: SparkSession, tables_dir: str, as_of: dt.datetime = C.AS_OF) -> DataFrame:
    return S.approx_assign_segments(profile(spark, tables_dir, as_of)).select(
        "user_id", "total_spent", "segment")


def segment_points(spark: SparkSession, tables_dir: str, segment: str | None = None) -> DataFrame:
    return S.segment_points(segmented(spark, tables_dir), segment)


def segment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.segment_metrics(segmented(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.segment_summary(segmented(spark, tables_dir))


def segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.segment_share(segmented(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(purchase_rows_with_repeats(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str, from_time: dt.datetime = dt.datetime(2022, 12, 31),
                      to_time: dt.datetime = dt.datetime(2023, 2, 28)) -> DataFrame:
    """Moves between segments from one time to a later one, each judged by the purchases up to then."""
    def segments_at(time: dt.datetime) -> DataFrame:
        known = purchase_rows(spark, tables_dir).where(F.col("event_time") <= ntz_literal(time))
        prof = store_in_run(spark, C.customer_profile(known, time), "segment_migration", "profile")
        return S.assign_segments(prof).select("user_id", "segment")

    return cohorts.segment_migration(segments_at(from_time), segments_at(to_time))


# Products, brands, categories and sessions


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = baskets.session_products(purchase_rows_with_repeats(spark, tables_dir))
    return baskets.bought_together(store_in_run(spark, products, "bought_together", "baskets"))


def purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.purchase_paths(W.clean_events(shop_events(spark, tables_dir)))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.abandoned_carts(W.clean_events(shop_events(spark, tables_dir)))


def _enriched_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.enrich_events(purchase_rows(spark, tables_dir), catalog(spark, tables_dir))


def brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.brand_revenue(_enriched_purchases(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_revenue(_enriched_purchases(spark, tables_dir))


def product_event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_event_funnel(events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.session_summary(events(spark, tables_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "dt", "F", "DataFrame", "SparkSession", "C", "D", "P", "S", "T", "W", "EVENT_COLUMNS",
    "approx_quantiles", "catalog", "events", "purchase_rows", "purchase_rows_with_repeats",
    "store_in_run", "catalog_history", "catalog_rows", "shop_events", "baskets", "cohorts", "reach", "annotations"}]
