"""Inputs shared by the jobs, and storing an intermediate result in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartograph.operators.warehouse import clean_events, consolidate_items, dedup_events, purchases
from cartograph.session import run_folder
from cartograph.sources.tables import catalog_rows, shop_events


def events(spark: SparkSession, tables_dir: str, in_chains: bool = False) -> DataFrame:
    """Distinct events of the stored log (NaN price as null), on request laid out for ``drop_near_repeats``."""
    return dedup_events(shop_events(spark, tables_dir), in_chains)


def purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase events.  The type filter is pushed below the dedup into the scan."""
    return purchases(events(spark, tables_dir))


def purchase_rows_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows before deduplication, for reports that only count distinct values."""
    return purchases(clean_events(shop_events(spark, tables_dir)))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated catalogue, one row per product.

    It is stored first: Spark splits a hot product's rows over several tasks only if
    the catalogue is not aggregated in the stage that joins it.
    """
    return store_in_run(spark, consolidate_items(catalog_rows(spark, tables_dir)), "catalog", "items")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table.

    Cuts the lineage so that later passes read the stored rows instead of
    recomputing shuffles, and survives the loss of executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_in_run(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Store ``df`` in a new run folder of ``job`` under the shared root."""
    return store(df, f"{run_folder(spark, job)}/{name}")
