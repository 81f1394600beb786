"""The three stored source tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
CATALOG_ROWS = "catalog_rows"
LANDING_LINES = "landing_lines"
CATALOG_HISTORY = "catalog_history"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log: six event columns and ``source_file``."""
    return read_table(spark, tables_dir, SHOP_EVENTS)


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue rows, one to four partial rows per product."""
    return read_table(spark, tables_dir, CATALOG_ROWS)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of the catalogue's attributes."""
    return read_table(spark, tables_dir, CATALOG_HISTORY)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed, not yet loaded CSV files."""
    return read_table(spark, tables_dir, LANDING_LINES)
