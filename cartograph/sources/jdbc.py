"""Writing a table to a relational database in batches and reading a query back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_SIZE = 1_000


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = BATCH_SIZE,
               column_types: str | None = None) -> None:
    """Write ``df`` to ``table`` with one INSERT batch per ``batch_size`` rows and partition.

    ``column_types`` (e.g. ``"brand VARCHAR(1024)"``) overrides generated column types.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read the result of ``query``; with a numeric ``partition_column``, read in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def database_round_trip(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                        column_types: str | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` in batches, then read it back through a query."""
    jdbc_write(df, url, table, properties, "overwrite", BATCH_SIZE, column_types)
    return jdbc_read(df.sparkSession, url, f"SELECT * FROM {table}", properties)
