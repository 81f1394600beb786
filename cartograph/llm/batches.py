"""How much text a task hands to Python at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Jobs run inside pass rows to Python in batches of about ``size``, so a task needs little memory beside its heap."""
    before = spark.conf.get(_SETTING)
    spark.conf.set(_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(_SETTING, before)
