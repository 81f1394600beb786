"""Purchases to expect from each buyer, and the stored model behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartograph.operators import repeat_purchases as R
from cartograph.plans.common import purchase_rows, store
from cartograph.session import run_folder


def save_model(spark: SparkSession, model: R.PurchaseModel, path: str) -> None:
    spark.createDataFrame([model], "r double, alpha double, a double, b double, basket double").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> R.PurchaseModel:
    """A model that an earlier run has fitted, to score buyers with ``repeat_purchases.expected_purchases``."""
    return R.PurchaseModel(*spark.read.parquet(path).select(*R.PurchaseModel._fields).first())


def expected_purchases(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2023, 2, 1), days: float = 28,
                       folder: str | None = None) -> DataFrame:
    """How many purchases every buyer known at ``cutoff`` is expected to make in the ``days`` days from then on.

    Only purchases before the cutoff are used.  The histories and the fitted model stay in ``folder``.
    """
    folder = folder or run_folder(spark, "expected_purchases")
    histories = store(R.purchase_histories(purchase_rows(spark, tables_dir), cutoff), f"{folder}/histories")
    save_model(spark, R.fit_purchase_model(store(R.history_groups(histories), f"{folder}/groups")), f"{folder}/model")
    return R.expected_purchases(histories, load_model(spark, f"{folder}/model"), days)
