"""The purchase model: recovers simulated buyers, agrees with plain sums, and beats the average on months held out."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from cartograph.operators import repeat_purchases as R
from cartograph.plans import forecasts
from cartograph.schemas import EVENT_LOG_SCHEMA
from cartograph.sources.tables import shop_events

TRUE = R.PurchaseModel(0.8, 15.0, 0.9, 4.0)


def _simulate(model, ages, days, seed=1):
    """Made-up buyers, walked through purchase by purchase: repeats, last day, and repeats in the ``days`` after their age."""
    rng = np.random.default_rng(seed)
    rows = []
    for age in ages:
        rate, stop = rng.gamma(model.r, 1 / model.alpha), rng.beta(model.a, model.b)
        time, repeats, last, later = 0.0, 0, 0.0, 0
        while True:
            time += rng.exponential(1 / max(rate, 1e-12))
            if time > age + days:
                break
            if time <= age:
                repeats, last = repeats + 1, time
            else:
                later += 1
            if rng.random() < stop:
                break
        rows.append((repeats, last, age, later))
    return np.array(rows, dtype=float).T


def test_fit_recovers_simulated_buyers(spark, tmp_path):
    repeats, last, age, later = _simulate(TRUE, np.random.default_rng(0).integers(50, 400, 30_000), 60)
    rows = pd.DataFrame({"repeats": repeats, "last_day": last, "age": age, "buyers": 1, "purchases": 2 * repeats + 2})
    spark.createDataFrame(rows).write.parquet(f"{tmp_path}/groups")
    model = R.fit_purchase_model(spark.read.parquet(f"{tmp_path}/groups"))
    assert model.r / model.alpha == pytest.approx(TRUE.r / TRUE.alpha, rel=0.1)
    assert model.a / (model.a + model.b) == pytest.approx(TRUE.a / (TRUE.a + TRUE.b), rel=0.1)
    assert model.basket == 2
    expected = R.expected_repeats(model, repeats, last, age, 60)
    for group in (repeats == 0, (repeats > 0) & (repeats < 5), repeats >= 5, last < age / 2):
        assert expected[group].mean() == pytest.approx(later[group].mean(), rel=0.1)


def test_expected_repeats_equal_sums_over_rates_and_chances():
    model, days = R.PurchaseModel(1.5, 20.0, 1.3, 2.5), 45
    rates = (np.arange(4000) + 0.5) / 4000
    stops = ((np.arange(800) + 0.5) / 800)[:, None]
    for x, last, age in [(0, 0, 80), (1, 10, 80), (4, 75, 80), (6, 30, 200)]:
        prior = rates ** (model.r - 1) * np.exp(-model.alpha * rates) * stops ** (model.a - 1) * (1 - stops) ** (model.b - 1)
        active = prior * rates ** x * (1 - stops) ** x * np.exp(-rates * age)
        stopped = prior * rates ** x * stops * (1 - stops) ** max(x - 1, 0) * np.exp(-rates * last) if x else 0
        coming = (1 - np.exp(-rates * stops * days)) / stops
        want = (active * coming).sum() / (active + stopped).sum()
        got = R.expected_repeats(model, *(np.array([float(v)]) for v in (x, last, age)), days)[0]
        assert got == pytest.approx(want, rel=0.01)
        likelihood = math.exp(R.log_likelihood(model, *(np.array([float(v)]) for v in (x, last, age)))[0])
        assert likelihood == pytest.approx(np.sum(active + stopped) / prior.sum(), rel=0.01)


def test_buyers_with_extreme_histories_get_finite_numbers():
    model = R.PurchaseModel(0.7, 40.0, 4.5e-5, 4e-4)
    got = R.expected_repeats(model, np.array([0.0, 3000, 3000, 1]), np.array([0.0, 3650, 100, 0]), np.array([0.0, 3650, 3650, 3650]), 28)
    assert np.isfinite(got).all() and (got >= 0).all()
    assert got[1] == pytest.approx(3000 / 3690 * 28, rel=0.01) and got[2] < 1e-6


def test_forecast_beats_the_average_and_ignores_later_events(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    cutoff, end = dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    found = forecasts.expected_purchases(spark, tables, folder=f"{tmp_path}/whole").toPandas().set_index("user_id")
    events = pd.read_parquet(f"{tables}/shop_events.parquet").drop(columns="source_file").drop_duplicates()
    bought = events[(events.event_type == "purchase") & events.user_id.notna()]
    before = bought[bought.event_time < cutoff].groupby("user_id").size()
    assert found.purchases.to_dict() == before.to_dict()
    later = bought[(bought.event_time >= cutoff) & (bought.event_time < end)].groupby("user_id").size()
    later = later.reindex(found.index, fill_value=0)
    assert ((found.expected_purchases - later) ** 2).mean() < 0.8 * ((later - later.mean()) ** 2).mean()

    shop_events(spark, tables).where(f"event_time < '{cutoff}'").write.parquet(f"{tmp_path}/shop_events.parquet")
    again = forecasts.expected_purchases(spark, str(tmp_path), folder=f"{tmp_path}/past").toPandas().set_index("user_id")
    pd.testing.assert_frame_equal(again.sort_index(), found.sort_index(), rtol=1e-6)
    assert forecasts.load_model(spark, f"{tmp_path}/past/model").basket > 1


def test_no_buyers_give_no_rows(spark, tmp_path):
    spark.createDataFrame([(None, "purchase", 1, 1.0, 1, "s", "f")], EVENT_LOG_SCHEMA).write.parquet(
        f"{tmp_path}/shop_events.parquet")
    assert forecasts.expected_purchases(spark, str(tmp_path)).collect() == []
