"""How many purchases each buyer will make, by the BG/NBD model of repeat purchases (Fader, Hardie and Lee, 2005).

Buyers come back at random at a rate of their own and may stop for good after any visit.  Rates follow a gamma
distribution (r, alpha) and the chances of stopping a beta distribution (a, b).  A buyer counts with three figures only: repeats
(days with purchases after the first one), days from the first to the last of them, and days from the first one until now.
Days are counted and not purchases, as the items of one basket don't come independently of each other.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.functions.calendar import MICROS_PER_DAY, ntz_literal

_STEP = 1e-4  # of a parameter's logarithm, for slopes
_LONGEST = 1.0  # change of a parameter's logarithm in one iteration
_LIMIT = 10.0  # largest size of a parameter's logarithm
_ENOUGH = 1e-6  # gain of likelihood per buyer at which the fit ends


class PurchaseModel(NamedTuple):
    """Fitted parameters; times are in days."""

    r: float
    alpha: float
    a: float
    b: float
    basket: float = 1.0  # mean purchases on a day with any


START = PurchaseModel(1.0, 30.0, 1.0, 3.0)

def purchase_histories(purchases: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """user_id, purchases, repeats, last_day, age of every buyer with a purchase before ``cutoff``.

    ``last_day`` and ``age`` are days from the first day with purchases to the last one and to the cutoff.
    """
    now = ntz_literal(cutoff)
    days = (purchases.where(F.col("user_id").isNotNull() & (F.col("event_time") < now))
            .groupBy("user_id", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("purchases")))
    first = F.min("day")
    age = F.timestamp_diff("MICROSECOND", first.cast("timestamp_ntz"), now) / MICROS_PER_DAY
    return days.groupBy("user_id").agg(
        F.sum("purchases").alias("purchases"), (F.count(F.lit(1)) - 1).alias("repeats"),
        F.datediff(F.max("day"), first).alias("last_day"), age.alias("age"))


def history_groups(histories: DataFrame) -> DataFrame:
    """(repeats, last_day, age, buyers, purchases): buyers with the same history, and what they bought in all."""
    return histories.groupBy("repeats", "last_day", "age").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, place = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(v) for v in distinct])[place]


def log_likelihood(model: PurchaseModel, repeats: np.ndarray, last_day: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Logarithm of the likelihood of each history."""
    r, alpha, a, b, _ = model
    common = (_log_gamma(r + repeats) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(b)
              + _log_gamma(b + repeats) - _log_gamma(a + b + repeats))
    active = -(r + repeats) * np.log(alpha + age)
    stopped = math.log(a) - np.log(b + np.maximum(repeats, 1) - 1) - (r + repeats) * np.log(alpha + last_day)
    return common + np.where(repeats > 0, np.logaddexp(active, stopped), active)


def _slopes(groups: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of all buyers, its gradient and the sum of squared slopes, for parameters with logarithms ``at``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(21)
        for batch in batches:
            *history, buyers = (c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns)
            here = log_likelihood(PurchaseModel(*np.exp(at)), *history)
            slopes = np.stack([log_likelihood(PurchaseModel(*np.exp(at + move)), *history)
                               - log_likelihood(PurchaseModel(*np.exp(at - move)), *history)
                               for move in _STEP * np.eye(4)]) / (2 * _STEP)
            sums += np.concatenate([[here @ buyers], slopes @ buyers, ((slopes * buyers) @ slopes.T).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(21), pa.int32()), pa.array(sums)], names=["place", "value"])

    parts = groups.select("repeats", "last_day", "age", "buyers").mapInArrow(add_up, "place int, value double")
    sums = np.array([r[1] for r in parts.groupBy("place").agg(F.sum("value")).orderBy("place").collect()])
    return (sums[0], sums[1:5], sums[5:].reshape(4, 4)) if len(sums) else (0.0, np.zeros(4), np.zeros((4, 4)))


def fit_purchase_model(groups: DataFrame, iterations: int = 60) -> PurchaseModel:
    """The most likely parameters for stored ``groups`` of histories (``START`` if there are none).

    Each iteration is one pass over the groups, which tasks reduce to 21 sums.  The step follows the
    gradient, scaled by the squared slopes (Berndt, Hall, Hall and Hausman), and is halved until it gains.
    """
    buyers, purchases, days = groups.agg(
        F.sum("buyers"), F.sum("purchases"), F.sum((F.col("repeats") + 1) * F.col("buyers"))).first()
    if not buyers:
        return START
    best = np.log(START[:4])
    value, gradient, squares = _slopes(groups, best)
    step = None
    for _ in range(iterations):
        if step is None:
            step = np.linalg.solve(squares + 1e-6 * buyers * np.eye(4), gradient)
            step *= min(1.0, _LONGEST / max(np.abs(step).max(), 1e-300))
        tried = np.clip(best + step, -_LIMIT, _LIMIT)
        found = _slopes(groups, tried)
        gain = found[0] - value
        if gain > 0:
            best, (value, gradient, squares), step = tried, found, None
        else:
            step = step / 2
        if abs(gain) < _ENOUGH * buyers:
            break
    return PurchaseModel(*map(float, np.exp(best)), purchases / days)


def expected_repeats(model: PurchaseModel, repeats: np.ndarray, last_day: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
    """Days with purchases that buyers with these histories are expected to have in the next ``days`` days.

    This is the chance that the buyer is active still, times an active buyer's rate, added up over the coming days.
    """
    r, alpha, a, b, _ = model
    time = alpha + age
    log_odds = math.log(a) - np.log(b + np.maximum(repeats, 1) - 1) + (r + repeats) * np.log(time / (alpha + last_day))
    active = np.where(repeats > 0, np.exp(-np.logaddexp(0, log_odds)), 1.0)
    total = np.zeros(len(repeats))
    for point, weight in zip(*np.polynomial.legendre.leggauss(16), strict=True):
        total += weight * days / 2 * _rate_left(model, repeats, time, days * (point + 1) / 2)
    return active * total


def _rate_left(model: PurchaseModel, repeats: np.ndarray, time: np.ndarray, day: float) -> np.ndarray:
    """Mean rate, ``day`` days from now, of buyers who are active now.

    Some will have stopped by then, which the hypergeometric series F(a + b - r - 1, a; a + b + repeats; z) accounts for.
    """
    r, _, a, b, _ = model
    z = day / (time + day)
    term = np.ones(len(repeats))
    total, n = term.copy(), 0
    while np.any(np.abs(term) > 1e-12 * (1 - z) * np.abs(total)):
        term = term * (a + b - r - 1 + n) * (a + n) / ((a + b + repeats + n) * (n + 1)) * z
        total += term
        n += 1
    return (r + repeats) / time * (1 - z) ** a * total


def expected_purchases(histories: DataFrame, model: PurchaseModel, days: float) -> DataFrame:
    """user_id, purchases so far and the number expected in the ``days`` days after the cutoff of ``histories``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (2, 3, 4))
            expected = pa.array(model.basket * expected_repeats(model, *history, days))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), expected],
                                             names=["user_id", "purchases", "expected_purchases"])

    return histories.select("user_id", "purchases", "repeats", "last_day", "age").mapInArrow(
        score, "user_id long, purchases long, expected_purchases double")
