"""Approximate reports stay within their stated error bounds of the exact ones."""

import os

import numpy as np
import pandas as pd

from cartograph.plans import jobs


def test_approx_daily_customers_within_bound(spark, sf001):
    exact = {r.purchase_date: r.number_of_customers for r in jobs.daily_customers(spark, sf001).collect()}
    approx = {r.purchase_date: r.estimate for r in jobs.approx_daily_customers(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(2, 0.05 * n)


def test_approx_price_quantiles_rank_bound(spark, sf001):
    prices = np.array([r.price for r in jobs.purchase_events(spark, sf001).collect() if r.price is not None])
    n = len(prices)
    for r in jobs.approx_price_quantiles(spark, sf001).collect():
        assert r.value in set(prices)
        assert (prices < r.value).sum() <= (r.p + 0.001) * n
        assert (prices <= r.value).sum() >= (r.p - 0.001) * n


def test_approx_segments_agree_outside_uncertain_ranks(spark, sf001):
    exact = {r.user_id: (r.total_spent, r.segment) for r in jobs.assign_segments(spark, sf001).collect()}
    approx = {r.user_id: r.segment for r in jobs.approx_assign_segments(spark, sf001).collect()}
    assert set(exact) == set(approx)
    totals = np.sort([t for t, _ in exact.values() if t is not None])
    n = len(totals)
    uncertain = set()
    for p in (0.7, 0.9):
        lo, hi = int(np.floor((p - 0.001) * (n - 1))) - 1, int(np.ceil((p + 0.001) * (n - 1))) + 1
        uncertain |= set(totals[max(lo, 0):min(hi, n - 1) + 1])
    for user, (total, seg) in exact.items():
        if total not in uncertain:
            assert approx[user] == seg
