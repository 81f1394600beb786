"""Values of the segmentation jobs against the reports and tables they build on."""

import os

import numpy as np
import pytest
from cartograph.plans import jobs, loads
from cartograph.plans import segmentation as G


@pytest.fixture(scope="module")
def customers(spark, sf0001):
    return G.segment_customers(spark, sf0001).toPandas()


def test_segments_and_profile_equal_the_reports(spark, sf0001, customers):
    want = {r.user_id: (r.purchase_count, r.total_spent, r.segment) for r in jobs.assign_segments(spark, sf0001).collect()}
    got = {None if np.isnan(u) else int(u): (n, None if np.isnan(s) else s, g) for u, n, s, g in
           zip(customers.user_id.astype(float), customers.purchase_count, customers.total_spent, customers.segment)}
    assert got == want


def test_coordinates_are_centred_and_uncorrelated(customers):
    xy = customers[["pca1", "pca2"]].to_numpy()
    assert np.allclose(xy.mean(0), 0, atol=1e-9)
    cov = np.cov(xy, rowvar=False)
    assert abs(cov[0, 1]) < 1e-9 and cov[0, 0] >= cov[1, 1]


def test_export_holds_every_customer(spark, sf0001, customers):
    rows = G.export_customer_segments(spark, sf0001).toPandas()
    assert list(rows.columns) == G.EXPORT_COLUMNS
    assert sorted(rows.purchase_count) == sorted(customers.purchase_count)
    assert rows.segment.value_counts().to_dict() == customers.segment.value_counts().to_dict()


def test_cluster_profiles_are_means_of_the_clusters(spark, sf0001, customers):
    rows = G.cluster_profiles(spark, sf0001).toPandas()
    want = customers.groupby("cluster").agg(n=("cluster", "size"), count=("purchase_count", "mean"))
    assert list(rows.customers) == list(want.n)
    assert np.allclose(rows.avg_purchase_count, want["count"])


def test_every_landed_buyer_is_scored(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    landed = loads.ingest_event_files(spark, tables).where("event_type = 'purchase'").select("user_id").distinct()
    scored = G.score_new_buyers(spark, tables)
    assert sorted(map(str, scored.select("user_id").collect())) == sorted(map(str, landed.collect()))
