"""Customer clustering and segmentation jobs.

The per-buyer profile is stored once per run; every feature, model and
report below reads it.  Fitted models and the scaler's moments are saved in
the run folder so new buyers can be scored later without refitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.operators import clustering as K
from cartograph.operators import customers as C
from cartograph.operators import segments as S
from cartograph.operators import warehouse as W
from cartograph.plans.common import purchase_rows, store
from cartograph.schemas import EVENT_COLUMNS
from cartograph.session import run_folder
from cartograph.sources import landing as L

ELBOW_KS = range(1, 11)
SILHOUETTE_KS = range(2, 11)
SAMPLED_SILHOUETTE_POINTS = 2_000
N_INIT = 10
SEED = 42
CLUSTERS = 4


def _profile(spark: SparkSession, tables_dir: str, folder: str, as_of: dt.datetime = C.AS_OF) -> DataFrame:
    return store(C.customer_profile(purchase_rows(spark, tables_dir), as_of), f"{folder}/profile")


def _z(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    return store(K.standardized_features(_profile(spark, tables_dir, folder)), f"{folder}/features")


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _z(spark, tables_dir, run_folder(spark, "standardized_features"))


def elbow_frequency(spark: SparkSession, tables_dir: str, limit: int = C.OCCASIONAL_LIMIT) -> DataFrame:
    """Exact k-means inertia over the purchase counts of buyers with fewer than ``limit`` purchases."""
    buyers = C.occasional_buyers(purchase_rows(spark, tables_dir), limit)
    return K.elbow_1d(buyers, "purchases", list(ELBOW_KS))


def elbow_features(spark: SparkSession, tables_dir: str, n_init: int = N_INIT) -> DataFrame:
    z = _z(spark, tables_dir, run_folder(spark, "elbow_features"))
    return K.elbow(z, ELBOW_KS, n_init, SEED)


def squared_silhouette_scores(spark: SparkSession, tables_dir: str, n_init: int = N_INIT) -> DataFrame:
    """k, silhouette for k = 2..10 over all buyers, with squared Euclidean distances.

    Squared distances to a cluster follow from its size and sums, so every buyer is scored exactly
    without pairing buyers, however many there are.
    """
    z = _z(spark, tables_dir, run_folder(spark, "squared_silhouette_scores"))
    vectors = K.assemble(z).select(K.VECTOR).persist()
    try:
        models = K.fit_sweep(vectors, SILHOUETTE_KS, n_init, SEED)
        scores = K.squared_silhouettes(vectors, models)
    finally:
        vectors.unpersist()
    return spark.createDataFrame(scores, "k int, silhouette double")


def sampled_silhouette(spark: SparkSession, tables_dir: str, n_init: int = N_INIT,
                       max_points: int = SAMPLED_SILHOUETTE_POINTS) -> DataFrame:
    """k, silhouette, sample_size over a hash-chosen sample of at most ``max_points`` buyers."""
    folder = run_folder(spark, "sampled_silhouette")
    z = _z(spark, tables_dir, folder)
    vectors = K.assemble(z).select(K.VECTOR).persist()
    try:
        models = K.fit_sweep(vectors, SILHOUETTE_KS, n_init, SEED)
    finally:
        vectors.unpersist()
    sample = store(K.hash_sample(z, max_points).select(*z.columns), f"{folder}/sample")
    return K.silhouette(K.label_all(sample, models), list(SILHOUETTE_KS), max_points, sample_only=True).select(
        "k", "silhouette", "sample_size")


def best_k(spark: SparkSession, tables_dir: str, n_init: int = N_INIT) -> DataFrame:
    return K.best_k(squared_silhouette_scores(spark, tables_dir, n_init))


def fit_clusters(z: DataFrame, folder: str, k: int = CLUSTERS, n_init: int = N_INIT) -> KMeansModel:
    """Fit k-means on standardised features and save the model under ``folder``."""
    vectors = K.assemble(z).select(K.VECTOR).persist()
    try:
        model = K.fit_kmeans(vectors, k, n_init, SEED)
    finally:
        vectors.unpersist()
    model.write().overwrite().save(f"{folder}/kmeans")
    return model


def assign_clusters(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    folder = run_folder(spark, "assign_clusters")
    z = _z(spark, tables_dir, folder)
    model = fit_clusters(z, folder, k)
    return K.assign_clusters(z, model).select("user_id", "cluster")


def cluster_profiles(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """cluster, customers and mean raw purchase count, spend, order value and recency."""
    folder = run_folder(spark, "cluster_profiles")
    prof = _profile(spark, tables_dir, folder)
    scaled = K.standardize(prof.select(
        "user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in K.FEATURES],
        *[F.col(c).alias(f"raw_{c}") for c in K.FEATURES]))
    model = fit_clusters(scaled.select("user_id", *K.Z_FEATURES), folder, k)
    labelled = K.assign_clusters(scaled, model)
    return (labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(f"raw_{c}").alias(f"avg_{c}") for c in K.FEATURES])
        .orderBy("cluster"))


def pca_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = _z(spark, tables_dir, run_folder(spark, "pca_coordinates"))
    comps, _ = K.fit_pca(z)
    return K.project(z, comps).select("user_id", "pca1", "pca2")


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = _z(spark, tables_dir, run_folder(spark, "pca_variance"))
    _, ratios = K.fit_pca(z)
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)], "component int, variance_ratio double")


SEGMENT_COLUMNS = ["user_id", "purchase_count", "total_spent", "avg_order_value", "first_purchase",
                   "last_purchase", "days_since_last", "customer_lifetime", "cluster", "segment", "pca1", "pca2"]
EXPORT_COLUMNS = ["user_id", "segment", "cluster", "purchase_count", "total_spent"]
EXPORT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("segment", T.StringType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("purchase_count", T.LongType()),
    T.StructField("total_spent", T.DoubleType())])


def build_segments(prof: DataFrame, folder: str, k: int = CLUSTERS) -> DataFrame:
    """Profile plus cluster, segment and PCA coordinates: row-wise projections, no joins.

    Standardisation and the segment thresholds reach each row as broadcast
    scalars, the cluster comes from the model's ``transform`` and the PCA
    coordinates are column arithmetic, so the profile is never shuffled.
    """
    filled = prof.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}")
                                for c in K.FEATURES])
    fcols = [f"f_{c}" for c in K.FEATURES]
    mom = K.moments(filled, fcols)
    scaled = K.apply_moments(filled, mom, fcols, prefix="z_")
    zcols = [f"z_f_{c}" for c in K.FEATURES]
    z = scaled.select("user_id", *[F.col(a).alias(b) for a, b in zip(zcols, K.Z_FEATURES)])
    model = fit_clusters(z, folder, k)
    mom.write.mode("overwrite").parquet(f"{folder}/scaler")
    comps, _ = K.fit_pca(z)
    renamed = scaled.select(*prof.columns, *[F.col(a).alias(b) for a, b in zip(zcols, K.Z_FEATURES)])
    clustered = K.assign_clusters(renamed, model)
    projected = K.project(clustered, comps)
    return S.assign_segments(projected).select(*SEGMENT_COLUMNS)


def segment_customers(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Per-buyer table with profile, cluster, segment and PCA coordinates; stored and exported as CSV."""
    folder = run_folder(spark, "segment_customers")
    prof = _profile(spark, tables_dir, folder)
    table = store(build_segments(prof, folder, k), f"{folder}/customers")
    export_segments(table, f"{folder}/export")
    return table


def export_segments(df: DataFrame, path: str) -> None:
    """Write user_id, segment, cluster, purchase_count, total_spent as headed CSV files."""
    df.select(*EXPORT_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(EXPORT_SCHEMA).csv(path)


def export_customer_segments(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """The exported CSV folder of ``segment_customers``, read back."""
    folder = run_folder(spark, "export_customer_segments")
    prof = _profile(spark, tables_dir, folder)
    export_segments(build_segments(prof, folder, k), f"{folder}/export")
    return read_export(spark, f"{folder}/export")


def score_new_buyers(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Clusters for buyers in newly landed event files, from the model fitted on the loaded history.

    The scaler's moments and the k-means model are fitted on the stored log,
    saved, and loaded back to score; new buyers' profiles cover their history
    plus the landed rows (distinct events, as in the incremental load).
    """
    from cartograph.plans.loads import all_staged, load_landed_events

    folder = run_folder(spark, "score_new_buyers")
    history = _profile(spark, tables_dir, folder)
    filled = K.feature_matrix(history)
    mom = K.moments(filled, K.FEATURES)
    mom.write.mode("overwrite").parquet(f"{folder}/scaler")
    z = K.apply_moments(filled, spark.read.parquet(f"{folder}/scaler"), K.FEATURES).select("user_id", *K.Z_FEATURES)
    fit_clusters(z, folder, k)

    merged = load_landed_events(spark, tables_dir, folder)
    landed = L.good_events(all_staged(spark, tables_dir, L.EVENT_FOLDER, folder))
    landed_buyers = W.purchases(landed.select(*EVENT_COLUMNS)).select("user_id").distinct()
    new_rows = W.purchases(merged.select(*EVENT_COLUMNS)).join(
        landed_buyers, merged["user_id"].eqNullSafe(landed_buyers["user_id"]), "left_semi").select(*EVENT_COLUMNS)
    new_prof = C.customer_profile(new_rows)
    scaler = spark.read.parquet(f"{folder}/scaler")
    model = KMeansModel.load(f"{folder}/kmeans")
    z_new = K.apply_moments(K.feature_matrix(new_prof), scaler, K.FEATURES)
    return K.assign_clusters(z_new, model).select("user_id", *K.FEATURES, "cluster")
