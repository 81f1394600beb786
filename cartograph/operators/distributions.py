"""Distribution kernels over any numeric column: summary, box plot, outliers, histogram, bands, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.operators.quantiles import exact_quantiles, with_scalar

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _values(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return df.where(v.isNotNull() & ~F.isnan(v))


def summary(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of the non-null values.

    One row; with no values count is 0 and the rest null.
    """
    vals = _values(df, col)
    x = F.col(col).cast("double")
    moments = vals.agg(F.count(F.lit(1)).alias("count"), F.avg(x).alias("mean"),
                       F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    q = F.col("q")
    return with_scalar(moments, exact_quantiles(vals, col, QUARTILES), "q").select(
        "count", "mean", "std", "min", q["q1"].alias("q1"), q["median"].alias("median"),
        q["q3"].alias("q3"), "max")


def box_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """whisker_low, q1, median, q3, whisker_high; no row when there is no value.

    Fences lie ``whis`` interquartile ranges outside the box; a whisker is the
    most extreme observed value within its fence and is set to the quartile
    when it would fall inside the box.
    """
    vals = _values(df, col)
    q = F.col("q")
    iqr = q["q3"] - q["q1"]
    v = F.col(col).cast("double")
    fenced = with_scalar(vals.select(v.alias("v")), exact_quantiles(vals, col, QUARTILES), "q").select(
        "v", "q", (q["q1"] - F.lit(whis) * iqr).alias("lf"), (q["q3"] + F.lit(whis) * iqr).alias("uf"))
    ends = fenced.agg(F.any_value("q").alias("q"),
                      F.min(F.when(F.col("v") >= F.col("lf"), F.col("v"))).alias("lo"),
                      F.max(F.when(F.col("v") <= F.col("uf"), F.col("v"))).alias("hi"))
    return ends.where(F.col("q").isNotNull()).select(
        F.least(F.col("lo"), q["q1"]).alias("whisker_low"), q["q1"].alias("q1"),
        q["median"].alias("median"), q["q3"].alias("q3"),
        F.greatest(F.col("hi"), q["q3"]).alias("whisker_high"))


def outliers(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose value lies beyond the whiskers, with ``side`` 'low' or 'high'."""
    v = F.col(col).cast("double")
    box = F.col("_box")
    side = (F.when(v < box["whisker_low"], F.lit("low"))
            .when(v > box["whisker_high"], F.lit("high")))
    return (with_scalar(_values(df, col), box_stats(df, col, whis), "_box")
            .withColumn("side", side).where(F.col("side").isNotNull()).drop("_box"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 5) -> DataFrame:
    """bin, lo, hi, customers over the observed range of the non-null values.

    Bins follow NumPy: equal widths between the minimum and the maximum,
    left-closed, the last bin closed at both ends, empty bins kept, and a
    constant column widened by 0.5 each way.  A value's bin is one plus the
    number of inner edges at or below it.  No values give no rows.
    """
    vals = _values(df, col)
    v = F.col(col).cast("double")
    rng_row = vals.agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("vmin"), F.max(v).alias("vmax"))
    same = F.col("vmin") == F.col("vmax")
    edges = rng_row.select(
        "n", F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"))
    edges = edges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    r = F.col("r")
    edges_below = sum((F.col("v") >= r["lo"] + F.lit(i) * r["w"]).cast("int") for i in range(1, bins))
    counts = (with_scalar(vals.select(v.alias("v")), edges, "r")
              .select((F.lit(1) + edges_below).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("customers")))
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (with_scalar(all_bins.join(counts, on="bin", how="left"), edges, "r")
            .where(r["n"] > 0)
            .select(b, (r["lo"] + (b - 1) * r["w"]).alias("lo"),
                    F.when(b == bins, r["hi"]).otherwise(r["lo"] + b * r["w"]).alias("hi"),
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("bin"))


def right_closed_bands(df: DataFrame, col: str, edges: Sequence[float],
                       labels: Sequence[str]) -> DataFrame:
    """band, band_order, customers for right-closed bands (e0, e1], (e1, e2], ...

    ``edges`` has one more entry than ``labels``; the last edge may be
    ``float('inf')``.  Values at or below the first edge, and nulls, are in no
    band.  Every band appears, with 0 when empty.
    """
    v = F.col(col).cast("double")
    band = None
    for i, label in enumerate(labels):
        cond = (v > F.lit(edges[i])) & (v <= F.lit(edges[i + 1]))
        band = F.when(cond, F.lit(i + 1)) if band is None else band.when(cond, F.lit(i + 1))
    counts = df.select(band.alias("band_order")).where(F.col("band_order").isNotNull()).groupBy(
        "band_order").agg(F.count(F.lit(1)).alias("customers"))
    spark = df.sparkSession
    bands = spark.createDataFrame([(label, i + 1) for i, label in enumerate(labels)],
                                  "band string, band_order int")
    return (bands.join(counts, on="band_order", how="left")
            .select("band", "band_order",
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("band_order"))


def share_of_total(counts: DataFrame, count_col: str = "count", pct_col: str = "pct") -> DataFrame:
    """Add ``pct`` (100 * count / total) and ``is_largest`` (count equals the highest count).

    The total and the maximum come from a scalar subquery over the grouped
    rows, so no unpartitioned window gathers them into one task.
    """
    tot = F.col("_tot")
    return (with_scalar(counts, counts.agg(F.sum(count_col).alias("total"), F.max(count_col).alias("top")), "_tot")
            .withColumn(pct_col, F.lit(100.0) * F.col(count_col) / tot["total"])
            .withColumn("is_largest", F.col(count_col) == tot["top"])
            .drop("_tot"))
