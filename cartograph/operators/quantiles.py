"""Exact interpolated quantiles that scale to any number of values.

Quantile p of the sorted non-null values x0..x(n-1) is the linear
interpolation at position p*(n-1), as in pandas and NumPy.  Spark's exact
``percentile`` keeps every distinct value of a group in one buffer, and a
global sort-and-rank moves everything into one partition; neither holds for
billions of per-buyer totals.  This kernel instead selects ranks in three
distributed passes:

1. ``percentile_approx`` brackets each target rank between two values whose
   ranks are within ``margin`` of it (its rank error is at most n/accuracy);
2. one aggregate counts the values below each bracket exactly, and widens a
   bracket to the open end in the rare case the approximation missed it (only
   possible for tiny inputs);
3. the values inside the brackets - about 2*margin*n of them, grouped by
   value so repeats cost one row - are ranked per quantile with a window.

Every pass reads the input, so callers with an expensive input should persist
or checkpoint it first.  The one-row result of each pass reaches the next as a
scalar subquery, evaluated once and broadcast as a literal; each pass
references it in exactly one projection so plans stay small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def scalar_row(df: DataFrame) -> Column:
    """The single row of ``df`` as a struct column usable in any other query."""
    return df.select(F.struct(*df.columns).alias("s")).scalar()


def with_scalar(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """``df`` plus a struct column ``name`` holding the single row of ``one_row``."""
    return df.select("*", scalar_row(one_row).alias(name))


def numeric_values(df: DataFrame, col: str) -> DataFrame:
    """Column ``v``: the non-null, non-NaN values of ``col`` as doubles."""
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def exact_quantiles(df: DataFrame, col: str, probs: Mapping[str, float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: ``n`` (non-null values) and one column per name in ``probs``.

    Quantiles are null when there is no value.
    """
    names = list(probs)
    ps = [float(probs[k]) for k in names]
    k = len(ps)
    margin = 2.0 / accuracy
    vals = numeric_values(df, col)
    v = F.col("v")

    # Pass 1: n and approximate brackets.
    lo_p = [max(p - margin, 0.0) for p in ps]
    hi_p = [min(p + margin, 1.0) for p in ps]
    pass1 = vals.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("v", lo_p + hi_p, accuracy).alias("b"))

    # Pass 2: target ranks, exact counts below / up to each bracket.
    t2 = with_scalar(vals, pass1, "s1")
    n = F.col("s1.n")
    pos = [F.lit(p) * (n - 1) for p in ps]
    r0 = [F.floor(x) for x in pos]
    lo = [F.col("s1.b")[i] if ps[i] - margin > 0 else F.lit(None).cast("double") for i in range(k)]
    hi = [F.col("s1.b")[k + i] if ps[i] + margin < 1 else F.lit(None).cast("double") for i in range(k)]
    t2 = t2.select("v", n.alias("n"), F.array(*pos).alias("pos"), F.array(*r0).alias("r0"),
                   F.array(*[F.least(r + 1, n - 1) for r in r0]).alias("r1"),
                   F.array(*lo).alias("lo"), F.array(*hi).alias("hi"))
    pass2 = t2.agg(
        F.any_value("n").alias("n"), F.any_value("pos").alias("pos"), F.any_value("r0").alias("r0"),
        F.any_value("r1").alias("r1"), F.any_value("lo").alias("lo"), F.any_value("hi").alias("hi"),
        F.array(*[F.count_if(v < F.col("lo")[i]) for i in range(k)]).alias("below"),
        F.array(*[F.count_if(v <= F.col("hi")[i]) for i in range(k)]).alias("upto"))

    # Pass 3: widen brackets that missed, then rank the values inside each bracket.
    s = F.col("s2")
    t3 = with_scalar(vals, pass2, "s2")
    lo_ok = [s["lo"][i].isNotNull() & (s["below"][i] <= s["r0"][i]) for i in range(k)]
    hi_ok = [s["hi"][i].isNotNull() & (s["upto"][i] > s["r1"][i]) for i in range(k)]
    inside = [(~lo_ok[i] | (v >= s["lo"][i])) & (~hi_ok[i] | (v <= s["hi"][i])) for i in range(k)]
    tags = F.array(*[F.when(inside[i], F.lit(i)) for i in range(k)])
    cand = (t3.select(tags.alias("tags"), "v")
            .select(F.explode(F.filter("tags", lambda t: t.isNotNull())).alias("i"), "v")
            .groupBy("i", "v").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = with_scalar(cand.withColumn("cum", F.sum("c").over(w)), pass2, "s2")
    below_i = F.when(lo_ok_at(s, F.col("i")), s["below"][F.col("i")]).otherwise(F.lit(0))
    last = below_i + F.col("cum") - 1
    first = last - F.col("c") + 1
    r0_i, r1_i = s["r0"][F.col("i")], s["r1"][F.col("i")]
    picked = ranked.groupBy("i").agg(
        F.max(F.when((first <= r0_i) & (r0_i <= last), v)).alias("x0"),
        F.max(F.when((first <= r1_i) & (r1_i <= last), v)).alias("x1"),
        F.any_value(s["pos"][F.col("i")] - r0_i).alias("frac"))
    per_q = picked.select("i", (F.col("x0") + F.col("frac") * (F.col("x1") - F.col("x0"))).alias("q"))
    wide = per_q.groupBy().agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(names[i])
                                 for i in range(k)])
    return with_scalar(wide, pass1.select("n"), "_count").select(F.col("_count.n").alias("n"), *names)


def lo_ok_at(s: Column, i: Column) -> Column:
    """Whether the lower bracket of quantile ``i`` is usable (it does not pass the target rank)."""
    return s["lo"][i].isNotNull() & (s["below"][i] <= s["r0"][i])


def approx_quantiles(df: DataFrame, col: str, probs: Mapping[str, float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: ``n`` and one column per name, each an observed value within n/accuracy ranks.

    One pass with bounded memory per task, for inputs where exact ranks are not required.
    """
    names = list(probs)
    vals = numeric_values(df, col)
    out = vals.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("v", [float(probs[k]) for k in names], accuracy).alias("q"))
    return out.select("n", *[F.col("q")[i].alias(names[i]) for i in range(len(names))])
