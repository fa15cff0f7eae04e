"""Exact order statistics and least-squares fits as aggregations.

``exact_medians`` never sorts a whole group in one task: rows are first
reduced to (group, value, count) with a partial aggregate, and the running
counts are taken over those distinct values only, so a group that holds a
third of all rows costs as much as its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, groups: list[str], value: str, out_type: str = "decimal(22,8)") -> DataFrame:
    """Per group: ``n`` (non-NULL values), ``lower_median`` (value at
    position ceil(n/2)), ``upper_median`` (position floor(n/2)+1) and
    ``median`` (their mean: the middle value, or the mean of the two middle
    values when n is even), computed exactly."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value)
    cum = counts.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    totals = counts.groupBy(*groups).agg(F.sum("_c").alias("n"))
    pos = cum.join(totals, groups)
    lower_pos = F.ceil(F.col("n") / 2)
    upper_pos = F.floor(F.col("n") / 2) + 1
    picked = pos.where(
        ((F.col("_lo") <= lower_pos) & (lower_pos <= F.col("_hi"))) | ((F.col("_lo") <= upper_pos) & (upper_pos <= F.col("_hi")))
    )
    in_lower = (F.col("_lo") <= lower_pos) & (lower_pos <= F.col("_hi"))
    in_upper = (F.col("_lo") <= upper_pos) & (upper_pos <= F.col("_hi"))
    agg = picked.groupBy(*groups).agg(
        F.first("n").alias("n"),
        F.max(F.when(in_lower, F.col(value))).alias("lower_median"),
        F.max(F.when(in_upper, F.col(value))).alias("upper_median"),
    )
    median = ((F.col("lower_median") + F.col("upper_median")) / 2).cast(out_type)
    return agg.withColumn("median", median)


def ols_fit(df: DataFrame, y: str, xs: list[str]) -> tuple[list[float], int]:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept.

    One aggregation computes means and sample covariances (numerically
    stable merges, no raw sums of squares); the small k-by-k system is then
    solved on the driver.  Returns ([intercept, *coefficients], n).
    """
    import numpy as np

    cols = [y, *xs]
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(xs):
        for b in xs[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}__{b}"))
        aggs.append(F.covar_samp(a, y).alias(f"c_{a}__{y}"))
    row = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs).first()
    n = int(row["n"])
    k = len(xs)
    if n <= k:
        return [float("nan")] * (k + 1), n
    sxx = np.zeros((k, k))
    sxy = np.zeros(k)
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            key = f"c_{a}__{b}" if i <= j else f"c_{b}__{a}"
            sxx[i, j] = row[key] or 0.0
        sxy[i] = row[f"c_{a}__{y}"] or 0.0
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = row[f"m_{y}"] - float(sum(beta[i] * row[f"m_{a}"] for i, a in enumerate(xs)))
    return [float(intercept), *[float(b) for b in beta]], n
