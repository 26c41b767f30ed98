"""Bounded-memory summaries and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float, tracked: int = 10_000) -> DataFrame:
    """``(item, count_estimate)`` for every value that at least ``share`` of
    the non-NULL rows hold, from one mergeable summary of ``tracked`` counters."""
    most = int(2 / share)
    found = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k({col}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * share)
            .select("item", F.col("count").alias("count_estimate")))


def uniform(seed: int, key: Column | str) -> Column:
    """A reproducible uniform value in [0, 1) from a seed and a row key."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed).cast("bigint"), key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by
    (seed, key): the sample does not change with partitioning or retries."""
    return df.where(uniform(seed, key) < F.lit(fraction))

