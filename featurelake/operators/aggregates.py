"""Grouped aggregates used by the reports.

Everything here is a partial (map-side combined) aggregate or a bounded
window, so a hot group, such as the placeholder patient, is pre-reduced in
every map task before it is shuffled and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate_by(df: DataFrame, keys: Sequence[Column | str], flag: str,
            min_count: int | None = None) -> DataFrame:
    """Per group: ``encounters`` (rows), ``readmitted`` (sum of ``flag``) and
    ``rate`` = readmitted / encounters. Groups under ``min_count`` rows are
    left out. NULL keys form groups of their own."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("encounters"),
                                F.sum(F.col(flag).cast("bigint")).alias("readmitted"))
    if min_count is not None:
        out = out.where(F.col("encounters") >= min_count)
    return out.withColumn("rate", F.col("readmitted") / F.col("encounters"))


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k. Spark plans the limit as
    a per-partition top-k followed by one merge of at most k rows per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                    name_col: str, value_col: str) -> DataFrame:
    """Long form: one row per input row and column, with the column's name and
    value (NULL kept). All ``cols`` must share one type."""
    return df.unpivot(list(ids), list(cols), name_col, value_col)


def range_slices(df: DataFrame, order: str, slices: int | None = None) -> DataFrame:
    """``df`` with ``_slice``, the number of the range of ``order`` that a row
    is in. Spark cuts the ranges by a sample of the values, so they hold about
    equally many rows however the values are spread. They are checkpointed:
    whoever reads the rows again must find the same ranges."""
    dealt = df.repartitionByRange(order) if slices is None else df.repartitionByRange(slices, order)
    return dealt.withColumn("_slice", F.spark_partition_id()).checkpoint()


def prior_counts(df: DataFrame, group: str, order: str, flags: dict[str, str],
                 slices: int | None = None) -> DataFrame:
    """For each row: how many rows of its ``group`` have a smaller ``order``
    value (``prior_rows``), and for each ``flags`` entry ``out -> flag`` the
    sum of ``flag`` over those rows. NULL is a group like any other.

    ``order`` must be unique within a group. A plain window over ``group``
    would sort a hot group in one task. Here a window runs inside each slice
    of a group (:func:`range_slices`), and what the group has in earlier
    slices is added from totals of one row per group and slice."""
    sliced = range_slices(df, order, slices)
    counted = {"prior_rows": F.lit(1)} | {out: F.col(flag).cast("bigint") for out, flag in flags.items()}
    before_row = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before_slice = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(
        *[F.sum(value).alias(f"_{out}") for out, value in counted.items()])
    earlier = totals.select("_group", "_of", *[
        F.coalesce(F.sum(f"_{out}").over(before_slice), F.lit(0)).alias(f"_{out}") for out in counted])
    within = sliced.select("*", *[
        F.coalesce(F.sum(value).over(before_row), F.lit(0)).alias(out) for out, value in counted.items()])
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of"))
    return within.join(earlier, same).select(
        *df.columns, *[(F.col(out) + F.col(f"_{out}")).cast("bigint").alias(out) for out in counted])


def exact_percentiles(df: DataFrame, group: str, value: str,
                      percents: dict[str, int]) -> DataFrame:
    """Per group: ``n`` non-NULL values and, for each ``out -> p``, the smallest
    value v with at least p% of the values <= v (NULL when n is 0).

    Values are first counted per (group, value), a partial aggregate, so the
    cumulative window runs over distinct values per group, not over rows.
    Integer arithmetic decides the threshold (no floating-point rounding)."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(group).orderBy(value)
    cum = counts.select(group, value, F.sum("_c").over(w).alias("_cum"),
                        F.sum("_c").over(Window.partitionBy(group)).alias("_n"))
    picked = cum.groupBy(group).agg(
        *[F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(out)
          for out, p in percents.items()])
    sizes = df.groupBy(group).agg(F.count(value).alias("n"))
    return sizes.join(picked, on=[sizes[group].eqNullSafe(picked[group])], how="left").select(
        sizes[group], "n", *[F.col(out) for out in percents])
