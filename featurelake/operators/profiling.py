"""Data-quality operators: column profiles, key coverage and rule checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, NULLs, '?' markers, distinct non-NULL values
    and min/max as text (numbers and timestamps compared by value, text by
    code point).

    The table is unpivoted into (column, value) pairs carried in one typed
    slot per kind; a partial aggregate collapses repeated values map-side,
    and a second aggregate per column finishes all measures. One scan, two
    shuffles of at most (columns x distinct values) rows."""
    kinds = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            kinds[f.name] = "s"
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            kinds[f.name] = "t"
        elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            kinds[f.name] = "n"
        else:
            kinds[f.name] = "d"
    slots = {"s": T.StringType(), "n": T.LongType(), "t": T.TimestampNTZType(), "d": T.DoubleType()}

    def entry(name: str) -> Column:
        values = {k: (F.col(name).cast(slots[k]) if kinds[name] == k else F.lit(None).cast(slots[k]))
                  for k in slots}
        return F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in values.items()])

    long = df.select(F.explode(F.array(*[entry(c) for c in df.columns])).alias("e")).select("e.*")
    distinct = long.groupBy("column_name", *slots).agg(F.count(F.lit(1)).alias("rows"))
    is_null = F.col("s").isNull() & F.col("n").isNull() & F.col("t").isNull() & F.col("d").isNull()
    per_col = distinct.groupBy("column_name").agg(
        F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("s") == "?", F.col("rows")).otherwise(0)).alias("question_marks"),
        F.count(F.when(~is_null, 1)).alias("distinct_values"),
        *[F.min(k).alias(f"min_{k}") for k in slots], *[F.max(k).alias(f"max_{k}") for k in slots])

    def as_text(which: str) -> Column:
        return F.coalesce(F.col(f"{which}_s"), F.col(f"{which}_n").cast("string"),
                          F.col(f"{which}_t").cast("string"), F.col(f"{which}_d").cast("string"))

    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return per_col.select(
        "column_name", types[F.col("column_name")].alias("data_type"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("question_marks").cast("bigint").alias("question_marks"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        as_text("min").alias("min_value"), as_text("max").alias("max_value"))


def key_coverage(features: DataFrame, labels: DataFrame, key: str, label_ok: Column) -> DataFrame:
    """How feature rows and label rows line up on ``key`` before a join: one
    row of distinct-id and unusable-label counts. Features are first reduced
    to one row per id (a partial aggregate), then full-joined with labels."""
    per_id = features.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    lab = labels.select(key, F.lit(1).alias("_label"), F.when(label_ok, 0).otherwise(1).alias("_bad"))
    both = per_id.join(lab, on=key, how="full")
    has_f, has_l = F.col("_rows").isNotNull(), F.col("_label").isNotNull()
    return both.agg(
        F.count(F.when(has_f, 1)).alias("feature_ids"),
        F.count(F.when(has_l, 1)).alias("label_ids"),
        F.count(F.when(has_f & has_l, 1)).alias("matched"),
        F.count(F.when(has_f & ~has_l, 1)).alias("features_without_label"),
        F.count(F.when(~has_f & has_l, 1)).alias("labels_without_features"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_feature_ids"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("unusable_labels"))


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose check is not true, in the given
    order; empty when every rule holds. A NULL check counts as failed."""
    names = [F.when(~F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
