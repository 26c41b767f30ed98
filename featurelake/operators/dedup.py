"""Keyed reduction of a delivered feed to its current rows.

``latest_per_key`` picks one row per key with a single ``min(struct(...))``
aggregate instead of a window. The aggregate is partial: every map task
first reduces its own rows of a key to one, so a key holding a third of the
table still shuffles only one row per map task, and no task has to sort or
hold a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.timefmt import ntz_micros

_LONG_MAX = 2**63 - 1


def descending_key(df: DataFrame, name: str) -> Column:
    """A bigint that sorts ascending when ``name`` sorts descending, NULL last.

    Timestamps become microseconds from the epoch (from the calendar
    fields of ``timestamp_ntz``, so no time zone takes part); numbers are negated."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        value = ntz_micros(c)
    elif isinstance(dtype, T.TimestampType):
        value = F.unix_micros(c)
    elif isinstance(dtype, T.DateType):
        value = F.unix_date(c).cast("bigint")
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = c.cast("bigint")
    else:
        raise TypeError(f"cannot order {name} of type {dtype.simpleString()} newest first")
    return F.coalesce(-value, F.lit(_LONG_MAX))


def latest_per_key(df: DataFrame, key: str | Sequence[str], newest_first: Sequence[str],
                   few_each: bool = False) -> DataFrame:
    """One row per key: the greatest ``newest_first`` values in order (NULL
    lowest); remaining ties go to the smallest row comparing all columns in
    table order (NULL lowest, text by code point). Exact copies collapse.
    Output columns and order equal the input's.

    Where keys have ``few_each`` rows, reducing them before the shuffle saves
    little, but every task would sort, and spill, its whole input for it. Rows
    are then dealt out by key first and sorted in the smaller parts."""
    keys = [key] if isinstance(key, str) else list(key)
    df = df.repartition(*keys) if few_each else df
    ranks = [descending_key(df, c).alias(f"_rank{i}") for i, c in enumerate(newest_first)]
    best = F.min(F.struct(*ranks, *[F.col(c) for c in df.columns if c not in keys])).alias("_best")
    # The keys come from the grouping, so Spark knows how the rows are dealt out and can join them by key as they are.
    return df.groupBy(*keys).agg(best).select(*[c if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def latest_per_key_pruned(df: DataFrame, key: str | Sequence[str], newest_first: Sequence[str],
                          keep: Sequence[str], few_each: bool = False) -> DataFrame:
    """``latest_per_key`` restricted to the key columns and ``keep`` (in table
    order), without reading or shuffling the other columns where it can.

    One partial aggregate over the key, ``newest_first`` and ``keep`` columns
    finds, among each key's rows with the greatest ``newest_first`` values,
    the smallest and the greatest ``keep`` values. Where the two agree, every
    row that could win the whole-row tie-break carries those values. Only keys
    whose latest rows disagree are reduced again over whole rows; adaptive
    execution drops that branch, and its wide scan, when there are none.
    ``few_each`` is that of ``latest_per_key``."""
    keys = [key] if isinstance(key, str) else list(key)
    wanted = set(keep)
    payload = [c for c in df.columns if c in wanted and c not in keys]
    ranks = [descending_key(df, c) for c in newest_first]
    lowest = F.min(F.struct(*[r.alias(f"_rank{i}") for i, r in enumerate(ranks)],
                            *[F.col(c) for c in payload])).alias("_lo")
    highest = F.max(F.struct(*[(-r).alias(f"_rank{i}") for i, r in enumerate(ranks)],
                             *[F.col(c) for c in payload])).alias("_hi")
    reduced = (df.repartition(*keys) if few_each else df).groupBy(*keys).agg(lowest, highest)
    agree = F.lit(True)
    for c in payload:
        agree = agree & F.col(f"_lo.{c}").eqNullSafe(F.col(f"_hi.{c}"))
    out_cols = [c for c in df.columns if c in keys or c in wanted]
    settled = reduced.where(agree).select(*keys, *[F.col(f"_lo.{c}").alias(c) for c in payload])
    disputed = reduced.where(~agree).select(*[F.col(k).alias(f"_disputed{i}") for i, k in enumerate(keys)])
    on_disputed = [df[k].eqNullSafe(disputed[f"_disputed{i}"]) for i, k in enumerate(keys)]
    # Only rows that share a number with a disputed key are shuffled, and the numbers stay few enough to send to all tasks.
    numbers = reduced.where(~agree).select(_number(keys).alias("_number")).distinct()
    near = df.join(F.broadcast(numbers), _number([df[k] for k in keys]) == numbers["_number"], "left_semi")
    rest = latest_per_key(near.join(disputed, on=on_disputed, how="left_semi"), keys, newest_first, few_each)
    return settled.select(*out_cols).unionByName(rest.select(*out_cols))


def _number(keys: Sequence[Column | str]) -> Column:
    """One of a million numbers for each key, never NULL."""
    return F.xxhash64(*keys).bitwiseAND(F.lit(2**20 - 1))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once. Spark's
    distinct is a partial hash aggregate, so repeats collapse map-side."""
    return df.distinct()
