"""Row-wise DataFrame operators.

Each operator is a projection or a filter: it keeps the partitioning of its
input, adds no shuffle and stays inside whole-stage codegen. Column names are
arguments; the readmission preset supplies the domain's names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_index(seed: int, key: Column | str, n: int) -> Column:
    """A reproducible uniform draw in ``0..n-1`` from a seed and a row key:
    the first 32 bits of MD5(seed ':' key) modulo n. The same (seed, key)
    always gives the same value, whatever the partitioning or retry."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(n)


def assign_category(df: DataFrame, col: str, when: Column, value: str,
                    choices: Sequence[str], key: Column | str, seed: int) -> DataFrame:
    """Overwrite ``col`` on every row: ``value`` where ``when`` holds, otherwise
    (a NULL condition included) one of ``choices`` drawn from (seed, key).

    This fabricates data; callers decide whether to apply it."""
    options = F.array(*[F.lit(c) for c in choices])
    drawn = F.element_at(options, (draw_index(seed, key, len(choices)) + 1).cast("int"))
    return df.withColumn(col, F.when(F.coalesce(when, F.lit(False)), F.lit(value)).otherwise(drawn))


def pseudonym_expr(cols: Sequence[str], sep: str = "_") -> Column:
    """Lower-case hex SHA-256 of the columns as text joined by ``sep``;
    NULL parts are skipped together with their separator."""
    return F.sha2(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]), 256)


def pseudonymize(df: DataFrame, cols: Sequence[str], out: str, sep: str = "_") -> DataFrame:
    """Add ``out`` = :func:`pseudonym_expr`. Low-cardinality inputs make it a
    shared pseudonym, not a patient key."""
    return df.withColumn(out, pseudonym_expr(cols, sep))


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL by a constant in the named columns that are present;
    other markers ('?', '') are kept."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def row_sum_expr(cols: Sequence[str]) -> Column:
    """Sum of the columns; NULL if any of them is NULL."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def row_sum(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    return df.withColumn(out, row_sum_expr(cols))


def rule_flag_expr(conditions: Sequence[tuple[Column | str, Sequence[str]]]) -> Column:
    """1 if every column's value is exactly one of its allowed values, else 0
    (NULL included)."""
    test = None
    for col, allowed in conditions:
        member = _col(col).isin(list(allowed))
        test = member if test is None else (test & member)
    return F.coalesce(test.cast("int"), F.lit(0))


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal; comparisons against it do not depend on the
    session time zone and reach the Parquet scan as pushed filters."""
    return F.lit(text).cast("timestamp_ntz")


def change_filter(df: DataFrame, ts_col: str, since: str, until: str | None = None) -> DataFrame:
    """Rows changed in ``(since, until]``; NULL change times are dropped.
    Without a ``ts_col`` column every row is kept (a full snapshot)."""
    if ts_col not in df.columns:
        return df
    cond = F.col(ts_col) > ntz(since)
    if until is not None:
        cond = cond & (F.col(ts_col) <= ntz(until))
    return df.where(cond)


def count_present_expr(cols: Sequence[str]) -> Column:
    """How many of the columns are not NULL."""
    total = None
    for c in cols:
        present = F.col(c).isNotNull().cast("int")
        total = present if total is None else total + present
    return total


def count_present(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    return df.withColumn(out, count_present_expr(cols))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns where present; absent names are ignored."""
    return df.drop(*cols)


def stamp_load_ts(df: DataFrame, text: str, out: str) -> DataFrame:
    """One load-stamp text on every row of a run."""
    return df.withColumn(out, F.lit(text))
