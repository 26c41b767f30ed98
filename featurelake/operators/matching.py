"""One-to-one matching inside groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.operators.aggregates import prior_counts


def matched_pairs(rows: DataFrame, strata: Sequence[str], case: str, order: str) -> DataFrame:
    """``case_<order>`` and ``control_<order>`` of rows paired inside each
    combination of ``strata`` (NULL a value of its own): the n-th case by
    ``order`` with the n-th control. ``case`` is a boolean column, ``order``
    must be unique. A stratum gives as many pairs as its smaller side has rows.

    Rows are numbered in slices (:func:`prior_counts`), so a stratum with a
    third of all rows is many tasks' work."""
    numbered = prior_counts(rows.select(F.struct(*strata, case).alias("_side"), order), "_side", order, {})
    side = lambda is_case, name: numbered.where(F.col(f"_side.{case}") == is_case).select(
        F.struct(*[F.col(f"_side.{c}") for c in strata]).alias("_stratum"), "prior_rows", F.col(order).alias(f"{name}_{order}"))
    pairs = side(True, "case").join(side(False, "control"), ["_stratum", "prior_rows"])
    return pairs.select(f"case_{order}", f"control_{order}", "_stratum.*")
