"""The states that keyed records went through, with the time each was current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.dedup import latest_per_key


def change_history(feed: DataFrame, key: str, delivered: str, newest_first: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """A row for each state: the delivery that started it, ``valid_from`` (its
    ``delivered`` time) and ``valid_to`` (that of the key's next state, NULL
    for the last one).

    Of several rows of a key in one delivery, the one that :func:`latest_per_key`
    picks counts. A delivery that repeats the one before it in all columns but
    ``ignore`` starts no state; a return to an earlier state does. Copies are
    reduced before the rows of a key meet, so there they are one a delivery."""
    deliveries = latest_per_key(feed, [key, delivered], newest_first)
    state = F.struct(*[c for c in feed.columns if c not in {key, delivered, *ignore}])
    order = Window.partitionBy(key).orderBy(delivered)
    compared = deliveries.select("*", state.eqNullSafe(F.lag(state).over(order)).alias("_same"), F.row_number().over(order).alias("_number"))
    started = compared.where(~F.col("_same") | (F.col("_number") == 1))
    return started.select(*[c for c in feed.columns if c != delivered], F.col(delivered).alias("valid_from"),
                          F.lead(delivered).over(order).alias("valid_to"))
