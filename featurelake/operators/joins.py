"""Joins of the feature feed with its label frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Encounter rows that one task sorts in some 500 MB of memory.
ROWS_PER_TASK = 500_000


def attach_labels(features: DataFrame, labels: DataFrame, on: str = "encounter_id") -> DataFrame:
    """Full outer equi-join on ``on``: matching pairs, feature rows without a
    label (label columns NULL) and label rows without features (feature columns
    NULL, key from the label side). Feature columns come first, in order.

    The label frame has one row per key, so a sort-merge join shuffles both
    sides once by key. A task sorts its whole share of the rows, so a large feed
    is dealt to more tasks than the session's number of shuffle partitions."""
    label_cols = [c for c in labels.columns if c != on]
    tasks = features.count() // ROWS_PER_TASK  # of a Parquet table, read from its footers
    if tasks > int(features.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        features, labels = features.repartition(tasks, on), labels.repartition(tasks, on)
    return features.join(labels, on=on, how="full").select(
        *features.columns, *[F.col(c) for c in label_cols])


def attach_label_left(features: DataFrame, labels: DataFrame, on: str = "encounter_id") -> DataFrame:
    """Left join: every feature row once per matching label row (labels are
    unique per key, so row count is unchanged); missing labels are NULL."""
    label_cols = [c for c in labels.columns if c != on]
    return features.join(labels, on=on, how="left").select(*features.columns, *label_cols)
