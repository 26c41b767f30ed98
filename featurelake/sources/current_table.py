"""A keyed current-state table kept as committed files.

Each commit reduces a batch to one row per key, writes these rows as a folder
of their own, and then replaces a small state document by rename. Readers
merge the last snapshot with the batches committed since; after
``MOST_BATCHES`` of them a commit merges all into a new snapshot. So a commit
costs as much as its batch, not as much as the table.

The state names the folders and the last input merged, so a restarted
writer resumes after it: a batch is never merged twice and never skipped.
Readers always see the rows of the last completed commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.dedup import latest_per_key
from featurelake.sources import lake

STATE_FILE = "_state.json"
MOST_BATCHES = 32


def state(spark: SparkSession, root: str) -> dict:
    """``{"last": ..., "snapshot": path or None, "commits": n}`` and, where
    batches were committed after the snapshot, their ``batches`` and how they
    are merged (``key``, ``newest_first``)."""
    path = f"{root.rstrip('/')}/{STATE_FILE}"
    if not lake.exists(spark, path):
        return {"last": None, "snapshot": None, "commits": 0}
    return json.loads(lake.read_text(spark, path))


def upsert(spark: SparkSession, root: str, batch: DataFrame, key: str | Sequence[str],
           newest_first: Sequence[str], last, batch_is_newer: bool = True) -> dict:
    """Merge ``batch`` into the current rows. ``last`` (JSON-serialisable)
    records what was merged.

    Within the batch, per key the row with the greatest ``newest_first``
    values wins (NULL lowest), then the smallest whole row. Stored and batch
    rows compete under the same ordering, when they are read. With
    ``batch_is_newer`` a batch key replaces the stored row whatever the values:
    stored rows are filtered by an anti-join on the batch's keys and written
    again as a new snapshot. Keys have few rows each."""
    root = root.rstrip("/")
    keys = [key] if isinstance(key, str) else list(key)
    current = state(spark, root)
    number = f"{current['commits'] + 1:08d}"
    snapshot, batches = f"{root}/snapshots/{number}", []
    merged = latest_per_key(batch, keys, newest_first, few_each=True)
    if current["snapshot"] is not None and batch_is_newer:
        stored = read(spark, root, batch.schema)
        merged = stored.join(merged.select(*keys), on=keys, how="left_anti").unionByName(merged)
    elif current["snapshot"] is not None and len(current.get("batches", [])) < MOST_BATCHES:
        snapshot, batches = current["snapshot"], [*current.get("batches", []), f"{root}/batches/{number}"]
    elif current["snapshot"] is not None:
        merged = latest_per_key(_stored(spark, current, batch.columns).unionByName(batch), keys, newest_first, few_each=True)
    merged.write.mode("overwrite").parquet(batches[-1] if batches else snapshot)
    new_state = {"last": last, "snapshot": snapshot, "commits": current["commits"] + 1,
                 "batches": batches, "key": keys, "newest_first": list(newest_first)}
    lake.write_text(spark, f"{root}/{STATE_FILE}", json.dumps(new_state))
    return new_state


def _stored(spark: SparkSession, current: dict, columns: Sequence[str]) -> DataFrame:
    """The rows of the snapshot and of the batches after it, not merged yet."""
    folders = [current["snapshot"], *current.get("batches", [])]
    return reduce(DataFrame.unionByName, [spark.read.parquet(folder).select(*columns) for folder in folders])


def read(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current rows of the last commit (empty with ``schema`` before any)."""
    current = state(spark, root)
    if current["snapshot"] is None:
        return spark.createDataFrame([], schema)
    if not current.get("batches"):
        return _stored(spark, current, schema.fieldNames())
    stored = _stored(spark, current, spark.read.parquet(current["snapshot"]).columns)  # whole rows break ties
    return latest_per_key(stored, current["key"], current["newest_first"], few_each=True).select(*schema.fieldNames())


# --- one commit per extract ----------------------------------------------------------------------

EXTRACT = "_extract"


def merge_by_extract(spark: SparkSession, root: str, feed: DataFrame, key: str, extract: str, change: str) -> list[str]:
    """Merge a feed's extracts that the table at ``root`` doesn't hold yet.

    Each extract is reduced to one row per key and all are written in one job,
    in a folder of their own by extract. Each extract is then committed, in
    order, by replacing the small state document, so a table with 365 daily
    commits holds its rows once, not 365 times. What a stopped run wrote but
    did not commit is never read: a part counts through its last commit only.
    Returns the extracts committed now."""
    current = state(spark, root)
    parts = current.get("parts", [])
    named = feed.where(F.col(extract).isNotNull()).withColumn(EXTRACT, F.date_format(extract, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if current["last"] is not None:
        named = named.where(F.col(EXTRACT) > current["last"])
    # One name per extract comes to the driver.
    names = [row[0] for row in named.select(EXTRACT).distinct().orderBy(EXTRACT).collect()]
    if not names:
        return []
    folder = f"{root.rstrip('/')}/parts/{uuid.uuid4().hex}"
    reduced_by_extract(named, key, change, _tasks_per_extract(spark, len(names))).write.partitionBy("_folder").parquet(folder)
    for i, name in enumerate(names, 1):
        part = {"folder": folder, "through": name}
        lake.write_text(spark, f"{root.rstrip('/')}/{STATE_FILE}", json.dumps(
            {"last": name, "snapshot": None, "commits": current["commits"] + i, "parts": [*parts, part]}))
    return names


def reduced_by_extract(named: DataFrame, key: str, change: str, tasks: int) -> DataFrame:
    """One row per key and extract, with the ``_folder`` of the extract. Rows are
    dealt out once, ``tasks`` parts an extract, and both reduced and written there."""
    dealt = named.withColumns({"_folder": F.translate(EXTRACT, ": ", "-_"),
                               "_task": F.pmod(F.xxhash64(key), F.lit(tasks))}).repartition("_folder", "_task")
    return latest_per_key(dealt, ["_folder", "_task", key, EXTRACT], [change]).drop("_task")


def _tasks_per_extract(spark: SparkSession, extracts: int) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // extracts)


def read_merged(spark: SparkSession, root: str, key: str, extract: str, schema) -> DataFrame:
    """The current rows after the last committed extract: for each key the row
    of its latest extract (empty before any commit)."""
    parts = state(spark, root).get("parts", [])
    if not parts:
        return spark.createDataFrame([], schema)
    committed = [spark.read.parquet(part["folder"]).where(F.col(EXTRACT) <= part["through"]) for part in parts]
    rows = reduce(DataFrame.unionByName, committed).select(*schema.fieldNames())
    return latest_per_key(rows, key, [extract], few_each=True)
