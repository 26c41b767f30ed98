"""Lake-state scenarios: watermark state, versioned writes and reads, and
incremental gold runs, each on a new lake folder. Rows are made up for the
test."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from featurelake.plans import readmission as rm
from featurelake.sources import current_table


def feed_rows(spark, times):
    """A small bronze-shaped batch: one encounter per change time."""
    rows = []
    for i, t in enumerate(times):
        values = {c: None for c in rm.BRONZE_COLUMNS}
        values.update(encounter_id=i + 1, patient_nbr=100 + i, race="Caucasian", gender="female",
                      age="[70-80)", admission_type_id=1, time_in_hospital=3, number_outpatient=0,
                      number_inpatient=1, number_emergency=0, diag_1="428", a1c_result=">8",
                      max_glu_serum="Norm", readmitted="<30" if i % 2 else "NO",
                      last_updated_ts=None if t is None else dt.datetime.fromisoformat(t))
        for d in rm.ENCODED_DRUGS:
            values[d] = "Steady"
        rows.append(tuple(values[c] for c in rm.BRONZE_COLUMNS))
    return spark.createDataFrame(rows, rm.BRONZE_SCHEMA)


def state_file(root):
    return os.path.join(root, "metadata", "delta.json")


def test_a_commit_stores_its_batch_and_not_the_table_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current_table, "MOST_BATCHES", 2)
    root, schema = str(tmp_path), "k int, at int, v string"
    stored = lambda: spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(root).count()
    current = lambda: {r["k"]: r["v"] for r in current_table.read(spark, root, table.schema).collect()}
    table = spark.createDataFrame([(k, 1, "first") for k in range(100)], schema)
    current_table.upsert(spark, root, table, "k", ["at"], 0, batch_is_newer=False)
    expected = {k: "first" for k in range(100)}
    for last, rows, size in ((1, [(1, 2, "b"), (1, 3, "c")], 101), (2, [(1, 2, "late"), (200, 1, "new")], 103), (3, [(2, 1, "a")], 204)):
        current_table.upsert(spark, root, spark.createDataFrame(rows, schema), "k", ["at"], last, batch_is_newer=False)
        expected |= {1: {1: "c"}, 2: {200: "new"}, 3: {2: "a"}}[last]
        assert current() == expected and stored() == size  # the third merges all into a new snapshot
    assert current_table.state(spark, root)["batches"] == []


def test_an_extract_is_dealt_out_once(spark):
    rows = spark.createDataFrame([(k, v, changed, "2025-01-01 00:00:00") for k, v, changed in ((1, "a", 1), (1, "b", 2), (2, "c", None))],
                                 f"k int, v string, changed int, {current_table.EXTRACT} string")
    reduced = current_table.reduced_by_extract(rows, "k", "changed", 3)
    assert len(re.findall("Exchange ", reduced._jdf.queryExecution().executedPlan().toString())) == 1
    assert sorted((r["k"], r["v"], r["_folder"]) for r in reduced.collect()) == [
        (1, "b", "2025-01-01_00-00-00"), (2, "c", "2025-01-01_00-00-00")]
