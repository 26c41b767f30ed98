"""Erasure, rebuilding, histories and cohorts on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurelake.operators.dedup import latest_per_key
from featurelake.operators.matching import matched_pairs
from featurelake.plans import cohort_jobs, quality_jobs
from featurelake.plans import readmission as rm
from featurelake.sources import  tables


REST = Counter({("3", "5", ""): 2, ("4", None, None): 1, ("5", "999999999", "x"): 1})


def bronze_lines(version, header, *rows):
    path = f"bronze/encounters_{version}/part.csv"
    return [(path, i, line) for i, line in enumerate([",".join(header), *rows], 1)]


def test_history_gives_the_table_as_of_any_day(spark, sf_small):
    feed = tables.features(spark, sf_small)
    history = cohort_jobs.encounter_change_history(spark, sf_small).cache()
    for day in (dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 17, 12), dt.datetime(2025, 12, 31)):
        then = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        right = latest_per_key(feed.where(F.col("extracted_at") <= day), "encounter_id", ["extracted_at", "last_updated_ts"])
        then, right = then.drop("last_updated_ts", "valid_from", "valid_to"), right.drop("last_updated_ts", "extracted_at")
        assert then.count() == right.count() and then.exceptAll(right).isEmpty()
    history.unpersist()


def test_a_return_to_an_earlier_state_is_a_state(spark, tmp_path):
    values = {c: None for c in rm.FEATURE_COLUMNS} | {"encounter_id": 1}
    days = [(1, "a"), (2, "a"), (3, "b"), (4, "a"), (4, "a")]
    rows = [tuple((values | {"race": race, "extracted_at": dt.datetime(2025, 1, day)})[c] for c in rm.FEATURE_COLUMNS) for day, race in days]
    spark.createDataFrame(rows, rm.FEATURE_SCHEMA).write.parquet(str(tmp_path / "encounter_features.parquet"))
    got = cohort_jobs.encounter_change_history(spark, str(tmp_path)).select("race", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [("a", 1, 3), ("b", 3, 4), ("a", 4, None)]


def test_pairs_of_a_stratum_with_most_rows(spark):
    rows = [(i, None if i % 3 else "x", i % 5 == 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, race string, early boolean").repartition(4)
    got = matched_pairs(df, ["race"], "early", "id").collect()
    right = []
    for race in (None, "x"):
        cases, controls = ([i for i, r, early in rows if r == race and early == side] for side in (True, False))
        right += [(a, b, race) for a, b in zip(cases, controls)]
    assert sorted(map(tuple, got), key=str) == sorted(right, key=str)


def test_missed_changes_have_their_reasons(spark, tmp_path):
    day = lambda n: None if n is None else dt.datetime(2025, 1, n)
    empty = {c: None for c in rm.FEATURE_COLUMNS}
    # encounter, delivered on, changed on; the run after an extract takes what changed since the extract before
    rows = [(1, 5, 5), (2, 5, None), (3, 7, 5), (4, 7, 8), (5, 7, 6), (6, 5, None), (6, 7, 7), (7, 5, 1)]
    feed = [tuple((empty | {"encounter_id": i, "extracted_at": day(at), "last_updated_ts": day(changed)})[c] for c in rm.FEATURE_COLUMNS) for i, at, changed in rows]
    spark.createDataFrame(feed, rm.FEATURE_SCHEMA).write.parquet(str(tmp_path / "encounter_features.parquet"))
    spark.createDataFrame([(3, "<30"), (9, "NO")], "encounter_id bigint, readmitted string").write.parquet(str(tmp_path / "encounter_targets.parquet"))
    missed = cohort_jobs.repair_missed_changes(spark, str(tmp_path), str(tmp_path / "lake"))
    assert sorted(map(tuple, missed.select("encounter_id", "reason", "readmission_flag").collect())) == [
        (2, "no_time", 0), (3, "late", 1), (4, "after_run", 0)]
    assert not (tmp_path / "lake" / "metadata" / "delta.json").exists()


def test_released_groups_are_large_and_the_secret_changes_keys_only(spark, sf_small, tmp_path):
    one, two = (cohort_jobs.release_study_extract(spark, sf_small, secret, str(tmp_path / secret)) for secret in ("made-up-1", "made-up-2"))
    smallest = one.groupBy("race", "gender", "age").agg(F.countDistinct("patient_key").alias("n")).agg(F.min("n")).first()[0]
    assert smallest >= 5
    assert one.join(two, "patient_key", "left_semi").isEmpty() and one.drop("patient_key").exceptAll(two.drop("patient_key")).isEmpty()
    report = {r["released"]: r["encounters"] for r in spark.read.parquet(str(tmp_path / "made-up-1" / "report")).collect()}
    assert report[True] == one.count() and report.get(False, 0) > 0


def test_release_is_settled_over_few_columns(spark, sf_small, monkeypatch):
    kept, stored_rows = [], tables.stored
    monkeypatch.setattr(tables, "stored", lambda session, rows: (kept.append(set(rows.columns)), stored_rows(session, rows))[1])
    cohort_jobs.release_study_extract(spark, sf_small)
    assert kept == [{"encounter_id", "patient_nbr", "race", "gender", "age"}]


def test_checked_rows_are_stored_once(spark, tmp_path, monkeypatch):
    kept, stored_rows = [], tables.stored
    monkeypatch.setattr(tables, "stored", lambda session, rows: (kept.append(rows.columns), stored_rows(session, rows))[1])
    rows = spark.sql("SELECT id, IF(id < 3, array('age'), array()) AS failed FROM range(10)")
    quality_jobs.write_checked(rows, f"{tmp_path}/clean", f"{tmp_path}/quarantine")
    assert kept == [["id", "failed"]]
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("clean", "quarantine")] == [7, 3]
