"""Plan shapes: the silver and gold stages are single projections (no
shuffle, no Python), filters reach the scan, and keyed reductions are
partial aggregates."""

from __future__ import annotations

import os
import re

import pytest

from featurelake.operators import transforms
from featurelake.plans import readmission as rm
from featurelake.session import setting
from featurelake.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_have_no_shuffle_or_python(spark, sf_small):
    feed = tables.features(spark, sf_small).withColumn("readmitted", transforms.ntz("2024-01-01 00:00:00").cast("string"))
    gold = rm.gold_transform(rm.silver_transform(feed), "2026-01-01_00-00-00")
    plan = plan_text(gold)
    for node in ("Exchange", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_change_filter_reaches_the_scan(spark, sf_small):
    kept = transforms.change_filter(tables.features(spark, sf_small), "last_updated_ts",
                                    "2025-06-01 00:00:00", "2026-01-01 00:00:00")
    plan = plan_text(kept)
    assert "PushedFilters: [IsNotNull(last_updated_ts), GreaterThan(last_updated_ts" in plan


def test_projection_is_pruned_at_the_scan(spark, sf_small):
    df = tables.features(spark, sf_small).select("encounter_id", "age")
    assert "ReadSchema: struct<encounter_id:bigint,age:string>" in plan_text(df)


def test_current_encounters_pre_aggregate_before_the_shuffle(spark, sf_small):
    plan = plan_text(tables.current_encounters(tables.features(spark, sf_small)))
    assert "partial_min" in plan


def test_reports_reduce_current_encounters_over_their_own_columns(spark, sf_small):
    from featurelake.plans import report_jobs
    plan = plan_text(report_jobs.readmission_rate_by_age_risk(spark, sf_small))
    pruned = r"FileScan parquet \[encounter_id#\d+L,age#\d+,a1c_result#\d+,last_updated_ts#\d+,extracted_at#\d+\]"
    assert re.search(pruned, plan)


@pytest.mark.parametrize("report", ["readmission_rate_by_discharge_disposition", "readmission_trend_by_month"])
def test_whole_rows_are_filtered_before_they_are_shuffled(spark, sf_small, report):
    from featurelake.plans import report_jobs
    plan = plan_text(getattr(report_jobs, report)(spark, sf_small))
    assert re.search(r"BroadcastHashJoin \[\(xxhash64\(encounter_id#\d+L, 42\) & 1048575\)\], \[_number#\d+L\], LeftSemi", plan)


def test_current_encounters_are_brought_together_before_they_are_sorted(spark, sf_small):
    assert "REPARTITION_BY_COL" in plan_text(tables.current_encounters(tables.features(spark, sf_small)))


def test_pruned_current_encounters_are_brought_together_before_they_are_sorted(spark, sf_small):
    settled = plan_text(tables.current_encounters(tables.features(spark, sf_small), ["age"])).split("Union")[1]
    assert re.search(r"Exchange hashpartitioning\(encounter_id#\d+L, \d+\), REPARTITION_BY_COL", settled)


def test_labels_join_current_encounters_where_they_are(spark, sf_small):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        current = tables.current_encounters(tables.features(spark, sf_small))
        plan = plan_text(tables.with_label(current, tables.targets(spark, sf_small)))
    assert plan.count("Exchange hashpartitioning(encounter_id") == 2  # the feed's and the labels'


def test_sf_folders_exist():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
