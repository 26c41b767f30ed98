"""Hand-worked boundary rows through the silver and gold derivations and the
change filter. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from featurelake.functions.encoding import encode
from featurelake.operators import transforms
from featurelake.plans import readmission as rm

COLUMNS = ["encounter_id", "race", "gender", "age", "admission_type_id", "time_in_hospital",
           "medical_specialty", "number_outpatient", "number_inpatient", "number_emergency",
           "diag_1", "diag_2", "diag_3", "max_glu_serum", "a1c_result", "insulin", "readmitted",
           "last_updated_ts"]
SCHEMA = ("encounter_id bigint, race string, gender string, age string, admission_type_id int, "
          "time_in_hospital int, medical_specialty string, number_outpatient int, number_inpatient int, "
          "number_emergency int, diag_1 string, diag_2 string, diag_3 string, max_glu_serum string, "
          "a1c_result string, insulin string, readmitted string, last_updated_ts timestamp_ntz")


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


ROWS = [
    (1, "Caucasian", "female", "[70-80)", 1, 3, "Cardiology", 2, 1, 0, "250.83", "428", "V57", ">300", ">8",
     "Up", "<30", ts("2024-01-15 00:00:01")),
    (2, "Asian", "MALE", "[60-70)", 2, 1, None, 0, 0, 0, "428", "428", None, ">200", "Norm", "Down", ">30",
     ts("2024-01-15 00:00:00")),
    (3, None, "Female", "[50-60)", 3, 14, "?", 1, 2, None, None, None, "038", "Norm", ">8", "Steady", "NO",
     ts("2024-01-14 23:59:59")),
    (4, "Other", "Unknown", "[90-100)", 1, 2, "", 0, 4, 1, "?", None, None, "None", ">7", "No", "no",
     ts("2024-01-20 00:00:00")),
    (5, "", " male", "[0-10)", 6, 7, "Pediatrics", 3, 0, 3, "250.10", None, "V45", "norm", "7-8", "up", "<30",
     ts("2024-01-15 00:00:00.000001")),
    (6, None, None, None, None, None, None, None, 0, 0, None, None, None, None, None, None, None, None),
]

# encounter_id -> (hash input, specialty, num_visits, high_risk, age_num, gender_num,
#                  readmission_flag, a1c_encoded, glu_encoded, insulin_enc, comorbidity_count, kept)
EXPECTED = {
    1: ("Caucasian_female_[70-80)_1_3", "Cardiology", 3, 1, 75, 0, 1, 2, 3, 1, 3, True),
    2: ("Asian_MALE_[60-70)_2_1", "Missing", 0, 1, 65, 1, 0, 0, 2, -1, 2, False),
    3: ("Female_[50-60)_3_14", "?", None, 0, 55, 0, 0, 2, 0, 0, 1, False),
    4: ("Other_Unknown_[90-100)_1_2", "", 5, 0, 95, None, 0, None, None, 0, 1, True),
    5: ("_ male_[0-10)_6_7", "Pediatrics", 6, 0, 5, None, 1, 1, None, 0, 2, True),
    6: ("", "Missing", None, 0, None, None, 0, None, None, 0, 0, False),
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_silver_and_gold_values(edge):
    silver = rm.silver_transform(edge)
    gold = encode(silver, [rm.encoding(t) for t in
                           ("age_num", "gender_num", rm.LABEL_COLUMN, "a1c_encoded", "glu_encoded",
                            "insulin_enc")])
    gold = transforms.count_present(gold, rm.DIAGNOSIS_COLUMNS, "comorbidity_count")
    got = {r["encounter_id"]: r for r in gold.collect()}
    for key, exp in EXPECTED.items():
        r = got[key]
        assert r["patient_id_hashed"] == hashlib.sha256(exp[0].encode()).hexdigest()
        assert (r["medical_specialty"], r["num_visits"], r["high_risk"], r["age_num"], r["gender_num"],
                r[rm.LABEL_COLUMN], r["a1c_encoded"], r["glu_encoded"], r["insulin_enc"],
                r["comorbidity_count"]) == exp[1:11], key


def test_change_filter_bounds(edge):
    kept = transforms.change_filter(edge, "last_updated_ts", "2024-01-15 00:00:00", "2024-02-01 00:00:00")
    assert sorted(r[0] for r in kept.select("encounter_id").collect()) == \
        sorted(k for k, exp in EXPECTED.items() if exp[11])


def test_change_filter_without_column_keeps_everything(edge):
    assert transforms.change_filter(edge.drop("last_updated_ts"), "last_updated_ts",
                                    "2024-01-15 00:00:00").count() == len(ROWS)


def test_gold_drops_identifying_columns_and_keeps_pass_through(edge):
    drugs = {d: F.lit("No") for d in rm.ENCODED_DRUGS if d not in edge.columns}
    batch = edge.withColumns(drugs).withColumn("glyburide-metformin", F.lit("Steady"))
    gold = rm.gold_transform(rm.silver_transform(batch), "2024-02-01_00-00-00")
    assert not set(rm.GOLD_DROPPED) & set(gold.columns)
    assert "glyburide-metformin" in gold.columns
    assert {r[0] for r in gold.select("glyburide-metformin").collect()} == {"Steady"}
    assert {r[0] for r in gold.select("etl_load_ts").distinct().collect()} == {"2024-02-01_00-00-00"}


def test_projections_keep_row_count(edge):
    assert rm.silver_transform(edge).count() == len(ROWS)


def test_gender_draw_is_reproducible_and_balanced(spark):
    keys = spark.range(0, 20000).withColumnRenamed("id", "encounter_id").withColumn(
        "number_outpatient", F.lit(0))
    once = transforms.assign_category(keys, "gender", F.col("number_outpatient") > 0, "female",
                                      ["male", "female"], "encounter_id", 42)
    again = transforms.assign_category(keys.repartition(7), "gender", F.col("number_outpatient") > 0,
                                       "female", ["male", "female"], "encounter_id", 42)
    a = {r[0]: r[1] for r in once.select("encounter_id", "gender").collect()}
    b = {r[0]: r[1] for r in again.select("encounter_id", "gender").collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "male") / len(a)
    assert 0.48 < share < 0.52
