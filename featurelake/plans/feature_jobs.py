"""Row-level feature jobs over the encounter tables.

Each job reads the tables under ``data_dir`` and returns a lazy DataFrame.
All of them are projections or filters of one scan (plus the label join
where the label is needed), so they run as a single stage per input without
a shuffle, except where a join or a de-duplication needs one.
Beside each job is the DuckDB statement that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.encoding import encode
from featurelake.functions.timefmt import load_stamp
from featurelake.operators import dedup, transforms
from featurelake.plans import readmission as rm
from featurelake.plans.common_sql import CURRENT_ENCOUNTERS_CTE, JOINED_BATCH_CTE
from featurelake.sources import tables

STANDARD_WATERMARK = "2025-06-01 00:00:00"
STANDARD_RUN_TS = "2026-01-01 00:00:00"
DEFAULT_SEED = 42


def encode_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """``age_num``: midpoint of the exact age band text, NULL otherwise."""
    return encode(tables.features(spark, data_dir), [rm.encoding("age_num")])


ENCODE_AGE_SQL = """SELECT *, CASE age
  WHEN '[0-10)' THEN 5 WHEN '[10-20)' THEN 15 WHEN '[20-30)' THEN 25 WHEN '[30-40)' THEN 35
  WHEN '[40-50)' THEN 45 WHEN '[50-60)' THEN 55 WHEN '[60-70)' THEN 65 WHEN '[70-80)' THEN 75
  WHEN '[80-90)' THEN 85 WHEN '[90-100)' THEN 95 END AS age_num
FROM encounter_features"""


def encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """``gender_num``: 1 male, 0 female, case-insensitive; NULL otherwise."""
    return encode(tables.features(spark, data_dir), [rm.encoding("gender_num")])


ENCODE_GENDER_SQL = """SELECT *, CASE lower(gender) WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS gender_num
FROM encounter_features"""


def readmission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined batch plus ``readmission_flag`` (1 only for exactly '<30')."""
    return encode(tables.joined_batch(spark, data_dir), [rm.encoding(rm.LABEL_COLUMN)])


READMISSION_LABEL_SQL = f"""WITH {JOINED_BATCH_CTE}
SELECT *, CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmission_flag FROM joined"""


def encode_a1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a1c_encoded``: '>8' 2, '7-8' 1, 'Norm' 0, exact text; NULL otherwise."""
    return encode(tables.features(spark, data_dir), [rm.encoding("a1c_encoded")])


ENCODE_A1C_SQL = """SELECT *, CASE a1c_result WHEN '>8' THEN 2 WHEN '7-8' THEN 1 WHEN 'Norm' THEN 0 END AS a1c_encoded
FROM encounter_features"""


def encode_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drug columns with a dose-change code for 14 of them: 'Up' 1, 'Down'
    -1, exact text; 0 otherwise."""
    kept = ["encounter_id", "patient_nbr", *rm.DRUG_COLUMNS, "change", "diabetes_med", "last_updated_ts", "extracted_at"]
    return encode(tables.features(spark, data_dir).select(*kept), [rm.encoding(f"{d}_enc") for d in rm.ENCODED_DRUGS])


ENCODE_MEDICATIONS_SQL = f"""SELECT encounter_id, patient_nbr, {", ".join(rm.DRUG_COLUMNS)},
  change, diabetes_med, last_updated_ts, extracted_at,
  {", ".join(f"CASE {d} WHEN 'Up' THEN 1 WHEN 'Down' THEN -1 ELSE 0 END AS {d}_enc" for d in rm.ENCODED_DRUGS)}
FROM encounter_features"""


def encode_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    """``glu_encoded``: '>300' 3, '>200' 2, 'Norm' 0, exact text; NULL otherwise."""
    return encode(tables.features(spark, data_dir), [rm.encoding("glu_encoded")])


ENCODE_GLUCOSE_SQL = """SELECT *, CASE max_glu_serum WHEN '>300' THEN 3 WHEN '>200' THEN 2 WHEN 'Norm' THEN 0 END AS glu_encoded
FROM encounter_features"""


def comorbidity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``comorbidity_count``: recorded (non-NULL) diagnoses, 0 to 3."""
    return transforms.count_present(tables.features(spark, data_dir), rm.DIAGNOSIS_COLUMNS,
                                    "comorbidity_count")


COMORBIDITY_COUNT_SQL = """SELECT *, CAST((diag_1 IS NOT NULL) AS INTEGER) + CAST((diag_2 IS NOT NULL) AS INTEGER)
  + CAST((diag_3 IS NOT NULL) AS INTEGER) AS comorbidity_count
FROM encounter_features"""


def pseudonymize_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """``patient_id_hashed``: SHA-256 of race, gender, age, admission type and
    stay length joined by '_' (NULL parts skipped). A shared pseudonym, not a key."""
    return transforms.pseudonymize(tables.features(spark, data_dir), rm.PSEUDONYM_COLUMNS,
                                   "patient_id_hashed")


PSEUDONYMIZE_PATIENT_SQL = """SELECT *, sha256(concat_ws('_', race, gender, age, CAST(admission_type_id AS VARCHAR),
  CAST(time_in_hospital AS VARCHAR))) AS patient_id_hashed
FROM encounter_features"""


def fill_missing_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """A NULL ``medical_specialty`` becomes 'Missing'; other markers stay."""
    return transforms.fill_missing(tables.features(spark, data_dir),
                                   {"medical_specialty": rm.UNKNOWN_SPECIALTY})


FILL_MISSING_SPECIALTY_SQL = """SELECT * REPLACE (coalesce(medical_specialty, 'Missing') AS medical_specialty)
FROM encounter_features"""


def total_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``num_visits``: outpatient + inpatient + emergency visits, NULL if any is NULL."""
    return transforms.row_sum(tables.features(spark, data_dir), rm.VISIT_COLUMNS, "num_visits")


TOTAL_VISITS_SQL = """SELECT *, number_outpatient + number_inpatient + number_emergency AS num_visits
FROM encounter_features"""


def high_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``high_risk``: 1 for an age band of 60+ with an A1C of '>8' or 'Norm'."""
    return tables.features(spark, data_dir).withColumn("high_risk", rm.high_risk())


HIGH_RISK_FLAG_SQL = """SELECT *, CASE WHEN age IN ('[60-70)', '[70-80)', '[80-90)', '[90-100)')
  AND a1c_result IN ('>8', 'Norm') THEN 1 ELSE 0 END AS high_risk
FROM encounter_features"""


def change_filter(spark: SparkSession, data_dir: str,
                  since: str = STANDARD_WATERMARK, until: str = STANDARD_RUN_TS) -> DataFrame:
    """Rows changed after the watermark and not after the run time; the bound
    reaches the Parquet scan as a pushed filter."""
    return transforms.change_filter(tables.features(spark, data_dir), "last_updated_ts", since, until)


CHANGE_FILTER_SQL = f"""SELECT * FROM encounter_features
WHERE last_updated_ts > TIMESTAMP '{STANDARD_WATERMARK}' AND last_updated_ts <= TIMESTAMP '{STANDARD_RUN_TS}'"""


def drop_identifying_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined batch without the quasi-identifiers and raw categories gold
    does not publish."""
    return transforms.drop_columns(tables.joined_batch(spark, data_dir), rm.GOLD_DROPPED)


DROP_IDENTIFYING_COLUMNS_SQL = f"""WITH {JOINED_BATCH_CTE}
SELECT * EXCLUDE (race, gender, age, readmitted, max_glu_serum, a1c_result, medical_specialty, payer_code)
FROM joined"""


def stamp_load_time(spark: SparkSession, data_dir: str, run_ts: str = STANDARD_RUN_TS) -> DataFrame:
    """``etl_load_ts``: the run time as ``yyyy-MM-dd_HH-mm-ss`` on every row."""
    return transforms.stamp_load_ts(tables.features(spark, data_dir), load_stamp(run_ts), "etl_load_ts")


STAMP_LOAD_TIME_SQL = """SELECT *, '2026-01-01_00-00-00' AS etl_load_ts FROM encounter_features"""


def reassign_gender(feed: DataFrame, seed: int = DEFAULT_SEED, key: str = "encounter_id") -> DataFrame:
    """Gender overwritten: 'female' with outpatient visits, otherwise a
    reproducible male/female draw from (seed, key). Fabricates data."""
    return transforms.assign_category(feed, "gender", F.col("number_outpatient") > 0, "female",
                                      ["male", "female"], key, seed)


def assign_gender(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return reassign_gender(tables.features(spark, data_dir), seed)


ASSIGN_GENDER_SQL = """SELECT * REPLACE (
  CASE WHEN number_outpatient > 0 THEN 'female'
       ELSE ['male', 'female'][1 + CAST(('0x' || substr(md5(concat_ws(':', '42', CAST(encounter_id AS VARCHAR))), 1, 8)) AS BIGINT) % 2]
  END AS gender)
FROM encounter_features"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows beside their label, unmatched rows of both sides kept."""
    return tables.joined_batch(spark, data_dir)


ATTACH_LABELS_SQL = f"""WITH {JOINED_BATCH_CTE} SELECT * FROM joined"""


def drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated deliveries removed; corrections (rows that differ) stay."""
    return dedup.distinct_rows(tables.features(spark, data_dir))


DROP_RESENT_ROWS_SQL = """SELECT DISTINCT * FROM encounter_features"""


def latest_encounter_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per encounter, the latest delivery winning."""
    return tables.current_encounters(tables.features(spark, data_dir))


LATEST_ENCOUNTER_VERSION_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE} SELECT * FROM current_encounters"""
