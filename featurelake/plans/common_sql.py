"""Shared SQL building blocks for the DuckDB statements that state what the
jobs return. Each job module composes them into its own constants."""

from __future__ import annotations

from featurelake.plans import readmission as rm
from featurelake.plans.readmission import FEATURE_COLUMNS

_TIE_ORDER = ", ".join(f'"{c}" ASC NULLS FIRST' for c in FEATURE_COLUMNS)

# Current encounters: per encounter_id the latest extract, then the latest
# change time (NULL lowest), then the smallest whole row (NULL lowest).
CURRENT_ENCOUNTERS_CTE = f"""current_encounters AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY encounter_id
      ORDER BY extracted_at DESC, last_updated_ts DESC NULLS LAST, {_TIE_ORDER}) AS _rn
    FROM encounter_features) AS ranked
  WHERE _rn = 1)"""

# Current encounters with their label text and 30-day readmission flag.
LABELLED_CURRENT_CTE = CURRENT_ENCOUNTERS_CTE + """,
labelled AS (
  SELECT c.*, t.readmitted,
         CASE WHEN t.readmitted = '<30' THEN 1 ELSE 0 END AS readmission_flag
  FROM current_encounters c LEFT JOIN encounter_targets t ON c.encounter_id = t.encounter_id)"""

# The feed full-outer-joined with the label frame.
JOINED_BATCH_CTE = """joined AS (
  SELECT f.* REPLACE (coalesce(f.encounter_id, t.encounter_id) AS encounter_id), t.readmitted
  FROM encounter_features f FULL JOIN encounter_targets t ON f.encounter_id = t.encounter_id)"""

# Silver rows: the joined batch plus pseudonym, specialty fill, visit total and risk flag.
SILVER_ROWS_CTE = JOINED_BATCH_CTE + """,
silver AS (
  SELECT * REPLACE (coalesce(medical_specialty, 'Missing') AS medical_specialty),
    sha256(concat_ws('_', race, gender, age, CAST(admission_type_id AS VARCHAR),
                     CAST(time_in_hospital AS VARCHAR))) AS patient_id_hashed,
    number_outpatient + number_inpatient + number_emergency AS num_visits,
    CASE WHEN age IN ('[60-70)', '[70-80)', '[80-90)', '[90-100)')
          AND a1c_result IN ('>8', 'Norm') THEN 1 ELSE 0 END AS high_risk
  FROM joined)"""


# What silver adds to bronze columns, and what gold selects from the result.
SILVER_SELECT = """* REPLACE (coalesce(medical_specialty, 'Missing') AS medical_specialty),
    sha256(concat_ws('_', race, gender, age, CAST(admission_type_id AS VARCHAR),
                     CAST(time_in_hospital AS VARCHAR))) AS patient_id_hashed,
    number_outpatient + number_inpatient + number_emergency AS num_visits,
    CASE WHEN age IN ('[60-70)', '[70-80)', '[80-90)', '[90-100)')
          AND a1c_result IN ('>8', 'Norm') THEN 1 ELSE 0 END AS high_risk"""


def _code_sql(source: str, codes: dict[str, int], default: str = "NULL") -> str:
    return f"CASE {source} " + " ".join(f"WHEN '{text}' THEN {code}" for text, code in codes.items()) + f" ELSE {default} END"


def gold_columns_sql(extracted: bool = True) -> str:
    """Gold's columns without the drugs' text and the load stamp, selected from silver rows."""
    left_out = {*rm.GOLD_DROPPED, *rm.DRUG_COLUMNS} | (set() if extracted else {"extracted_at"})
    kept = [c for c in FEATURE_COLUMNS if c not in left_out] + ["patient_id_hashed", "num_visits", "high_risk"]
    codes = {"age_num": _code_sql("age", rm.AGE_MAP), "gender_num": _code_sql("lower(gender)", rm.GENDER_MAP),
             rm.LABEL_COLUMN: _code_sql("readmitted", rm.READMISSION_FLAG_MAP, "0"),
             "a1c_encoded": _code_sql("a1c_result", rm.A1C_ENCODED_MAP), "glu_encoded": _code_sql("max_glu_serum", rm.GLU_ENCODED_MAP)}
    codes |= {f"{drug}_enc": _code_sql(drug, rm.MEDICATION_ENCODING, "0") for drug in rm.ENCODED_DRUGS}
    codes["comorbidity_count"] = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in rm.DIAGNOSIS_COLUMNS)
    return ", ".join([*kept, *[f"{sql} AS {name}" for name, sql in codes.items()]])
