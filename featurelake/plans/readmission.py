"""Readmission preset: the column lists, codebooks and rules of the hospital
encounter feature table.

Everything domain-specific lives here so that the operators stay generic:
the silver and gold transforms below are compositions of operators from
``featurelake.operators`` configured with these constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.encoding import Encoding, encode
from featurelake.operators import transforms

# Columns of a delivered encounter record, in the order the feed writes them.
FEATURE_COLUMNS = [
    "encounter_id", "patient_nbr", "race", "gender", "age", "weight",
    "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "payer_code", "medical_specialty", "num_lab_procedures",
    "num_procedures", "num_medications", "number_outpatient", "number_emergency",
    "number_inpatient", "diag_1", "diag_2", "diag_3", "number_diagnoses",
    "max_glu_serum", "a1c_result",
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
    "examide", "citoglipton", "insulin", "glyburide_metformin",
    "glipizide_metformin", "glimepiride_pioglitazone", "metformin_rosiglitazone",
    "metformin_pioglitazone", "change", "diabetes_med", "last_updated_ts",
    "extracted_at",
]

# The 23 dose-change columns of the feed, in feed order.
DRUG_COLUMNS = FEATURE_COLUMNS[FEATURE_COLUMNS.index("metformin"):FEATURE_COLUMNS.index("change")]

# The 14 drugs the gold table encodes, in the order their <drug>_enc columns appear.
ENCODED_DRUGS = [
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "glipizide", "glyburide", "pioglitazone", "rosiglitazone", "acarbose",
    "miglitol", "troglitazone", "tolazamide", "insulin",
]

# Bronze columns: the feed without its extract time, plus the label text.
BRONZE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "extracted_at"] + ["readmitted"]

BIGINT_COLUMNS = {"encounter_id", "patient_nbr"}
TIMESTAMP_COLUMNS = {"last_updated_ts", "extracted_at"}


def declared_type(name: str) -> T.DataType:
    """Declared type of a bronze/feed column: ids are bigint, counts and codes
    int, change times timestamp_ntz and everything else text (codes such as
    ``038`` keep their leading zeros)."""
    if name in BIGINT_COLUMNS:
        return T.LongType()
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if (name.endswith("_id") or name == "time_in_hospital"
            or name.startswith("num_") or name.startswith("number_")):
        return T.IntegerType()
    return T.StringType()


BRONZE_SCHEMA = T.StructType([T.StructField(c, declared_type(c)) for c in BRONZE_COLUMNS])
FEATURE_SCHEMA = T.StructType([T.StructField(c, declared_type(c)) for c in FEATURE_COLUMNS])

# Age bands the source uses, youngest first.
AGE_BANDS = ["[0-10)", "[10-20)", "[20-30)", "[30-40)", "[40-50)",
             "[50-60)", "[60-70)", "[70-80)", "[80-90)", "[90-100)"]

# Codebooks published with every gold version (category -> integer code).
AGE_MAP = {"[0-10)": 5, "[10-20)": 15, "[20-30)": 25, "[30-40)": 35,
           "[40-50)": 45, "[50-60)": 55, "[60-70)": 65, "[70-80)": 75,
           "[80-90)": 85, "[90-100)": 95}
GENDER_MAP = {"male": 1, "female": 0}
READMISSION_FLAG_MAP = {"<30": 1, ">30": 0, "NO": 0}
A1C_ENCODED_MAP = {">8": 2, "7-8": 1, "Norm": 0}
GLU_ENCODED_MAP = {">300": 3, ">200": 2, "Norm": 0}
MEDICATION_ENCODING = {"Up": 1, "Down": -1, "Steady": 0, "No": 0}

# Name of each codebook in the published feature_mappings.json, in document order.
CODEBOOKS = {
    "age_map": AGE_MAP,
    "gender_map": GENDER_MAP,
    "readmission_flag_map": READMISSION_FLAG_MAP,
    "a1c_encoded_map": A1C_ENCODED_MAP,
    "glu_encoded_map": GLU_ENCODED_MAP,
    "medication_encoding": MEDICATION_ENCODING,
}

# Attributes hashed into the pseudonym, in hashing order.
PSEUDONYM_COLUMNS = ["race", "gender", "age", "admission_type_id", "time_in_hospital"]
VISIT_COLUMNS = ["number_outpatient", "number_inpatient", "number_emergency"]
DIAGNOSIS_COLUMNS = ["diag_1", "diag_2", "diag_3"]

# High-risk rule: an older age band and an A1C result of '>8' or 'Norm'.
HIGH_RISK_AGES = ["[60-70)", "[70-80)", "[80-90)", "[90-100)"]
HIGH_RISK_A1C = [">8", "Norm"]

# Columns gold does not publish: quasi-identifiers and the raw category text.
GOLD_DROPPED = ["race", "gender", "age", "readmitted", "max_glu_serum",
                "a1c_result", "medical_specialty", "payer_code"]

UNKNOWN_SPECIALTY = "Missing"
PLACEHOLDER_PATIENT = 999999999
LABEL_COLUMN = "readmission_flag"
DEFAULT_WATERMARK = "1900-01-01 00:00:00"

GOLD_ENCODINGS = (
    [Encoding("age_num", "age", AGE_MAP),
     Encoding("gender_num", "gender", GENDER_MAP, ignore_case=True),
     Encoding(LABEL_COLUMN, "readmitted", READMISSION_FLAG_MAP, default=0),
     Encoding("a1c_encoded", "a1c_result", A1C_ENCODED_MAP),
     Encoding("glu_encoded", "max_glu_serum", GLU_ENCODED_MAP)]
    + [Encoding(f"{d}_enc", d, MEDICATION_ENCODING, default=0) for d in ENCODED_DRUGS]
)
ENCODING_BY_TARGET = {e.target: e for e in GOLD_ENCODINGS}


def encoding(target: str) -> Encoding:
    return ENCODING_BY_TARGET[target]


def readmission_flag(col: Column | str = "readmitted") -> Column:
    """1 for a readmission within 30 days ('<30' exactly), else 0; never NULL."""
    return encoding(LABEL_COLUMN).expression(col)


def high_risk(age: Column | str = "age", a1c: Column | str = "a1c_result") -> Column:
    return transforms.rule_flag_expr([(age, HIGH_RISK_AGES), (a1c, HIGH_RISK_A1C)])


def silver_transform(df: DataFrame) -> DataFrame:
    """Bronze rows -> silver rows: adds ``patient_id_hashed``, fills a NULL
    ``medical_specialty`` with 'Missing', adds ``num_visits`` and ``high_risk``.
    One projection; no shuffle."""
    df = transforms.pseudonymize(df, PSEUDONYM_COLUMNS, "patient_id_hashed")
    df = transforms.fill_missing(df, {"medical_specialty": UNKNOWN_SPECIALTY})
    return df.withColumns({
        "num_visits": transforms.row_sum_expr(VISIT_COLUMNS),
        "high_risk": high_risk(),
    })


def gold_transform(df: DataFrame, load_ts_text: str) -> DataFrame:
    """Silver rows -> gold rows: the 19 encoded columns, the diagnosis count,
    the quasi-identifiers and raw categories dropped, and the run's load stamp.
    One projection; no shuffle."""
    df = encode(df, GOLD_ENCODINGS)
    df = transforms.count_present(df, DIAGNOSIS_COLUMNS, "comorbidity_count")
    df = transforms.drop_columns(df, GOLD_DROPPED)
    return transforms.stamp_load_ts(df, load_ts_text, "etl_load_ts")
