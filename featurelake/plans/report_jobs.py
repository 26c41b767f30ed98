"""Analytic reports over current encounters.

Every report starts from the current-encounter reduction (one partial
aggregate keyed by encounter) joined to the label frame, then groups. The
groupings are partial aggregates, so hot groups (the placeholder patient,
the '?' specialty) are pre-reduced in every map task. Beside each job is the
DuckDB statement that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.encoding import encode
from featurelake.operators import aggregates as agg
from featurelake.operators import graph
from featurelake.operators import transforms
from featurelake.plans import readmission as rm
from featurelake.plans.common_sql import CURRENT_ENCOUNTERS_CTE, LABELLED_CURRENT_CTE
from featurelake.session import shared_dir
from featurelake.sources import tables

MIN_SPECIALTY_ENCOUNTERS = 50
HEAVY_PATIENTS = 100
TOP_DIAGNOSES = 25

_AGE_NUM_SQL = """CASE age WHEN '[0-10)' THEN 5 WHEN '[10-20)' THEN 15 WHEN '[20-30)' THEN 25
  WHEN '[30-40)' THEN 35 WHEN '[40-50)' THEN 45 WHEN '[50-60)' THEN 55 WHEN '[60-70)' THEN 65
  WHEN '[70-80)' THEN 75 WHEN '[80-90)' THEN 85 WHEN '[90-100)' THEN 95 END"""
_HIGH_RISK_SQL = """CASE WHEN age IN ('[60-70)', '[70-80)', '[80-90)', '[90-100)')
  AND a1c_result IN ('>8', 'Norm') THEN 1 ELSE 0 END"""
_RATE_COLUMNS_SQL = """count(*) AS encounters, CAST(sum(readmission_flag) AS BIGINT) AS readmitted,
  CAST(sum(readmission_flag) AS DOUBLE) / count(*) AS rate"""


def readmission_rate_by_age_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission rate by age midpoint and high-risk flag."""
    cur = tables.labelled_current(spark, data_dir, ["age", "a1c_result"])
    cur = encode(cur, [rm.encoding("age_num")]).withColumn("high_risk", rm.high_risk())
    return agg.rate_by(cur, ["age_num", "high_risk"], rm.LABEL_COLUMN)


READMISSION_RATE_BY_AGE_RISK_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT {_AGE_NUM_SQL} AS age_num, {_HIGH_RISK_SQL} AS high_risk, {_RATE_COLUMNS_SQL}
FROM labelled GROUP BY 1, 2"""


def readmission_rate_by_a1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by how the A1C test came out (trimmed, upper-cased
    text, 'NONE' when not measured) and by diabetes medication."""
    cur = tables.labelled_current(spark, data_dir, ["a1c_result", "diabetes_med"])
    cur = cur.withColumn("a1c_group", F.upper(F.trim(F.col("a1c_result"))))
    return agg.rate_by(cur, ["a1c_group", "diabetes_med"], rm.LABEL_COLUMN)


READMISSION_RATE_BY_A1C_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT upper(trim(a1c_result)) AS a1c_group, diabetes_med, {_RATE_COLUMNS_SQL}
FROM labelled GROUP BY 1, 2"""


def readmission_rate_by_specialty(spark: SparkSession, data_dir: str,
                                  min_encounters: int = MIN_SPECIALTY_ENCOUNTERS) -> DataFrame:
    """Readmission rate per admitting specialty (NULL filled as 'Missing'),
    for specialties with at least ``min_encounters`` encounters."""
    cur = tables.labelled_current(spark, data_dir, ["medical_specialty"])
    cur = cur.withColumn("specialty", F.coalesce("medical_specialty", F.lit(rm.UNKNOWN_SPECIALTY)))
    return agg.rate_by(cur, ["specialty"], rm.LABEL_COLUMN, min_count=min_encounters)


READMISSION_RATE_BY_SPECIALTY_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT coalesce(medical_specialty, 'Missing') AS specialty, {_RATE_COLUMNS_SQL}
FROM labelled GROUP BY 1 HAVING count(*) >= 50"""


def readmission_by_medication_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per encoded drug and dose-change code (-1, 0, 1);
    each encounter counts once per drug."""
    cur = tables.labelled_current(spark, data_dir, rm.ENCODED_DRUGS)
    drug_codes = {d: rm.encoding(f"{d}_enc").expression() for d in rm.ENCODED_DRUGS}
    wide = cur.select(rm.LABEL_COLUMN, *[c.alias(d) for d, c in drug_codes.items()])
    long = agg.unpivot_columns(wide, [rm.LABEL_COLUMN], rm.ENCODED_DRUGS, "drug", "code")
    return agg.rate_by(long, ["drug", "code"], rm.LABEL_COLUMN)


READMISSION_BY_MEDICATION_CHANGE_SQL = f"""WITH {LABELLED_CURRENT_CTE},
long AS (
""" + "\n  UNION ALL\n".join(
    f"""  SELECT '{d}' AS drug, CASE {d} WHEN 'Up' THEN 1 WHEN 'Down' THEN -1 ELSE 0 END AS code,
    readmission_flag FROM labelled""" for d in rm.ENCODED_DRUGS) + f""")
SELECT drug, code, {_RATE_COLUMNS_SQL} FROM long GROUP BY 1, 2"""


def medication_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw dose-change values of all 23 drug columns (NULL a value
    of its own): the long form of the wide drug block."""
    cur = tables.current_encounters(tables.features(spark, data_dir), rm.DRUG_COLUMNS).select(*rm.DRUG_COLUMNS)
    long = agg.unpivot_columns(cur, [], rm.DRUG_COLUMNS, "drug", "value")
    return long.groupBy("drug", "value").agg(F.count(F.lit(1)).alias("encounters"))


MEDICATION_CHANGE_SUMMARY_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE},
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{d}' AS drug, {d} AS value FROM current_encounters" for d in rm.DRUG_COLUMNS) + """)
SELECT drug, value, count(*) AS encounters FROM long GROUP BY 1, 2"""


def a1c_glucose_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """A1C codes against glucose serum codes: one row per A1C code (NULL
    included), a count column per glucose code. Conditional counts in one
    aggregate, so no pivot pass is needed to discover the columns."""
    cur = tables.current_encounters(tables.features(spark, data_dir),
                                 ["a1c_result", "max_glu_serum"])
    cur = encode(cur, [rm.encoding("a1c_encoded"), rm.encoding("glu_encoded")])
    glu = F.col("glu_encoded")
    return cur.groupBy("a1c_encoded").agg(
        *[F.count(F.when(glu == code, 1)).alias(f"glu_{code}") for code in (0, 2, 3)],
        F.count(F.when(glu.isNull(), 1)).alias("glu_null"))


A1C_GLUCOSE_CROSSTAB_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE},
coded AS (
  SELECT CASE a1c_result WHEN '>8' THEN 2 WHEN '7-8' THEN 1 WHEN 'Norm' THEN 0 END AS a1c_encoded,
         CASE max_glu_serum WHEN '>300' THEN 3 WHEN '>200' THEN 2 WHEN 'Norm' THEN 0 END AS glu_encoded
  FROM current_encounters)
SELECT a1c_encoded, count(*) FILTER (WHERE glu_encoded = 0) AS glu_0, count(*) FILTER (WHERE glu_encoded = 2) AS glu_2,
       count(*) FILTER (WHERE glu_encoded = 3) AS glu_3, count(*) FILTER (WHERE glu_encoded IS NULL) AS glu_null
FROM coded GROUP BY 1"""


def visit_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters and readmission rate per total prior visit count (NULL a group)."""
    cur = tables.labelled_current(spark, data_dir, rm.VISIT_COLUMNS)
    cur = transforms.row_sum(cur, rm.VISIT_COLUMNS, "num_visits")
    return agg.rate_by(cur, ["num_visits"], rm.LABEL_COLUMN)


VISIT_COUNT_DISTRIBUTION_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT number_outpatient + number_inpatient + number_emergency AS num_visits, {_RATE_COLUMNS_SQL}
FROM labelled GROUP BY 1"""


def comorbidity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recorded diagnoses and the share with all three per stored age text."""
    cur = tables.current_encounters(tables.features(spark, data_dir),
                                 ["age", *rm.DIAGNOSIS_COLUMNS])
    n = transforms.count_present_expr(rm.DIAGNOSIS_COLUMNS)
    return cur.groupBy("age").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.avg(n).alias("mean_comorbidity"),
        F.avg((n == 3).cast("double")).alias("share_three"))


COMORBIDITY_BY_AGE_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE},
counted AS (
  SELECT age, CAST(diag_1 IS NOT NULL AS INTEGER) + CAST(diag_2 IS NOT NULL AS INTEGER)
              + CAST(diag_3 IS NOT NULL AS INTEGER) AS n
  FROM current_encounters)
SELECT age, count(*) AS encounters, avg(n) AS mean_comorbidity,
       avg(CASE WHEN n = 3 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_three
FROM counted GROUP BY 1"""


def length_of_stay_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay statistics per admission type; out-of-range stays still count in the mean."""
    cur = tables.current_encounters(tables.features(spark, data_dir),
                                 ["admission_type_id", "time_in_hospital"])
    days = F.col("time_in_hospital")
    return cur.groupBy("admission_type_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(days).alias("stays"),
        F.avg(days).alias("mean_days"),
        F.max(days).alias("max_days"),
        F.count(F.when((days < 1) | (days > 14), 1)).alias("out_of_range"))


LENGTH_OF_STAY_BY_ADMISSION_TYPE_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE}
SELECT admission_type_id, count(*) AS encounters, count(time_in_hospital) AS stays,
       avg(time_in_hospital) AS mean_days, max(time_in_hospital) AS max_days,
       count(*) FILTER (WHERE time_in_hospital < 1 OR time_in_hospital > 14) AS out_of_range
FROM current_encounters GROUP BY 1"""


def lab_procedure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of lab procedures per specialty."""
    cur = tables.current_encounters(tables.features(spark, data_dir),
                                 ["medical_specialty", "num_lab_procedures"])
    cur = cur.select(F.coalesce("medical_specialty", F.lit(rm.UNKNOWN_SPECIALTY)).alias("specialty"),
                     "num_lab_procedures")
    return agg.exact_percentiles(cur, "specialty", "num_lab_procedures", {"p50": 50, "p90": 90})


LAB_PROCEDURE_PERCENTILES_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE},
vals AS (SELECT coalesce(medical_specialty, 'Missing') AS specialty, num_lab_procedures AS v
         FROM current_encounters),
sizes AS (SELECT specialty, count(v) AS n FROM vals GROUP BY 1),
ranked AS (SELECT specialty, v, row_number() OVER (PARTITION BY specialty ORDER BY v) AS rn
           FROM vals WHERE v IS NOT NULL)
SELECT s.specialty, s.n,
  (SELECT r.v FROM ranked r WHERE r.specialty = s.specialty AND r.rn = (s.n * 50 + 99) // 100) AS p50,
  (SELECT r.v FROM ranked r WHERE r.specialty = s.specialty AND r.rn = (s.n * 90 + 99) // 100) AS p90
FROM sizes s"""


def heavy_patients(spark: SparkSession, data_dir: str, k: int = HEAVY_PATIENTS) -> DataFrame:
    """Top patient numbers by current encounters (placeholders and frequent
    flyers stand out); ties broken by the smaller patient number."""
    cur = tables.current_encounters(tables.features(spark, data_dir), ["patient_nbr"])
    counts = (cur.where(F.col("patient_nbr").isNotNull()).groupBy("patient_nbr")
              .agg(F.count(F.lit(1)).alias("encounters")))
    top = agg.ranked_top(counts, [F.col("encounters").desc(), F.col("patient_nbr").asc()], k)
    return top.select("rank", "patient_nbr", "encounters")


HEAVY_PATIENTS_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, patient_nbr) AS INTEGER) AS rank,
       patient_nbr, count(*) AS encounters
FROM current_encounters WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr
ORDER BY rank LIMIT 100"""


def top_primary_diagnoses(spark: SparkSession, data_dir: str, k: int = TOP_DIAGNOSES) -> DataFrame:
    """The most frequent primary diagnosis codes (exact text) with their
    readmission rate; ties broken by the smaller code text."""
    cur = tables.labelled_current(spark, data_dir, ["diag_1"]).where(F.col("diag_1").isNotNull())
    rates = agg.rate_by(cur, ["diag_1"], rm.LABEL_COLUMN)
    top = agg.ranked_top(rates, [F.col("encounters").desc(), F.col("diag_1").asc()], k)
    return top.select("rank", "diag_1", "encounters", "readmitted", "rate")


TOP_PRIMARY_DIAGNOSES_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, diag_1) AS INTEGER) AS rank,
       diag_1, {_RATE_COLUMNS_SQL}
FROM labelled WHERE diag_1 IS NOT NULL GROUP BY diag_1
ORDER BY rank LIMIT 25"""


def _registered(patient: str = "patient_nbr"):
    return F.col(patient).isNotNull() & (F.col(patient) != F.lit(rm.PLACEHOLDER_PATIENT))


def first_encounter_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered patient's current encounter with the smallest id: the
    usual cohort for readmission studies. One partial ``min(struct)`` per
    patient, so a patient with very many encounters stays cheap."""
    cur = tables.labelled_current(spark, data_dir, ["patient_nbr", "age", "a1c_result"]).where(_registered())
    first = F.min(F.struct("encounter_id", "age", "a1c_result", rm.LABEL_COLUMN)).alias("_first")
    return cur.groupBy("patient_nbr").agg(first).select(
        "patient_nbr", "_first.encounter_id", "_first.age", "_first.a1c_result",
        F.col(f"_first.{rm.LABEL_COLUMN}").alias(rm.LABEL_COLUMN))


FIRST_ENCOUNTER_PER_PATIENT_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT patient_nbr, encounter_id, age, a1c_result, readmission_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) AS rn
  FROM labelled WHERE patient_nbr IS NOT NULL AND patient_nbr <> 999999999) AS t
WHERE rn = 1"""


def patient_prior_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current encounter: the same patient's encounters with a smaller
    id, and how many of those were early readmissions. Encounters without a
    patient number have none."""
    shared_dir(spark)  # the slices are checkpointed there
    cur = tables.labelled_current(spark, data_dir, ["patient_nbr"]).select(
        "encounter_id", "patient_nbr", rm.LABEL_COLUMN)
    prior = agg.prior_counts(cur, "patient_nbr", "encounter_id", {"prior_readmissions": rm.LABEL_COLUMN})
    known = lambda count: F.when(F.col("patient_nbr").isNull(), 0).otherwise(F.col(count)).cast("bigint")
    return prior.select("encounter_id", "patient_nbr", known("prior_rows").alias("prior_encounters"),
                        known("prior_readmissions").alias("prior_readmissions"))



PATIENT_PRIOR_ENCOUNTERS_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT encounter_id, patient_nbr,
  CASE WHEN patient_nbr IS NULL THEN 0 ELSE count(*) OVER w END AS prior_encounters,
  CASE WHEN patient_nbr IS NULL THEN 0 ELSE coalesce(sum(readmission_flag) OVER w, 0) END::BIGINT
    AS prior_readmissions
FROM labelled
WINDOW w AS (PARTITION BY patient_nbr ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def patient_readmission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient number (placeholder included): encounters, early
    readmissions, days in hospital and distinct known specialties."""
    cur = tables.labelled_current(
        spark, data_dir, ["patient_nbr", "time_in_hospital", "medical_specialty"]).where(F.col("patient_nbr").isNotNull())
    spec = F.col("medical_specialty")
    return cur.groupBy("patient_nbr").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(F.col(rm.LABEL_COLUMN).cast("bigint")).alias("readmissions"),
        F.sum(F.col("time_in_hospital").cast("bigint")).alias("total_days"),
        F.countDistinct(F.when(spec != "?", spec)).alias("distinct_specialties"))


PATIENT_READMISSION_HISTORY_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT patient_nbr, count(*) AS encounters, CAST(sum(readmission_flag) AS BIGINT) AS readmissions,
       CAST(sum(time_in_hospital) AS BIGINT) AS total_days,
       count(DISTINCT CASE WHEN medical_specialty <> '?' THEN medical_specialty END) AS distinct_specialties
FROM labelled WHERE patient_nbr IS NOT NULL GROUP BY 1"""


def k_anonymity_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Quasi-identifier groups (race, gender, age; NULL a value) whose number
    of distinct registered patients is below ``k``, with their encounters."""
    cur = tables.current_encounters(tables.features(spark, data_dir),
                                 ["race", "gender", "age", "patient_nbr"])
    patient = F.when(_registered(), F.col("patient_nbr"))
    groups = cur.groupBy("race", "gender", "age").agg(
        F.countDistinct(patient).alias("patients"), F.count(F.lit(1)).alias("encounters"))
    return groups.where(F.col("patients") < k)


K_ANONYMITY_REPORT_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE}
SELECT race, gender, age,
       count(DISTINCT CASE WHEN patient_nbr <> 999999999 THEN patient_nbr END) AS patients,
       count(*) AS encounters
FROM current_encounters GROUP BY 1, 2, 3
HAVING count(DISTINCT CASE WHEN patient_nbr <> 999999999 THEN patient_nbr END) < 5"""


def pseudonym_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many registered patients share each pseudonym, summarised by that
    number: pseudonyms and encounters per patients-per-pseudonym."""
    cur = tables.current_encounters(tables.features(spark, data_dir),
                                 [*rm.PSEUDONYM_COLUMNS, "patient_nbr"])
    cur = cur.withColumn("patient_id_hashed", transforms.pseudonym_expr(rm.PSEUDONYM_COLUMNS))
    per_pseudonym = cur.groupBy("patient_id_hashed").agg(
        F.countDistinct(F.when(_registered(), F.col("patient_nbr"))).alias("k"),
        F.count(F.lit(1)).alias("encounters"))
    return per_pseudonym.groupBy(F.col("k").cast("int").alias("patients_per_pseudonym")).agg(
        F.count(F.lit(1)).alias("pseudonyms"), F.sum("encounters").alias("encounters"))


PSEUDONYM_COLLISION_AUDIT_SQL = f"""WITH {CURRENT_ENCOUNTERS_CTE},
hashed AS (
  SELECT sha256(concat_ws('_', race, gender, age, CAST(admission_type_id AS VARCHAR),
                          CAST(time_in_hospital AS VARCHAR))) AS p, patient_nbr
  FROM current_encounters),
per AS (
  SELECT p, count(DISTINCT CASE WHEN patient_nbr <> 999999999 THEN patient_nbr END) AS k,
         count(*) AS encounters
  FROM hashed GROUP BY p)
SELECT CAST(k AS INTEGER) AS patients_per_pseudonym, count(*) AS pseudonyms,
       CAST(sum(encounters) AS BIGINT) AS encounters
FROM per GROUP BY 1"""


def pseudonym_linkage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered patient numbers and pseudonyms linked transitively through
    the delivered rows: per patient, its component (the smallest patient
    number in it) and how many patients and pseudonyms the component holds.
    Large components show the pseudonym merging unrelated patients."""
    shared_dir(spark)
    feed = tables.features(spark, data_dir).where(_registered())
    edges = feed.select("patient_nbr",
                        transforms.pseudonym_expr(rm.PSEUDONYM_COLUMNS).alias("patient_id_hashed"))
    return (graph.bipartite_components(edges, "patient_nbr", "patient_id_hashed")
            .withColumnsRenamed({"component_lefts": "component_patients", "component_rights": "component_pseudonyms"}))


def readmission_rate_by_discharge_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per discharge disposition code (NULL a group): where
    patients went after the stay is among the strongest readmission signals."""
    cur = tables.labelled_current(spark, data_dir, ["discharge_disposition_id"])
    return agg.rate_by(cur, ["discharge_disposition_id"], rm.LABEL_COLUMN)


READMISSION_RATE_BY_DISCHARGE_DISPOSITION_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT discharge_disposition_id, {_RATE_COLUMNS_SQL} FROM labelled GROUP BY 1"""


def readmission_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate of current encounters per calendar month of their
    change time (``last_updated_ts``; encounters without one form the NULL
    month). A model trained on earlier months sees this label drift."""
    cur = tables.labelled_current(spark, data_dir, ["last_updated_ts"])
    month = F.trunc(F.to_date("last_updated_ts"), "month").alias("month")
    return agg.rate_by(cur, [month], rm.LABEL_COLUMN)


READMISSION_TREND_BY_MONTH_SQL = f"""WITH {LABELLED_CURRENT_CTE}
SELECT CAST(date_trunc('month', last_updated_ts) AS DATE) AS month, {_RATE_COLUMNS_SQL}
FROM labelled GROUP BY 1"""
