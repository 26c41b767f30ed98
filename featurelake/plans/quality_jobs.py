"""Data-quality jobs over the delivered feed: audits, coverage, validation,
lateness and profiles. Beside each job is the DuckDB statement that states
its result."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions.timefmt import ntz_micros
from featurelake.operators import profiling
from featurelake.operators.joins import attach_label_left
from featurelake.plans import readmission as rm
from featurelake.plans.common_sql import JOINED_BATCH_CTE
from featurelake.plans.feature_jobs import STANDARD_RUN_TS, STANDARD_WATERMARK
from featurelake.operators.transforms import ntz
from featurelake.session import run_dir
from featurelake.sources import tables

log = logging.getLogger(__name__)

USABLE_LABELS = ["<30", ">30", "NO"]
COUNT_COLUMNS = ["num_lab_procedures", "num_procedures", "num_medications",
                 "number_outpatient", "number_emergency", "number_inpatient"]


def batch_audit(batch: DataFrame, ts_col: str, since: str, until: str) -> DataFrame:
    """One row: ``rows_in`` (repeats counted), ``columns_in`` and ``rows_kept``
    by the change filter ``since < ts_col <= until``. A single aggregate pass;
    an empty batch reports zeros."""
    kept = (F.col(ts_col) > ntz(since)) & (F.col(ts_col) <= ntz(until)) if ts_col in batch.columns \
        else F.lit(True)
    return batch.agg(F.count(F.lit(1)).alias("rows_in"),
                     F.lit(len(batch.columns)).cast("int").alias("columns_in"),
                     F.count(F.when(kept, 1)).alias("rows_kept"))


def audit_counts(spark: SparkSession, data_dir: str, since: str = STANDARD_WATERMARK,
                 until: str = STANDARD_RUN_TS) -> DataFrame:
    """Row and column counts of the joined batch and the rows the change
    filter keeps; the counts also go to the run log."""
    audit = batch_audit(tables.joined_batch(spark, data_dir), "last_updated_ts", since, until)
    row = audit.first()
    log.info("batch audit: %d rows, %d columns, %d kept", row["rows_in"], row["columns_in"],
             row["rows_kept"])
    return audit


AUDIT_COUNTS_SQL = f"""WITH {JOINED_BATCH_CTE}
SELECT count(*) AS rows_in, CAST(52 AS INTEGER) AS columns_in,
       count(*) FILTER (WHERE last_updated_ts > TIMESTAMP '{STANDARD_WATERMARK}'
                AND last_updated_ts <= TIMESTAMP '{STANDARD_RUN_TS}') AS rows_kept
FROM joined"""


def label_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well feature ids and label rows line up before they are joined."""
    labels = tables.targets(spark, data_dir)
    return profiling.key_coverage(tables.features(spark, data_dir), labels, "encounter_id",
                                  F.col("readmitted").isin(USABLE_LABELS))


LABEL_COVERAGE_REPORT_SQL = """WITH f AS (SELECT encounter_id, count(*) AS n FROM encounter_features GROUP BY 1),
b AS (SELECT f.encounter_id AS fid, f.n, t.encounter_id AS tid, t.readmitted
      FROM f FULL JOIN encounter_targets t ON f.encounter_id = t.encounter_id)
SELECT count(fid) AS feature_ids, count(tid) AS label_ids,
       count(*) FILTER (WHERE fid IS NOT NULL AND tid IS NOT NULL) AS matched,
       count(*) FILTER (WHERE fid IS NOT NULL AND tid IS NULL) AS features_without_label,
       count(*) FILTER (WHERE fid IS NULL AND tid IS NOT NULL) AS labels_without_features,
       count(*) FILTER (WHERE n > 1) AS repeated_feature_ids,
       count(*) FILTER (WHERE tid IS NOT NULL AND (readmitted IS NULL OR readmitted NOT IN ('<30', '>30', 'NO')))
         AS unusable_labels
FROM b"""


def monthly_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of delivery: rows, distinct encounters, resent
    copies (rows minus distinct rows) and corrections (distinct rows whose
    encounter was delivered in an earlier extract)."""
    feed = tables.features(spark, data_dir)
    month = F.trunc(F.to_date("extracted_at"), "month").alias("month")
    delivered = feed.groupBy(month).agg(F.count(F.lit(1)).alias("rows"),
                                        F.countDistinct("encounter_id").alias("encounters"))
    first = feed.groupBy("encounter_id").agg(F.min("extracted_at").alias("_first"))
    distinct = feed.distinct().join(first, on="encounter_id")
    changed = distinct.groupBy(month).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("extracted_at") > F.col("_first"), 1)).alias("corrections"))
    return delivered.join(changed, on="month").select(
        "month", "rows", "encounters", (F.col("rows") - F.col("_distinct")).alias("resent"),
        "corrections")


MONTHLY_ENCOUNTER_VOLUME_SQL = """WITH d AS (SELECT DISTINCT * FROM encounter_features),
first AS (SELECT encounter_id, min(extracted_at) AS fe FROM encounter_features GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS month, count(*) AS rows,
             count(DISTINCT encounter_id) AS encounters
      FROM encounter_features GROUP BY 1),
dm AS (SELECT CAST(date_trunc('month', d.extracted_at) AS DATE) AS month, count(*) AS drows,
              count(*) FILTER (WHERE d.extracted_at > f.fe) AS corrections
       FROM d JOIN first f ON d.encounter_id = f.encounter_id GROUP BY 1)
SELECT m.month, m.rows, m.encounters, m.rows - dm.drows AS resent, dm.corrections
FROM m JOIN dm ON m.month = dm.month"""


def extract_sequence(feed: DataFrame) -> DataFrame:
    """The distinct extract times with the previous one (NULL for the first).
    One row per extract, so the ordered window runs over a table that grows
    with the number of extracts, not with rows."""
    extracts = feed.select("extracted_at").distinct()
    return extracts.withColumn("previous_extract",
                               F.lag("extracted_at").over(Window.orderBy("extracted_at")))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, rows an incremental run would drop as late (change
    time at or before the previous extract), NULL change times and the
    greatest lateness in whole seconds."""
    feed = tables.features(spark, data_dir).select("extracted_at", "last_updated_ts")
    seq = extract_sequence(feed)
    ts, prev = F.col("last_updated_ts"), F.col("previous_extract")
    late = prev.isNotNull() & (ts <= prev)
    return feed.join(seq, on="extracted_at").groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(ts.isNull(), 1)).alias("null_ts"),
        F.max(F.when(late, F.floor((ntz_micros(prev) - ntz_micros(ts)) / F.lit(1_000_000)))).cast("bigint")
        .alias("max_lateness_seconds"))


LATE_ROW_REPORT_SQL = """WITH e AS (SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS prev
           FROM (SELECT DISTINCT extracted_at FROM encounter_features) AS x)
SELECT f.extracted_at, count(*) AS rows,
       count(*) FILTER (WHERE e.prev IS NOT NULL AND f.last_updated_ts <= e.prev) AS late,
       count(*) FILTER (WHERE f.last_updated_ts IS NULL) AS null_ts,
       CAST(max(CASE WHEN e.prev IS NOT NULL AND f.last_updated_ts <= e.prev
                THEN floor(epoch_us(e.prev - f.last_updated_ts) / 1000000) END) AS BIGINT)
         AS max_lateness_seconds
FROM encounter_features f JOIN e ON f.extracted_at = e.extracted_at GROUP BY 1"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every feed column: NULLs, '?' markers, distinct values, range."""
    return profiling.column_profile(tables.features(spark, data_dir))


def _profile_sql() -> str:
    blocks = []
    for f in rm.FEATURE_SCHEMA.fields:
        c, t = f.name, f.dataType.simpleString()
        if t == "string":
            qm, lo, hi = f"count(*) FILTER (WHERE {c} = '?')", f"min({c})", f"max({c})"
        elif t == "timestamp_ntz":
            def fmt(x):
                return (f"strftime({x}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({x}) % 1000000 = 0 "
                        f"THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us({x}) % 1000000 AS VARCHAR), 6, '0'), '0') END")
            qm, lo, hi = "0", fmt(f"min({c})"), fmt(f"max({c})")
        else:
            qm, lo, hi = "0", f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
        blocks.append(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) - count({c}) AS nulls, "
                      f"CAST({qm} AS BIGINT) AS question_marks, count(DISTINCT {c}) AS distinct_values, "
                      f"{lo} AS min_value, {hi} AS max_value FROM encounter_features")
    return "\nUNION ALL\n".join(blocks)


COLUMN_PROFILE_SQL = _profile_sql()


def encounter_rules() -> list[tuple[str, Column]]:
    """Domain rules an encounter must meet, named and in alphabetical order."""
    c = F.col
    counts_ok = None
    for name in COUNT_COLUMNS:
        ok = c(name).isNotNull() & (c(name) >= 0)
        counts_ok = ok if counts_ok is None else counts_ok & ok
    return [
        ("age", c("age").isin(rm.AGE_BANDS)),
        ("counts", counts_ok),
        ("diag_1", c("diag_1").isNotNull()),
        ("gender", F.lower(c("gender")).isin(list(rm.GENDER_MAP))),
        ("last_updated_ts", c("last_updated_ts").isNotNull() & (c("last_updated_ts") <= c("extracted_at"))),
        ("patient_nbr", c("patient_nbr").isNotNull() & (c("patient_nbr") != rm.PLACEHOLDER_PATIENT)),
        ("readmitted", c("readmitted").isin(USABLE_LABELS)),
        ("time_in_hospital", c("time_in_hospital").between(1, 14)),
    ]


def check_encounters(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """The feed left-joined to its labels, plus ``failed``: the names of the
    rules each row breaks (empty when valid)."""
    joined = attach_label_left(feed, labels.select("encounter_id", "readmitted"))
    return joined.withColumn("failed", profiling.failed_rules(encounter_rules()))


def write_checked(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Valid rows to the clean table, failing rows with their rules to the
    quarantine table; the check is computed once and reused by both writes."""
    checked = tables.stored(checked.sparkSession, checked)  # as Parquet, a small part of what a cache of whole rows takes
    valid = F.size("failed") == 0
    checked.where(valid).drop("failed").write.mode("overwrite").parquet(clean_path)
    checked.where(~valid).write.mode("overwrite").parquet(quarantine_path)


def validate_encounters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each delivered encounter with the list of domain rules it fails, read
    back from the two tables that the check writes: valid rows under
    ``clean``, the others with their rules under ``quarantine``."""
    root = root or run_dir(spark, "validated-encounters")
    checked = check_encounters(tables.features(spark, data_dir), tables.targets(spark, data_dir))
    write_checked(checked, f"{root}/clean", f"{root}/quarantine")
    columns = ["encounter_id", "extracted_at", "failed"]
    clean = spark.read.schema(checked.drop("failed").schema).parquet(f"{root}/clean").withColumn(
        "failed", F.array().cast("array<string>"))
    return clean.select(columns).unionByName(
        spark.read.schema(checked.schema).parquet(f"{root}/quarantine").select(columns))


VALIDATE_ENCOUNTERS_SQL = """SELECT f.encounter_id, f.extracted_at, list_filter([
  CASE WHEN f.age IN ('[0-10)', '[10-20)', '[20-30)', '[30-40)', '[40-50)', '[50-60)', '[60-70)',
                      '[70-80)', '[80-90)', '[90-100)') THEN NULL ELSE 'age' END,
  CASE WHEN f.num_lab_procedures >= 0 AND f.num_procedures >= 0 AND f.num_medications >= 0
        AND f.number_outpatient >= 0 AND f.number_emergency >= 0 AND f.number_inpatient >= 0
       THEN NULL ELSE 'counts' END,
  CASE WHEN f.diag_1 IS NOT NULL THEN NULL ELSE 'diag_1' END,
  CASE WHEN lower(f.gender) IN ('male', 'female') THEN NULL ELSE 'gender' END,
  CASE WHEN f.last_updated_ts <= f.extracted_at THEN NULL ELSE 'last_updated_ts' END,
  CASE WHEN f.patient_nbr <> 999999999 THEN NULL ELSE 'patient_nbr' END,
  CASE WHEN t.readmitted IN ('<30', '>30', 'NO') THEN NULL ELSE 'readmitted' END,
  CASE WHEN f.time_in_hospital BETWEEN 1 AND 14 THEN NULL ELSE 'time_in_hospital' END
], lambda x: x IS NOT NULL) AS failed
FROM encounter_features f LEFT JOIN encounter_targets t ON f.encounter_id = t.encounter_id"""


def unmapped_values(batch: DataFrame) -> DataFrame:
    """(column_name, value, rows) for every non-NULL category text that its
    gold codebook does not map (gender compared lower-cased)."""
    checks = [(e.source, e.mapping, e.ignore_case) for e in rm.GOLD_ENCODINGS]
    entries = []
    for source, mapping, ignore_case in checks:
        text = F.lower(F.col(source)) if ignore_case else F.col(source)
        unknown = F.col(source).isNotNull() & ~text.isin(list(mapping))
        entries.append(F.when(unknown, F.struct(F.lit(source).alias("column_name"),
                                                F.col(source).alias("value"))))
    long = batch.select(F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("e"))
    return long.groupBy("e.column_name", "e.value").agg(F.count(F.lit(1)).alias("rows"))


def codebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values the gold codebooks do not map, per encoded column."""
    return unmapped_values(tables.joined_batch(spark, data_dir))


def _coverage_sql() -> str:
    blocks = [
        "SELECT 'age' AS column_name, age AS value FROM joined WHERE age IS NOT NULL AND age NOT IN "
        "('[0-10)', '[10-20)', '[20-30)', '[30-40)', '[40-50)', '[50-60)', '[60-70)', '[70-80)', "
        "'[80-90)', '[90-100)')",
        "SELECT 'gender', gender FROM joined WHERE gender IS NOT NULL AND lower(gender) NOT IN ('male', 'female')",
        "SELECT 'readmitted', readmitted FROM joined WHERE readmitted IS NOT NULL AND readmitted NOT IN ('<30', '>30', 'NO')",
        "SELECT 'a1c_result', a1c_result FROM joined WHERE a1c_result IS NOT NULL AND a1c_result NOT IN ('>8', '7-8', 'Norm')",
        "SELECT 'max_glu_serum', max_glu_serum FROM joined WHERE max_glu_serum IS NOT NULL "
        "AND max_glu_serum NOT IN ('>300', '>200', 'Norm')",
    ] + [f"SELECT '{d}', {d} FROM joined WHERE {d} IS NOT NULL AND {d} NOT IN ('Up', 'Down', 'Steady', 'No')"
         for d in rm.ENCODED_DRUGS]
    return (f"WITH {JOINED_BATCH_CTE},\nlong AS (\n" + "\nUNION ALL\n".join(blocks)
            + ")\nSELECT column_name, value, count(*) AS rows FROM long GROUP BY 1, 2")


CODEBOOK_COVERAGE_SQL = _coverage_sql()
