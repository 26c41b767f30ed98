"""Jobs that hand encounters on to studies and repair what they rest on: the
history of every record, changes that incremental runs missed, landed values
that differ from the source, matched cohorts and extracts for researchers.
Beside each job is the DuckDB statement that states its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.aggregates import prior_counts
from featurelake.operators.history import change_history
from featurelake.operators.matching import matched_pairs
from featurelake.plans import csv_jobs, quality_jobs
from featurelake.plans import readmission as rm
from featurelake.plans.common_sql import CURRENT_ENCOUNTERS_CTE, LABELLED_CURRENT_CTE, SILVER_SELECT, gold_columns_sql
from featurelake.plans.metadata_jobs import GOLD_LOAD_STAMP
from featurelake.session import run_dir, shared_dir
from featurelake.sources import csv_text, lake, tables

REPAIR_VERSION = "missed-changes"
SMALLEST_GROUP = 5  # patients
DEMOGRAPHICS = ["race", "gender", "age"]
STRATA = [*DEMOGRAPHICS, "admission_type_id"]


def encounter_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every encounter with the time span it was current, to
    reproduce a report as of any day: take the rows valid on it."""
    return change_history(tables.features(spark, data_dir), "encounter_id", "extracted_at", ["last_updated_ts"], ["last_updated_ts"])


_STATE = [c for c in rm.FEATURE_COLUMNS if c not in ("encounter_id", "extracted_at", "last_updated_ts")]

ENCOUNTER_CHANGE_HISTORY_SQL = f"""WITH d AS (
  SELECT * FROM encounter_features QUALIFY row_number() OVER (
    PARTITION BY encounter_id, extracted_at
    ORDER BY last_updated_ts DESC NULLS LAST, {", ".join(f'"{c}" ASC NULLS FIRST' for c in rm.FEATURE_COLUMNS)}) = 1),
c AS (SELECT *, lag(({", ".join(f'"{c}"' for c in _STATE)})) OVER w IS DISTINCT FROM ({", ".join(f'"{c}"' for c in _STATE)})
        OR row_number() OVER w = 1 AS new
      FROM d WINDOW w AS (PARTITION BY encounter_id ORDER BY extracted_at))
SELECT * EXCLUDE (extracted_at, new), extracted_at AS valid_from,
  lead(extracted_at) OVER (PARTITION BY encounter_id ORDER BY extracted_at) AS valid_to
FROM c WHERE new"""


def repair_missed_changes(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current encounters that the daily gold runs skipped, with the reason:
    no change time, one before the previous extract, or one after the run.
    They are published as a gold version of their own; the watermark and all
    other versions stay as they are."""
    root = lake_root or run_dir(spark, "missed-changes")
    feed = tables.features(spark, data_dir)
    current = tables.current_encounters(feed)
    changed, until = F.col("last_updated_ts"), F.col("extracted_at")
    after = F.coalesce("previous_extract", F.lit(lake.DEFAULT_WATERMARK).cast("timestamp_ntz"))
    reason = F.when(changed.isNull(), "no_time").when(changed <= after, "late").when(changed > until, "after_run")
    # One row an extract: sent to all tasks, so that the encounters stay where their labels join them.
    skipped = (current.join(F.broadcast(quality_jobs.extract_sequence(feed)), "extracted_at").withColumn("reason", reason)
               .where("reason is not null").select("reason", *feed.columns))
    missed = tables.with_label(skipped, tables.targets(spark, data_dir)).drop(rm.LABEL_COLUMN)
    gold = rm.gold_transform(rm.silver_transform(missed), GOLD_LOAD_STAMP)
    lake.sink_parquet_partitioned(gold, root, "gold", REPAIR_VERSION, [rm.LABEL_COLUMN])
    lake.publish_feature_mappings(spark, root, REPAIR_VERSION, rm.CODEBOOKS, GOLD_LOAD_STAMP)
    lake.publish_schema_manifest(spark, gold, root, REPAIR_VERSION)
    published = lake.scan_partitioned(spark, root, "gold", REPAIR_VERSION, gold.schema)
    return published.select(*[c for c in gold.columns if c not in rm.DRUG_COLUMNS])


REPAIR_MISSED_CHANGES_SQL = f"""WITH {LABELLED_CURRENT_CTE},
e AS (SELECT extracted_at, coalesce(lag(extracted_at) OVER (ORDER BY extracted_at), TIMESTAMP '1900-01-01') AS after
      FROM (SELECT DISTINCT extracted_at FROM encounter_features) AS x),
m AS (SELECT CASE WHEN last_updated_ts IS NULL THEN 'no_time' WHEN last_updated_ts <= after THEN 'late'
                  WHEN last_updated_ts > extracted_at THEN 'after_run' END AS reason, l.* EXCLUDE (readmission_flag)
      FROM labelled l JOIN e USING (extracted_at)),
s AS (SELECT {SILVER_SELECT} FROM m WHERE reason IS NOT NULL)
SELECT reason, {gold_columns_sql()}, '{GOLD_LOAD_STAMP}' AS etl_load_ts FROM s"""


def reconcile_bronze_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze version and column, how many landed lines the source knows,
    and in how many of these the value is none that the source ever delivered
    for that encounter. One join compares all columns with a key's whole
    history; repeated deliveries are dropped before it."""
    lines = tables.csv_lines(spark, data_dir)
    rows, _ = csv_text.parse_declared(lines, rm.BRONZE_COLUMNS, rm.declared_type)
    compared = [c for c in rm.BRONZE_COLUMNS if c != "encounter_id"]
    delivered = [c for c in compared if c != "readmitted"]
    history = tables.features(spark, data_dir).select(F.col("encounter_id").alias("_key"), F.struct(*delivered).alias("_was")).distinct()
    labels = tables.targets(spark, data_dir).select(F.col("encounter_id").alias("_labelled"), F.col("readmitted").alias("_label"))
    found = rows.join(history, F.col("encounter_id") == F.col("_key"), "left")
    line = found.groupBy("source_file", "line_no").agg(
        F.first("encounter_id").alias("encounter_id"), F.first("readmitted").alias("readmitted"), F.max(F.col("_key").isNotNull()).alias("known"),
        *[F.max(F.col(c).eqNullSafe(F.col(f"_was.{c}"))).alias(f"same_{c}") for c in delivered])
    line = line.join(labels, F.col("encounter_id") == F.col("_labelled"), "left").withColumn(
        "same_readmitted", F.col("readmitted").eqNullSafe(F.col("_label")))
    counts = line.groupBy("source_file").agg(
        F.count_if("known").alias("known_lines"), F.count_if(~F.col("known")).alias("unknown_lines"),
        *[F.count_if(F.col("known") & ~F.col(f"same_{c}")).alias(c) for c in compared])
    named = csv_text.headers(lines).select("source_file", "header")
    long = counts.unpivot(["source_file", "known_lines", "unknown_lines"], compared, "column_name", "differing")
    version = csv_text.version_of(F.col("source_file"), csv_jobs.BRONZE_PREFIX).alias("version")
    return (named.select("source_file", F.explode(F.array_intersect("header", F.array(*map(F.lit, compared)))).alias("column_name"))
            .join(long, ["source_file", "column_name"], "left").groupBy(version, "column_name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known_lines", "unknown_lines", "differing")]))


_COMPARED = [c for c in rm.BRONZE_COLUMNS if c != "encounter_id"]

RECONCILE_BRONZE_WITH_SOURCE_SQL = f"""WITH {csv_jobs.BRONZE_ROWS},
f AS (SELECT f.*, l.readmitted FROM encounter_features f LEFT JOIN encounter_targets l USING (encounter_id)),
k AS (SELECT t.source_file, t.line_no, count(f.encounter_id) > 0 AS known,
        {", ".join(f"bool_or(t.{c} IS NOT DISTINCT FROM f.{c}) AS {c}" for c in _COMPARED)}
      FROM typed t LEFT JOIN f ON t.encounter_id = f.encounter_id WHERE t.ok GROUP BY ALL),
h AS (SELECT source_file, regexp_extract(source_file, 'encounters_([^/]+)/[^/]*$', 1) AS version, unnest(header) AS column_name FROM hdr),
c AS (UNPIVOT k ON {", ".join(_COMPARED)} INTO NAME column_name VALUE same)
SELECT version, column_name, count(*) FILTER (known) AS known_lines, count(*) FILTER (NOT known) AS unknown_lines,
       count(*) FILTER (known AND NOT same) AS differing
FROM h LEFT JOIN c USING (source_file, column_name) WHERE column_name <> 'encounter_id' GROUP BY ALL"""


def _registered() -> Column:
    return F.col("patient_nbr").isNotNull() & (F.col("patient_nbr") != rm.PLACEHOLDER_PATIENT)


def matched_control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient who was readmitted early paired with one of the same race,
    gender, age band and admission type who was not. A patient takes part with
    the first encounter, so nobody is in two pairs."""
    shared_dir(spark)  # numbering checkpoints there
    current = tables.labelled_current(spark, data_dir, ["patient_nbr", *STRATA]).where(_registered())
    first = current.groupBy("patient_nbr").agg(F.min(F.struct("encounter_id", *STRATA, "readmitted")).alias("first")).select("first.*")
    known = first.where(F.col("readmitted").isin("<30", ">30", "NO")).withColumn("early", F.col("readmitted") == "<30")
    return matched_pairs(known, STRATA, "early", "encounter_id")


MATCHED_CONTROL_COHORT_SQL = f"""WITH {LABELLED_CURRENT_CTE},
f AS (SELECT *, readmitted = '<30' AS early FROM (
        SELECT * FROM labelled WHERE patient_nbr IS NOT NULL AND patient_nbr <> 999999999
        QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) = 1) AS x
      WHERE readmitted IN ('<30', '>30', 'NO')),
n AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(STRATA)}, early ORDER BY encounter_id) AS number FROM f)
SELECT a.encounter_id AS case_encounter_id, b.encounter_id AS control_encounter_id, {", ".join(f"a.{c}" for c in STRATA)}
FROM n a JOIN n b ON a.early AND NOT b.early AND a.number = b.number
  AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in STRATA)}"""


def release_study_extract(spark: SparkSession, data_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Current encounters for researchers: keyed pseudonyms instead of patient
    numbers, no encounter ids and no dates, and nobody from a combination of
    race, gender and age with fewer than five patients. The extract is written
    with a report of how many encounters were released and withheld. ``secret``
    is read from ``STUDY_SECRET`` unless it is given; another one changes the
    pseudonyms only."""
    shared_dir(spark)  # numbering checkpoints there
    secret = secret or os.environ.get("STUDY_SECRET", "study-1")
    path = root or run_dir(spark, "study-extract")
    feed = tables.features(spark, data_dir)
    # Who is released, and under which number, is settled over four columns. Whole encounters are reduced once, for the extract.
    people = tables.stored(spark, tables.current_encounters(feed, ["patient_nbr", *DEMOGRAPHICS]).where(_registered()))
    group = F.struct(*DEMOGRAPHICS)
    sizes = people.select(group.alias("_of"), "patient_nbr").distinct().groupBy("_of").agg(F.count(F.lit(1)).alias("_patients"))
    placed = people.join(sizes, group == F.col("_of"))
    numbers = prior_counts(placed.where(F.col("_patients") >= SMALLEST_GROUP).select("encounter_id", "patient_nbr"),
                           "patient_nbr", "encounter_id", {}).select("encounter_id", "prior_rows")
    current = tables.with_label(tables.current_encounters(feed), tables.targets(spark, data_dir))
    left_out = {"encounter_id", "patient_nbr", "last_updated_ts", "extracted_at"}
    extract = current.join(numbers, "encounter_id").select(
        F.sha2(F.concat(F.lit(f"{secret}_"), F.col("patient_nbr").cast("string")), 256).alias("patient_key"),
        (F.col("prior_rows") + 1).alias("encounter_no"), *[c for c in feed.columns if c not in left_out], rm.LABEL_COLUMN)
    extract.write.parquet(f"{path}/extract")
    placed.groupBy((F.col("_patients") >= SMALLEST_GROUP).alias("released")).agg(F.count(F.lit(1)).alias("encounters")).write.parquet(f"{path}/report")
    return spark.read.schema(extract.schema).parquet(f"{path}/extract")


RELEASE_STUDY_EXTRACT_SQL = f"""WITH {LABELLED_CURRENT_CTE},
r AS (SELECT * FROM labelled WHERE patient_nbr IS NOT NULL AND patient_nbr <> 999999999),
g AS (SELECT race, gender, age FROM r GROUP BY ALL HAVING count(DISTINCT patient_nbr) >= {SMALLEST_GROUP})
SELECT sha256('study-1_' || CAST(patient_nbr AS VARCHAR)) AS patient_key,
  row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) AS encounter_no,
  r.* EXCLUDE (encounter_id, patient_nbr, last_updated_ts, extracted_at, readmitted, readmission_flag), readmission_flag
FROM r JOIN g ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM g.{c}" for c in DEMOGRAPHICS)}"""
