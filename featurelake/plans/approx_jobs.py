"""Approximate reports: one pass, bounded memory per group, stated error.

These answer the same questions as exact reports at a fraction of the
shuffle and memory when the feed is very large: HyperLogLog++ for distinct
patients, Greenwald-Khanna quantile summaries for percentiles, a
frequent-items summary for heavy-hitter diagnosis codes, and a reproducible
Bernoulli sample for rates. They have no single exact answer, so they have
no DuckDB statement; tests check their error bounds against exact results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import aggregates as agg
from featurelake.operators import sketches
from featurelake.plans import readmission as rm
from featurelake.sources import tables

# Relative standard deviation of the distinct-count sketch (HLL++ with 2^14 registers).
DISTINCT_RSD = 0.01
# Quantile-summary accuracy: rank error at most 1 / PERCENTILE_ACCURACY of the group.
PERCENTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.1
DEFAULT_SEED = 42


def approx_distinct_patients_by_specialty(spark: SparkSession, data_dir: str,
                                          rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL patient numbers per specialty (NULL filled
    as 'Missing'), one pass over every delivered row. Each group keeps one
    fixed-size HLL++ sketch, merged map-side, whatever its row count."""
    feed = tables.features(spark, data_dir)
    specialty = F.coalesce("medical_specialty", F.lit(rm.UNKNOWN_SPECIALTY)).alias("specialty")
    return feed.groupBy(specialty).agg(
        F.approx_count_distinct("patient_nbr", rsd).cast("bigint").alias("patients_estimate"))


def approx_lab_percentiles(spark: SparkSession, data_dir: str,
                           accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of lab procedures and
    medications per admission type (NULL a group), from mergeable quantile
    summaries of bounded size."""
    feed = tables.features(spark, data_dir)
    labs = F.percentile_approx("num_lab_procedures", [0.5, 0.9], accuracy)
    meds = F.percentile_approx("num_medications", [0.5, 0.9], accuracy)
    out = feed.groupBy("admission_type_id").agg(labs.alias("_labs"), meds.alias("_meds"))
    return out.select(
        "admission_type_id",
        F.col("_labs")[0].cast("int").alias("p50_labs"), F.col("_labs")[1].cast("int").alias("p90_labs"),
        F.col("_meds")[0].cast("int").alias("p50_meds"), F.col("_meds")[1].cast("int").alias("p90_meds"))


def approx_top_primary_diagnoses(spark: SparkSession, data_dir: str,
                                 share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Primary diagnosis codes of at least about ``share`` of the non-NULL
    rows, from one pass with bounded memory. The cut lies a tenth lower, so an
    estimate that is a little low loses no code."""
    hitters = sketches.heavy_hitters(tables.features(spark, data_dir), "diag_1", share * 0.9)
    return hitters.select(F.col("item").alias("diag_1"), "count_estimate")


def approx_readmission_rate_by_diagnosis(spark: SparkSession, data_dir: str,
                                         fraction: float = SAMPLE_FRACTION,
                                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Readmission rate per primary diagnosis code estimated from a uniform
    Bernoulli sample of current encounters. Each encounter is kept by a hash
    of (seed, encounter_id), so the sample is the same on every run and under
    any partitioning."""
    cur = tables.labelled_current(spark, data_dir, ["diag_1"]).where(F.col("diag_1").isNotNull())
    sample = sketches.bernoulli_sample(cur, fraction, seed, "encounter_id")
    rates = agg.rate_by(sample, ["diag_1"], rm.LABEL_COLUMN)
    return rates.select("diag_1", F.col("encounters").alias("sampled"), F.col("rate").alias("rate_estimate"))
