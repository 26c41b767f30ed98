"""Readers for the encounter tables a lake is fed from.

Every reader returns a lazy Parquet scan, so later filters and projections
reach the scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurelake.operators.dedup import latest_per_key, latest_per_key_pruned
from featurelake.operators.joins import attach_label_left, attach_labels
from featurelake.plans import readmission as rm
from featurelake.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered encounter records (``encounter_features``), repeats included."""
    return read_table(spark, data_dir, "encounter_features")


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label frame (``encounter_targets``): one row per encounter id."""
    return read_table(spark, data_dir, "encounter_targets")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of landed bronze CSV files (``bronze_csv_lines``)."""
    return read_table(spark, data_dir, "bronze_csv_lines")


def metadata_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON documents of an existing lake (``lake_metadata_docs``)."""
    return read_table(spark, data_dir, "lake_metadata_docs")


def stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` written once and read back, for jobs that read them several
    times and would join or reduce whole tables anew each time."""
    path = run_dir(spark, "stored-rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def current_encounters(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current row per encounter: the latest extract wins, then the latest
    change time (NULL lowest), then the smallest whole row. With ``columns``,
    only those columns (and the key) come back, and only they are read unless
    an encounter's latest rows disagree on them. An encounter is delivered a
    few times only, so its rows are brought together before they are reduced."""
    newest_first = ["extracted_at", "last_updated_ts"]
    if columns is None:
        return latest_per_key(feed, "encounter_id", newest_first, few_each=True)
    return latest_per_key_pruned(feed, "encounter_id", newest_first, columns, few_each=True)


def with_label(encounters: DataFrame, labels: DataFrame) -> DataFrame:
    """Each encounter with its ``readmitted`` text (NULL without a label row)
    and the 30-day ``readmission_flag`` (0 unless the text is exactly '<30')."""
    joined = attach_label_left(encounters, labels.select("encounter_id", "readmitted"))
    return joined.withColumn(rm.LABEL_COLUMN, rm.readmission_flag())


def labelled_current(spark: SparkSession, data_dir: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Current encounters (all columns, or the key and ``columns``) with
    their label text and readmission flag."""
    return with_label(current_encounters(features(spark, data_dir), columns), targets(spark, data_dir))


def joined_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed full-outer-joined with the label frame: the raw batch a lake
    lands (feature columns, then ``readmitted``)."""
    return attach_labels(features(spark, data_dir), targets(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined batch with the silver derivations applied."""
    return rm.silver_transform(joined_batch(spark, data_dir))
