"""Rebuilding silver and gold of every landed version, as after a changed rule."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.plans import csv_jobs
from featurelake.plans import readmission as rm
from featurelake.plans.common_sql import SILVER_SELECT, gold_columns_sql
from featurelake.plans.feature_jobs import STANDARD_RUN_TS
from featurelake.plans.lake_jobs import published_gold
from featurelake.plans.metadata_jobs import GOLD_LOAD_STAMP
from featurelake.session import run_dir
from featurelake.sources import csv_text, lake, tables


def rebuild_versions(spark: SparkSession, lines: DataFrame, lake_root: str, run_ts: str, load_stamp: str) -> list[str]:
    """Silver and gold of all versions in ``lines`` (``source_file``,
    ``line_no``, ``line``), each replaced as a whole; returns their names.

    All lines are parsed in one job and all gold rows are made in another; a
    row's version decides from which time on its changes count. Versions whose
    files don't name the change time keep all rows. The lake's stored watermark
    is neither read nor moved. Rejected lines go to ``quarantine/rebuild``."""
    root = lake_root.rstrip("/")
    work = f"{root}/prepared/{uuid.uuid4().hex}"  # beside the versions, so that they can be moved into place
    version = csv_text.version_of(F.col("source_file"), csv_jobs.BRONZE_PREFIX).alias("version")
    rows, rejected = csv_jobs.parse_bronze_lines(lines)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/rebuild")
    silver = rm.silver_transform(rows)
    silver.write.partitionBy("version").parquet(f"{work}/silver")
    timed = csv_text.headers(lines).groupBy(version).agg(F.max(F.array_contains("header", "last_updated_ts")).alias("_timed"))
    since = F.to_timestamp_ntz("version", F.lit("yyyy-MM-dd_HH-mm-ss"))
    changed = (F.col("last_updated_ts") > since) & (F.col("last_updated_ts") <= F.lit(run_ts).cast("timestamp_ntz"))
    parsed = spark.read.schema(silver.schema).parquet(f"{work}/silver")
    gold = rm.gold_transform(parsed.join(timed, "version").where(~F.col("_timed") | changed).drop("_timed"), load_stamp)
    gold.write.partitionBy("version", rm.LABEL_COLUMN).option("compression", "snappy").parquet(f"{work}/gold")
    names = [row["version"] for row in timed.orderBy("version").collect()]  # one a version
    for name in names:
        for layer, table in (("silver", silver), ("gold", gold)):
            made = f"{work}/{layer}/version={name}"
            if not lake.exists(spark, made):  # no row was left
                spark.createDataFrame([], table.drop("version").schema).write.parquet(made)
            lake.replace_version(spark, root, layer, name, made)
        lake.publish_feature_mappings(spark, root, name, rm.CODEBOOKS, load_stamp)
        lake.publish_schema_manifest(spark, gold.drop("version"), root, name)
    return names


def rebuild_gold_from_bronze(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every version's gold rows after silver and gold were rebuilt from the
    landed bronze files, whose headers differ in order and in columns."""
    root = lake_root or run_dir(spark, "rebuilt-lake")
    names = rebuild_versions(spark, tables.csv_lines(spark, data_dir), root, STANDARD_RUN_TS, GOLD_LOAD_STAMP)
    return reduce(DataFrame.unionByName, [
        published_gold(spark, root, name).select(F.lit(name).alias("version"), "*") for name in names])


REBUILD_GOLD_FROM_BRONZE_SQL = f"""WITH {csv_jobs.BRONZE_ROWS},
h AS (SELECT regexp_extract(source_file, 'encounters_([^/]+)/[^/]*$', 1) AS version,
        bool_or(list_contains(header, 'last_updated_ts')) AS timed FROM hdr GROUP BY 1),
b AS (SELECT t.* FROM typed t JOIN h USING (version) WHERE ok AND (NOT timed
        OR last_updated_ts > strptime(version, '%Y-%m-%d_%H-%M-%S') AND last_updated_ts <= TIMESTAMP '{STANDARD_RUN_TS}')),
s AS (SELECT {SILVER_SELECT} FROM b)
SELECT version, {gold_columns_sql(extracted=False)}, '{GOLD_LOAD_STAMP}' AS etl_load_ts FROM s"""
