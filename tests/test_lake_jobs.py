"""Jobs that write lakes, checked against counts taken straight from the tables."""

from __future__ import annotations

from featurelake.plans import quality_jobs


def test_validation_writes_both_tables(spark, sf_small, tmp_path):
    all_rows = quality_jobs.validate_encounters(spark, sf_small, str(tmp_path)).count()
    clean, bad = (spark.read.parquet(str(tmp_path / name)).count() for name in ("clean", "quarantine"))
    assert clean > 0 and bad > 0 and clean + bad == all_rows == spark.read.parquet(f"{sf_small}/encounter_features.parquet").count()
