"""Intermediate tables that must outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelake.session import run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet to a new folder under the cluster's shared
    checkpoint folder and read again, so that later steps start from the files
    and a lost executor costs none of the work before them."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
