"""Reading the input tables of a job: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst pushes filters and column pruning into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: str, **options) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if nothing was ever written there; other errors raise."""
    try:
        return spark.read.schema(schema).parquet(path, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, without rows if nothing was ever written there."""
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found
