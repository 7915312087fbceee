"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<base_dir>/<name>.parquet` (a file or a folder)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
