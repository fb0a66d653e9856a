"""Named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("posts", "dev_posts", "generated_texts", "predictions", "eval_history", "train_events")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.  Scans are lazy: Catalyst
    prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))
