"""The evaluation report: an append-only table of ten-column rows.

Appending is the only write: a rerun adds its rows again, exactly as an
experiment log should.  Spark's append mode creates the table on first
use and, with Parquet, commits each append atomically as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.sources.storage import path_exists

REPORT_SCHEMA = (
    "model_name string, accuracy double, micro_f1 double, label_0_precision double, label_0_recall double, "
    "label_0_f1 double, label_1_precision double, label_1_recall double, label_1_f1 double, use_generation int"
)
REPORT_COLUMNS = tuple(part.split()[0] for part in REPORT_SCHEMA.split(", "))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report at ``path``; fail if it does not exist."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"evaluation report not found: {path}")
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def append_report(rows: DataFrame, path: str) -> None:
    """Append report rows to the table at ``path``, creating it if absent."""
    rows.select(*[F.col(c).cast(t) for c, t in (p.split() for p in REPORT_SCHEMA.split(", "))]).write.mode(
        "append"
    ).parquet(path)
