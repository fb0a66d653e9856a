"""Tables that a job writes to the cluster's shared folder and reads again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postscope.plans.workspace import run_folder


#: Rows that Spark hands to Python at a time.  Its default of 10,000 is for short
#: rows; as many whole documents would take hundreds of megabytes a task.
BATCH_ROWS = 1_000


def hand_over_texts(spark: SparkSession) -> None:
    """Let this session send texts to Python in batches of at most BATCH_ROWS rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """What is written within this block hands Python at most ``rows`` rows at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so
    that later steps neither repeat its work nor depend on one executor."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed(tables: DataFrame) -> dict[str, np.ndarray]:
    """Add up count tables (``key`` string, ``counts`` binary of 64-bit
    integers) that tasks have made, by key.  The driver gets one table a key."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch["key"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[key] = np.frombuffer(counts, np.int64) + sums.get(key, 0)
        if sums:
            yield pa.record_batch({"key": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    rows = tables.repartition("key").mapInArrow(add, "key string, counts binary").collect()
    return {row.key: np.frombuffer(row.counts, np.int64) for row in rows}
