"""Durable outputs for streaming jobs.

Stateful jobs keep their running values in Spark's state store and emit
the keys each micro-batch updated (update output mode).  Those updates
are appended to a Parquet table together with the micro-batch id.  The
offsets of a batch are logged before it runs, so a batch replayed after a
failure reads the same input and emits the same rows under the same id:
the table may then hold a repeat, never a different value.  Each key's row
from its latest batch is the result.

Updates would grow without end.  So batches are grouped into epochs of COMPACT_EVERY.
The first batch of an epoch writes a snapshot, each key's latest row, before
its own updates.  Readers take the last complete snapshot and the updates of its epoch
only.  A batch that failed on the way writes the same snapshot again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from postscope.sources.storage import path_exists as has_output
from postscope.sources.versions import last_version, new_version


#: Batches whose updates readers go through at most, besides the snapshot.
COMPACT_EVERY = 50


def append_updates(path: str, keys: list[str], compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the rows that a batch updated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, (epoch, place) = batch.sparkSession, divmod(batch_id, compact_every)
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if epoch and not place:
            known = _latest(spark, path, keys, rows.schema, before=epoch)
            with new_version(spark, os.path.join(path, "snapshots"), number=epoch) as snapshot:
                known.write.parquet(snapshot)
        rows.write.mode("append").parquet(_updates(path, epoch))

    return write


def _updates(path: str, epoch: int) -> str:
    return os.path.join(path, "updates", f"epoch-{epoch}")


def _latest(spark: SparkSession, path: str, keys: list[str], schema: StructType, before: int | None = None) -> DataFrame:
    """Each key's latest row from the last snapshot and the updates after it."""
    epoch, snapshot = last_version(spark, os.path.join(path, "snapshots"), before) or (0, None)
    found = [folder for folder in (snapshot, _updates(path, epoch)) if folder and has_output(spark, folder)]
    rows = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    last_first = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("__rn", F.row_number().over(last_first)).where(F.col("__rn") == 1).drop("__rn")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    with_batch = StructType.fromDDL(f"{schema}, batch_id bigint")
    return _latest(spark, path, keys, with_batch).drop("batch_id")
