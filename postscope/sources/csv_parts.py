"""Records of large multi-line CSV files, read by many tasks.

Lines are easy to read in parallel, but a quoted field may span many of them.
An odd number of quotes before a line means that it continues a field.  So each
part of a file is first asked for its number of quotes.  Running sums over the
parts then tell which parts start inside a field, and each part can cut its own
lines into records.  Only the pieces of records that cross from one part into
the next are brought together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscope.plans.workspace import run_folder

_PIECES = "file string, part long, ordinal long, record string, closed boolean"


class _Part:
    """The records of one part, cut from its lines as they arrive."""

    def __init__(self, file: str, start: int, inside: bool):
        self.key = (file, start)
        self.open: list[str] = []  # lines of the record that isn't complete yet
        self.inside = inside
        self.ordinal = -1 if inside else 0  # -1: the end of a record of an earlier part

    def _rows(self, records: pa.Array, closed: bool) -> pa.RecordBatch:
        n = len(records)
        at = np.arange(self.ordinal, self.ordinal + n)
        self.ordinal += n
        columns = [pa.array([self.key[0]] * n, pa.string()), np.full(n, self.key[1]), at, records, np.full(n, closed)]
        return pa.record_batch([pa.array(c) for c in columns], ["file", "part", "ordinal", "record", "closed"])

    def add(self, lines: pa.Array, quotes: np.ndarray) -> Iterator[pa.RecordBatch]:
        inside = (int(self.inside) + quotes.cumsum()) % 2 == 1
        self.inside = bool(inside[-1])
        ends = np.flatnonzero(~inside) + 1
        if len(ends):
            cuts = pa.array(np.append(0, ends), pa.int32())
            records = pc.binary_join(pa.ListArray.from_arrays(cuts, lines.slice(0, ends[-1])), "\n")
            if self.open:
                first = pa.array(["\n".join([*self.open, records[0].as_py()])])
                records, self.open = pa.concat_arrays([first, records.slice(1)]), []
            yield self._rows(records, True)
        self.open += lines.slice(ends[-1] if len(ends) else 0).to_pylist()

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.open:
            yield self._rows(pa.array(["\n".join(self.open)]), False)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = None
    for batch in batches:
        if not len(batch):
            continue
        files, starts = batch["file"], batch["part"].to_numpy()
        changed = (starts[1:] != starts[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(changed) + 1), len(batch)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if part is None or part.key != (files[a].as_py(), starts[a]):
                if part:
                    yield from part.finish()
                part = _Part(files[a].as_py(), starts[a], batch["inside"][a].as_py())
            yield from part.add(batch["line"].slice(a, b - a), batch["quotes"].slice(a, b - a).to_numpy())
    if part:
        yield from part.finish()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files at ``path`` but for their headers, as text.

    Returns ``file``, ``part`` (where the part starts in the file), ``ordinal`` (rising
    within the part) and ``record``.  Fields that hold quotes must be quoted, with the
    quotes inside doubled; records end with LF or CR LF.  Empty lines between
    records are left out.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("line"),
        quotes.alias("quotes"),
    )
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("quotes").alias("total"))
    inside = F.coalesce(F.sum("total").over(before), F.lit(0)) % 2 == 1
    # One row a part is sent to the lines.  So these stay in the task that reads them, in their order.
    known = lines.join(F.broadcast(parts.select("file", "part", inside.alias("inside"))), ["file", "part"])
    pieces = known.mapInArrow(_cut, _PIECES)
    folder = run_folder(spark, "csv_records")
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(_PIECES).parquet(folder)

    whole = pieces.where("closed and ordinal >= 0").drop("closed")
    started = F.count_if(F.col("ordinal") >= 0).over(Window.partitionBy("file").orderBy("part", "ordinal"))
    crossing = pieces.where("not closed or ordinal < 0").withColumn("number", started).groupBy("file", "number")
    joined = crossing.agg(F.array_sort(F.collect_list(F.struct("part", "ordinal", "record"))).alias("pieces")).select(
        "file", F.col("pieces")[0]["part"].alias("part"), F.col("pieces")[0]["ordinal"].alias("ordinal"), F.array_join("pieces.record", "\n").alias("record")
    )
    records = whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    header = (F.col("part") == 0) & (F.col("ordinal") == 0)
    return records.where(~header & (F.col("record") != ""))
