"""Headed, quoted UTF-8 CSV exports.

Raw exports are CSV with quoted multi-line fields and doubled inner
quotes.  Writing quotes every field and keeps surrounding blanks (Spark's
writer trims them by default); reading declares the schema, parses
multi-line records, and turns exact missing-value markers into nulls.

Files of up to ``spark.sql.files.maxPartitionBytes`` are one read task each.
Larger ones are read by many tasks, part by part (see ``csv_parts``).  Jobs that
read an export more than once should land it as Parquet first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from postscope.functions.markers import missing_to_null
from postscope.sources.csv_parts import csv_records

RAW_POSTS_SCHEMA = (
    "row_id bigint, id string, file_name string, origin string, type string, split string, "
    "language string, text string, label int"
)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV with every field quoted and inner quotes doubled."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


_QUOTED = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def has_large_files(spark: SparkSession, path: str) -> bool:
    """True if a file at ``path`` is larger than what one task should read."""
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    most = spark.sql("SET spark.sql.files.maxPartitionBytes").first().value
    return (largest or 0) > _bytes(most)


def _bytes(size: str) -> int:
    """Spark's notation of sizes, such as 134217728b or 128m."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def read_raw_csv(
    spark: SparkSession, path: str, schema: str | StructType = RAW_POSTS_SCHEMA, in_parts: bool | None = None
) -> DataFrame:
    """Read a headed CSV export with a declared schema; string fields that
    are exactly a missing-value marker become null.

    ``in_parts`` lets many tasks read one file (default: if a file is too large for one)."""
    if has_large_files(spark, path) if in_parts is None else in_parts:
        return _parsed(csv_records(spark, path), schema)
    return _without_markers(spark.read.schema(schema).options(header=True, encoding="UTF-8", **_QUOTED).csv(path))


def _parsed(records: DataFrame, schema: str | StructType, *keep: str) -> DataFrame:
    if isinstance(schema, StructType):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return _without_markers(records.select(*keep, F.from_csv("record", schema, _QUOTED).alias("fields")).select(*keep, "fields.*"), keep)


def _without_markers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *[
            missing_to_null(f"`{f.name}`").alias(f.name) if isinstance(f.dataType, StringType) and f.name not in keep else F.col(f"`{f.name}`")
            for f in raw.schema.fields
        ]
    )


def _read_raw_posts_sql() -> str:
    from postscope.functions.markers import sql_marker_list

    m = sql_marker_list()
    cols = ", ".join(
        f"CASE WHEN {c} IN {m} THEN NULL ELSE {c} END AS {c}"
        for c in ("id", "file_name", "origin", "type", "split", "language", "text")
    )
    return f"SELECT row_id, {cols}, label FROM posts"


# The raw posts as the CSV round trip must return them (DuckDB cross-check).
READ_RAW_POSTS_SQL = _read_raw_posts_sql()


def ingest_raw_csv(spark: SparkSession, path: str, schema: str, out_path: str, id_col: str = "row_id") -> DataFrame:
    """Land raw CSV exports as Parquet with ``row_id`` numbering the rows
    0, 1, ... in export order (files by name, then lines within a file).

    Order-dependent jobs (first occurrences, prefix samples, dense indexes)
    need that key.  Rows are numbered within each part of a file, and parts are
    offset by the rows of the parts before them (a table with one row a
    part), so no task sorts more than one part."""
    place = ("__file", "__part", "__ordinal")
    records = csv_records(spark, path).toDF(*place, "record")
    before = Window.orderBy("__file", "__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = records.groupBy("__file", "__part").agg(F.count("*").alias("__n"))
    offsets = parts.select("__file", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = F.row_number().over(Window.partitionBy("__file", "__part").orderBy("__ordinal")) - 1
    rows = _parsed(records.withColumn("__ordinal", within).join(offsets, ["__file", "__part"]), schema, "__ordinal", "__offset")
    numbered = rows.select((F.col("__offset") + F.col("__ordinal")).cast("bigint").alias(id_col), *rows.columns[2:])
    numbered.write.parquet(out_path)
    return spark.read.parquet(out_path)
