"""Clean raw CSV exports into corpora."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.operators.prepare import METADATA_COLUMNS, clean_and_write, require_columns
from postscope.operators.sampling import split_class_rows
from postscope.plans.workspace import run_folder
from postscope.sources.corpus import write_by_language_polarity
from postscope.sources.csv import has_large_files, ingest_raw_csv, read_raw_csv
from postscope.sources.versions import current_version, new_version

MODES = ("train", "eval", "split")
_TYPES = {"row_id": "bigint", "label": "int"}


def land_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export once and keep it as Parquet: its rows, or for large
    files the records that their parts were cut into.  Fails before writing if the
    file or a needed column is missing.  Exports without ``row_id`` get one that
    numbers their rows in order."""
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    require_columns(header, [*METADATA_COLUMNS, "language", "text", "label"])
    schema = ", ".join(f"`{c}` {_TYPES.get(c, 'string')}" for c in header.columns)
    landed = os.path.join(run_folder(spark, "land_csv"), "rows")
    if "row_id" not in header.columns:
        return ingest_raw_csv(spark, path, schema, landed)
    if has_large_files(spark, path):
        return read_raw_csv(spark, path, schema, in_parts=True)
    read_raw_csv(spark, path, schema, in_parts=False).write.parquet(landed)
    return spark.read.parquet(landed)


def clean_csv(spark: SparkSession, path: str, out_dir: str, mode: str = "train", languages=("en", "ru", "fr", "de")) -> DataFrame:
    """Clean the CSV export at ``path`` and write its corpora below ``out_dir``.

    ``train`` and ``eval`` write one corpus per listed language and a combined
    one, which keeps the language column in ``train`` only.  ``split`` writes a
    positive and a negative corpus per listed language.  A rerun supersedes the
    corpora of earlier runs of the same mode: those of the last complete run are
    in the ``current_version`` of ``out_dir/mode``.  Returns ``mode``, ``corpus``, ``n_rows``, ``n_texts`` (rows with a
    text) and ``n_chars`` of every corpus, read back from what was written.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode: {mode}; choose one of {', '.join(MODES)}")
    raw = land_csv(spark, path)
    out_dir = os.path.join(out_dir, mode)
    if mode == "split":
        with new_version(spark, out_dir) as version:
            write_by_language_polarity(split_class_rows(raw, languages), version)
        written = spark.read.schema("text string, language string, polarity string").parquet(version)
        return _sizes(written.select(F.concat_ws("_", "language", "polarity").alias("corpus"), "text"), mode)
    combined = clean_and_write(raw, out_dir, languages, keep_language=mode == "train")
    by_language = os.path.join(current_version(spark, out_dir), "by_language")
    single = spark.read.schema("text string, language string").parquet(by_language)
    both = combined.select(F.lit("combined").alias("corpus"), "text").union(single.select("language", "text"))
    return _sizes(both, mode)


def _sizes(rows: DataFrame, mode: str) -> DataFrame:
    return rows.groupBy("corpus").agg(
        F.count("*").alias("n_rows"), F.count("text").alias("n_texts"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n_chars")
    ).select(F.lit(mode).alias("mode"), "corpus", "n_rows", "n_texts", "n_chars")
