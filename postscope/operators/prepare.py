"""Preparing raw exports: schema checks, column renames and missing values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from postscope.sources import corpus
from postscope.sources.csv import read_raw_csv
from postscope.sources.versions import new_version

METADATA_COLUMNS = ("id", "file_name", "origin", "type", "split")


def require_columns(df: DataFrame, columns) -> None:
    """Raise before any work if a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def drop_metadata(df: DataFrame, columns=METADATA_COLUMNS) -> DataFrame:
    """Remove the export's metadata columns; all of them must be present."""
    require_columns(df, columns)
    return df.drop(*columns)


def normalize_text_column(df: DataFrame, source: str = "Question", target: str = "text") -> DataFrame:
    """Take ``source`` as the text column; a no-op if ``target`` exists."""
    if target in df.columns or source not in df.columns:
        return df
    return df.withColumnRenamed(source, target)


def extract_language(df: DataFrame, language: str, language_col: str = "language") -> DataFrame:
    """The rows of one language (compared exactly), without the language column."""
    from pyspark.sql import functions as F

    return df.where(F.col(language_col) == language).drop(language_col)


def split_by_label(df: DataFrame, label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """(positive, negative): rows labelled 1 and rows labelled 0; any other
    label, null included, is in neither."""
    from pyspark.sql import functions as F

    return df.where(F.col(label_col) == 1), df.where(F.col(label_col) == 0)


def clean_corpus(raw: DataFrame) -> DataFrame:
    """Drop the metadata columns and null the missing-value markers of
    text and language: (row_id, text, label, language), with any other
    columns passed through after them."""
    from pyspark.sql import functions as F

    from postscope.functions.markers import missing_to_null

    df = drop_metadata(raw)
    rest = [c for c in df.columns if c not in ("row_id", "text", "label", "language")]
    return df.select(
        "row_id", missing_to_null("text").alias("text"), F.col("label"), missing_to_null("language").alias("language"),
        *rest,
    )


def clean_and_write(
    raw: DataFrame, out_dir: str, languages=("en", "ru", "fr", "de"), keep_language: bool = True, fmt: str = "parquet"
) -> DataFrame:
    """The cleaning job: validate the columns, write the combined corpus
    (with or without language) and one corpus per listed language
    (without language), as Parquet or headed quoted CSV, and return the
    combined corpus as written.

    A rerun supersedes the corpora of earlier runs in ``out_dir``: readers find
    ``combined`` and ``by_language`` in its ``current_version``."""
    cleaned = clean_corpus(raw)
    combined = cleaned if keep_language else cleaned.drop("language")
    spark = raw.sparkSession
    with new_version(spark, out_dir) as version:
        path = os.path.join(version, "combined")
        corpus.write_table(combined, path, fmt)
        corpus.write_by_language(cleaned, os.path.join(version, "by_language"), languages, fmt=fmt)
    if fmt == "csv":
        return read_raw_csv(spark, path, "row_id bigint, text string, label int" + (", language string" if keep_language else ""))
    return spark.read.parquet(path)


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

def _clean_sql(table: str, keep_language: bool) -> str:
    from postscope.functions.markers import sql_marker_list

    m = sql_marker_list()
    lang = f", CASE WHEN language IN {m} THEN NULL ELSE language END AS language" if keep_language else ""
    return f"SELECT row_id, CASE WHEN text IN {m} THEN NULL ELSE text END AS text, label{lang} FROM {table}"


CLEAN_TRAIN_CORPUS_SQL = _clean_sql("posts", True)
CLEAN_DEV_CORPUS_SQL = _clean_sql("dev_posts", False)
