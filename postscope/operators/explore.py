"""First look at a raw export: shape, head rows and label/language balance.

Each operator is one scan and at most one small aggregation; the ordered
outputs rank a handful of distinct values, never the corpus itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.markers import is_missing, is_present, missing_to_null, sql_marker_list
from postscope.functions.text import text_length

_M = sql_marker_list()


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, SQL type name, number of
    non-missing values (not null and, for strings, not a marker), and the
    table's row count.  One aggregation pass computes every count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        present = is_present(f.name) if f.dataType.simpleString() == "string" else F.col(f.name).isNotNull()
        aggs.append(F.count_if(present).alias(f"c{i}"))
    counts = df.agg(*aggs)
    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    entries = ", ".join(
        f"{quoted(f.name)}, {i + 1}, '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {entries}) as (column_name, ordinal, data_type, non_missing)",
        "__rows as row_count",
    ).select(
        "column_name",
        F.col("ordinal").cast("int"),
        "data_type",
        F.col("non_missing").cast("bigint"),
        F.col("row_count").cast("bigint"),
    )


def _summary_sql_branch(name: str, ordinal: int, data_type: str) -> str:
    cond = f"{name} IS NOT NULL" + (f" AND {name} NOT IN {_M}" if data_type == "string" else "")
    return (
        f"SELECT '{name}' AS column_name, {ordinal}::INT AS ordinal, '{data_type}' AS data_type, "
        f"count_if({cond})::BIGINT AS non_missing, count(*)::BIGINT AS row_count FROM posts"
    )


TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    _summary_sql_branch(n, i + 1, t)
    for i, (n, t) in enumerate(
        [("row_id", "bigint"), ("id", "string"), ("file_name", "string"), ("origin", "string"),
         ("type", "string"), ("split", "string"), ("language", "string"), ("text", "string"), ("label", "int")]
    )
)


def head_rows(df: DataFrame, n: int = 20, order_col: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, unchanged, ranked 1..n.
    Planned as a per-partition top-n (TakeOrderedAndProject); only n rows
    meet in one task."""
    top = df.orderBy(order_col).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order_col)).cast("int"))
    return ranked.select("rank", *df.columns)


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id)::INT AS rank, *
FROM posts ORDER BY row_id LIMIT 20
"""


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per non-null label value, ranked by count (ties by label)."""
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(label_col))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), F.col(label_col).alias("label"), "n")


LABEL_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, label)::INT AS rank, label, count(*)::BIGINT AS n
FROM posts WHERE label IS NOT NULL GROUP BY label
"""


def language_counts(df: DataFrame, language_col: str = "language") -> DataFrame:
    """Rows per language value as stored; missing languages are not counted."""
    return (
        df.where(is_present(language_col))
        .groupBy(F.col(language_col).alias("language"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


LANGUAGE_COUNTS_SQL = f"""
SELECT language, count(*)::BIGINT AS n FROM posts
WHERE language IS NOT NULL AND language NOT IN {_M} GROUP BY language
"""


def distinct_languages(df: DataFrame, language_col: str = "language", order_col: str = "row_id") -> DataFrame:
    """Distinct language values in order of first appearance; null and the
    markers share one missing value, returned as null."""
    firsts = df.groupBy(missing_to_null(language_col).alias("language")).agg(
        F.min(order_col).alias("first_row_id")
    )
    w = Window.orderBy("first_row_id")
    return firsts.select(F.row_number().over(w).cast("int").alias("ordinal"), "language", "first_row_id")


DISTINCT_LANGUAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_id))::INT AS ordinal, lang AS language, min(row_id) AS first_row_id
FROM (SELECT CASE WHEN language IN {_M} THEN NULL ELSE language END AS lang, row_id FROM posts)
GROUP BY lang
"""


def language_label_counts(df: DataFrame, language_col: str = "language", label_col: str = "label") -> DataFrame:
    """Rows per (language, label) pair with both present."""
    return (
        df.where(is_present(language_col) & F.col(label_col).isNotNull())
        .groupBy(F.col(language_col).alias("language"), F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


LANGUAGE_LABEL_COUNTS_SQL = f"""
SELECT language, label, count(*)::BIGINT AS n FROM posts
WHERE language IS NOT NULL AND language NOT IN {_M} AND label IS NOT NULL
GROUP BY language, label
"""


def language_label_lengths(
    df: DataFrame, language_col: str = "language", label_col: str = "label", text_col: str = "text"
) -> DataFrame:
    """Rows per (language, label) and the mean code-point length of the
    group's non-missing texts (null if it has none)."""
    length = F.when(~is_missing(text_col), text_length(text_col))
    return (
        df.where(is_present(language_col) & F.col(label_col).isNotNull())
        .groupBy(F.col(language_col).alias("language"), F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(length).alias("mean_length"))
    )


LANGUAGE_LABEL_LENGTHS_SQL = f"""
SELECT language, label, count(*)::BIGINT AS n,
       avg(CASE WHEN text IS NOT NULL AND text NOT IN {_M} THEN length(text) END)::DOUBLE AS mean_length
FROM posts WHERE language IS NOT NULL AND language NOT IN {_M} AND label IS NOT NULL
GROUP BY language, label
"""
