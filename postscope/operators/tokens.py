"""Per-text features, token occurrences and token frequency tables.

Tokenising is one built-in ``regexp_extract_all`` per text followed by
``posexplode``; counting is a partial (map-side) plus final hash
aggregation keyed by token, so a very common token is combined inside
each task before the shuffle and never lands whole on one reducer.

The first occurrence of a token is the smallest (row id, position)
pair.  The pair is packed into one DECIMAL, ``row_id * 2^31 + position``,
which holds every BIGINT id and INT position exactly, so that ``min``
stays a hash aggregate (a struct would force a sort aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions import text as T
from postscope.functions.markers import is_present

POSITION_SPAN = 2**31


def valid_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is neither null nor a missing-value marker."""
    return df.where(is_present(text_col))


def text_features(df: DataFrame, id_col: str = "row_id", text_col: str = "text") -> DataFrame:
    """Length, markup flags and format class of every valid text.  The
    class is read off the flag columns, so each pattern is matched once
    per text (a CASE WHEN over the patterns themselves would match some
    of them again)."""
    t = F.col(text_col)
    flags = valid_texts(df, text_col).select(
        F.col(id_col),
        T.text_length(t).alias("length"),
        T.has_html(t).alias("has_html"),
        T.has_markdown(t).alias("has_markdown"),
        T.has_latex_loose(t).alias("has_latex_loose"),
        T.has_latex_strict(t).alias("has_latex_strict"),
        T.has_emoji(t).alias("has_emoji"),
    )
    return flags.withColumn(
        "format_class",
        F.when(F.col("has_html"), F.lit("HTML"))
        .when(F.col("has_markdown"), F.lit("Markdown"))
        .when(F.col("has_latex_strict"), F.lit("LaTeX"))
        .when(F.col("has_emoji"), F.lit("Emoji"))
        .otherwise(F.lit("None")),
    )


def post_tokens(df: DataFrame, id_col: str = "row_id", text_col: str = "text", keep=()) -> DataFrame:
    """One row per token occurrence of the valid texts: id, 0-based
    position and token, plus any ``keep`` columns of the text's row."""
    return valid_texts(df, text_col).select(
        *[F.col(c) for c in keep],
        F.col(id_col),
        F.posexplode(T.tokenize(text_col)).alias("position", "token"),
    )


def first_key(id_col: str = "row_id", position_col: str = "position") -> Column:
    """(row id, position) packed into one order-preserving DECIMAL."""
    row = F.col(id_col).cast("bigint").cast("decimal(19,0)")
    return (row * F.lit(POSITION_SPAN).cast("decimal(10,0)") + F.col(position_col)).cast("decimal(30,0)")


def _unpack(key: Column):
    span = F.lit(POSITION_SPAN).cast("decimal(10,0)")
    pos = F.pmod(key, span)
    return ((key - pos) / span).cast("bigint"), pos.cast("int")


def token_counts(tokens: DataFrame, id_col: str = "row_id", group_cols=()) -> DataFrame:
    """Occurrences of each token (within each group) and the packed key of
    its first occurrence, ``first_key``."""
    return tokens.groupBy(*group_cols, "token").agg(
        F.count(F.lit(1)).alias("n"), F.min(first_key(id_col)).alias("first_key")
    )


def token_frequencies(tokens: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Every distinct token with its count and first occurrence."""
    counts = token_counts(tokens, id_col)
    row, pos = _unpack(F.col("first_key"))
    return counts.select("token", "n", row.alias("first_row_id"), pos.alias("first_position"))


def top_tokens(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the earlier first occurrence."""
    top = counts.orderBy(F.desc("n"), F.asc("first_key")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("first_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "n")


def rare_tokens(counts: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` tokens, by first occurrence, that occur exactly once."""
    once = counts.where(F.col("n") == 1).orderBy("first_key").limit(k)
    row, _ = _unpack(F.col("first_key"))
    w = Window.orderBy("first_key")
    return once.select(F.row_number().over(w).cast("int").alias("rank"), "token", row.alias("row_id"))


def top_emojis(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent emoji tokens (first code point is an emoji)."""
    ranked = top_tokens(counts.where(T.is_emoji_token("token")), k)
    return ranked.select("rank", F.col("token").alias("emoji"), "n")


def top_tokens_by_group(counts: DataFrame, group_cols, k: int = 20) -> DataFrame:
    """Per group, the ``k`` most frequent tokens, ties to the earlier first
    occurrence.  The rank filter is planned as a window group limit, which
    keeps only k rows per group in each task before the shuffle, so a huge
    group never sends its whole vocabulary to one task."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("n"), F.asc("first_key"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group_cols, "rank", "token", "n")


def rare_tokens_by_group(counts: DataFrame, group_cols, k: int = 20) -> DataFrame:
    """Per group, the first ``k`` tokens seen exactly once in that group."""
    w = Window.partitionBy(*group_cols).orderBy(F.asc("first_key"))
    ranked = counts.where(F.col("n") == 1).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group_cols, "rank", "token")


def format_distribution(features: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Valid texts per format class; always five rows, zeros included.
    With ``weight_col`` a row stands for that many texts."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    counts = features.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("format_class") == c, weight)), F.lit(0)).alias(f"f{i}")
            for i, c in enumerate(T.FORMAT_CLASSES)
        ]
    )
    entries = ", ".join(f"{i}, '{c}', f{i}" for i, c in enumerate(T.FORMAT_CLASSES))
    return counts.selectExpr(f"stack({len(T.FORMAT_CLASSES)}, {entries}) as (item, format, n)").select(
        F.col("item").cast("int"), "format", F.col("n").cast("bigint")
    )


# --- SQL cross-checks (DuckDB, tables registered as views under their names) ------

def _valid_sql(text_col: str = "text") -> str:
    from postscope.functions.markers import sql_marker_list

    return f"{text_col} IS NOT NULL AND {text_col} NOT IN {sql_marker_list()}"


def tokens_sql(table: str = "posts", id_col: str = "row_id", text_col: str = "text", keep: str = "") -> str:
    """A query with columns (keep..., row_id, position, token) for a table."""
    from postscope.functions.patterns import TOKEN

    extra = f"{keep}, " if keep else ""
    return (
        f"SELECT {extra}{id_col} AS row_id, unnest(generate_series(0, len(toks) - 1))::INT AS position, "
        f"unnest(toks) AS token FROM (SELECT {extra}{id_col}, regexp_extract_all({text_col}, '{TOKEN}') AS toks "
        f"FROM {table} WHERE {_valid_sql(text_col)})"
    )


def _counts_sql(table="posts", id_col="row_id", text_col="text") -> str:
    return (
        "SELECT token, count(*) AS n, min(row_id::HUGEINT * 2147483648 + position) AS k "
        f"FROM ({tokens_sql(table, id_col, text_col)}) GROUP BY token"
    )


def _features_sql() -> str:
    from postscope.functions import patterns as P

    return f"""
SELECT row_id, length(text)::INT AS length,
       regexp_matches(text, '{P.HTML}') AS has_html,
       regexp_matches(text, '{P.MARKDOWN}') AS has_markdown,
       regexp_matches(text, '{P.LATEX_LOOSE}') AS has_latex_loose,
       regexp_matches(text, '{P.LATEX_STRICT}') AS has_latex_strict,
       regexp_matches(text, '{P.has_emoji_pattern()}') AS has_emoji
FROM posts WHERE {_valid_sql()}"""


TEXT_FEATURES_SQL = f"""
SELECT *, CASE WHEN has_html THEN 'HTML' WHEN has_markdown THEN 'Markdown' WHEN has_latex_strict THEN 'LaTeX'
               WHEN has_emoji THEN 'Emoji' ELSE 'None' END AS format_class
FROM ({_features_sql()})
"""

POST_TOKENS_SQL = tokens_sql()

TOKEN_FREQUENCIES_SQL = f"""
SELECT token, n::BIGINT AS n, (k // 2147483648)::BIGINT AS first_row_id, (k % 2147483648)::INT AS first_position
FROM ({_counts_sql()})
"""

TOP_TOKENS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, k)::INT AS rank, token, n::BIGINT AS n
FROM ({_counts_sql()}) ORDER BY n DESC, k LIMIT 20
"""

RARE_TOKENS_SQL = f"""
SELECT row_number() OVER (ORDER BY k)::INT AS rank, token, (k // 2147483648)::BIGINT AS row_id
FROM ({_counts_sql()}) WHERE n = 1 ORDER BY k LIMIT 20
"""


def _top_emojis_sql() -> str:
    from postscope.functions.patterns import emoji_token_pattern

    return f"""
SELECT row_number() OVER (ORDER BY n DESC, k)::INT AS rank, token AS emoji, n::BIGINT AS n
FROM ({_counts_sql()}) WHERE regexp_matches(token, '{emoji_token_pattern()}') ORDER BY n DESC, k LIMIT 20
"""


TOP_EMOJIS_SQL = _top_emojis_sql()

FORMAT_DISTRIBUTION_SQL = f"""
SELECT f.format, count(t.format_class)::BIGINT AS n
FROM (VALUES ('HTML'), ('Markdown'), ('LaTeX'), ('Emoji'), ('None')) f(format)
LEFT JOIN ({TEXT_FEATURES_SQL}) t ON t.format_class = f.format
GROUP BY f.format
"""
