"""Corpus profiles and the five-chart overview, as DataFrames.

A profile is size and length statistics, markup counts, the most
frequent tokens and the first tokens seen only once.  The whole-corpus
profile is one aggregate row; its token lists are scalar subqueries over
the token counts.  The per-group profile joins per-group aggregates on
the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions import text as T
from postscope.functions.markers import is_present
from postscope.operators import histogram as H
from postscope.operators import tokens as K

PROFILE_COLUMNS = (
    "total_texts", "avg_length", "max_length", "min_length", "html_texts",
    "markdown_texts", "latex_texts", "emoji_texts", "top_tokens", "rare_tokens",
)


def _stat_aggs(text_col: str):
    valid = is_present(text_col)
    length = F.when(valid, T.text_length(text_col))
    return [
        F.count(F.lit(1)).alias("total_texts"),
        F.sum(length).alias("__sum_length"),
        F.max(length).alias("max_length"),
        F.min(length).alias("min_length"),
        F.count_if(valid & T.has_html(text_col)).alias("html_texts"),
        F.count_if(valid & T.has_markdown(text_col)).alias("markdown_texts"),
        F.count_if(valid & T.has_latex_loose(text_col)).alias("latex_texts"),
        F.count_if(valid & T.has_emoji(text_col)).alias("emoji_texts"),
    ]


def _stat_columns():
    return [
        F.col("total_texts").cast("bigint").alias("total_texts"),
        F.try_divide(F.col("__sum_length").cast("double"), F.col("total_texts")).alias("avg_length"),
        F.col("max_length").cast("int").alias("max_length"),
        F.col("min_length").cast("int").alias("min_length"),
        *[F.col(c).cast("bigint").alias(c) for c in ("html_texts", "markdown_texts", "latex_texts", "emoji_texts")],
    ]


def length_stats(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Row count and mean, max and min length; the mean divides the valid
    texts' summed length by all rows, missing ones included."""
    return df.agg(*_stat_aggs(text_col)).select(*_stat_columns()[:4])


def format_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Valid texts matching each markup rule (the counts overlap)."""
    return df.agg(*_stat_aggs(text_col)[4:]).select(
        *[F.col(c).cast("bigint") for c in ("html_texts", "markdown_texts", "latex_texts", "emoji_texts")]
    )


def _pairs(ranked: DataFrame, group_cols=()) -> DataFrame:
    """Ranked (token, n) rows folded into an ordered array per group."""
    return ranked.groupBy(*group_cols).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "token", "n"))),
            lambda s: F.struct(s["token"].alias("token"), s["n"].alias("n")),
        ).alias("top_tokens")
    )


def _names(ranked: DataFrame, group_cols=()) -> DataFrame:
    return ranked.groupBy(*group_cols).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "token"))), lambda s: s["token"]).alias(
            "rare_tokens"
        )
    )


def corpus_profile(df: DataFrame, text_col: str = "text", id_col: str = "row_id", k: int = 20) -> DataFrame:
    """One-row profile of a corpus.  ``total_texts`` counts every row and
    ``avg_length`` divides the valid texts' summed length by it."""
    counts = K.token_counts(K.post_tokens(df, id_col, text_col), id_col)
    empty_pairs = F.array().cast("array<struct<token:string,n:bigint>>")
    top = _pairs(K.top_tokens(counts, k)).select(F.coalesce("top_tokens", empty_pairs)).scalar()
    rare = _names(K.rare_tokens(counts, k)).select(F.coalesce("rare_tokens", F.array().cast("array<string>"))).scalar()
    stats = df.agg(*_stat_aggs(text_col))
    return stats.select(*_stat_columns(), top.alias("top_tokens"), rare.alias("rare_tokens"))


def profile_by_group(
    df: DataFrame, group_col: str, text_col: str = "text", id_col: str = "row_id", k: int = 20
) -> DataFrame:
    """The corpus profile of every group of ``group_col`` (rows whose group
    value is missing form no group); first occurrences and rare tokens are
    judged within the group."""
    rows = df.where(is_present(group_col))
    stats = rows.groupBy(group_col).agg(*_stat_aggs(text_col)).select(group_col, *_stat_columns())
    counts = K.token_counts(K.post_tokens(rows, id_col, text_col, keep=[group_col]), id_col, [group_col])
    top = _pairs(K.top_tokens_by_group(counts, [group_col], k), [group_col])
    rare = _names(K.rare_tokens_by_group(counts, [group_col], k), [group_col])
    return (
        stats.join(top, group_col, "left")
        .join(rare, group_col, "left")
        .select(
            group_col,
            *PROFILE_COLUMNS[:8],
            F.coalesce("top_tokens", F.array().cast("array<struct<token:string,n:bigint>>")).alias("top_tokens"),
            F.coalesce("rare_tokens", F.array().cast("array<string>")).alias("rare_tokens"),
        )
    )


def length_histogram(features: DataFrame, bins: int = 50, weight_col: str | None = None) -> DataFrame:
    return H.histogram(features, "length", bins, weight_col)


def length_density(features: DataFrame, points: int = 200, bins: int = 50, weight_col: str | None = None) -> DataFrame:
    return H.kernel_density(features, "length", points, bins, weight_col)


def word_length_histogram(tokens: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of the lengths of all-letter token occurrences.  Tokens
    are counted first, so the letter test runs once per distinct token
    and each length is weighted by its token's count."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return word_length_histogram_from_counts(counts, bins)


def word_length_histogram_from_counts(counts: DataFrame, bins: int = 30) -> DataFrame:
    words = counts.where(T.is_word("token")).select(T.text_length("token").alias("length"), "n")
    return H.histogram(words, "length", bins, weight_col="n")


def overview_report(df: DataFrame, text_col: str = "text", id_col: str = "row_id", top_n: int = 20) -> DataFrame:
    """The overview charts of a corpus as one long table (section, item,
    label, lo, hi, value).

    Three sections read the token counts and three the number of texts of
    each length and format, each with different columns and filters, so
    Spark could not share one shuffle between them.  Both count tables are
    therefore checkpointed once (written to the session's checkpoint folder, cutting their lineage),
    and every section reads the written copy: the corpus is tokenised and
    pattern-matched exactly once."""
    from postscope.plans.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    features = K.text_features(df, id_col, text_col).groupBy("length", "format_class").agg(F.count("*").alias("texts")).checkpoint()
    counts = K.token_counts(K.post_tokens(df, id_col, text_col), id_col).checkpoint()
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")

    def tag(frame: DataFrame, section: str, item, label, lo, hi, value) -> DataFrame:
        return frame.select(
            F.lit(section).alias("section"),
            item.cast("int").alias("item"),
            label.alias("label"),
            lo.cast("double").alias("lo"),
            hi.cast("double").alias("hi"),
            value.cast("double").alias("value"),
        )

    hist = length_histogram(features, weight_col="texts")
    dens = length_density(features, weight_col="texts")
    top = K.top_tokens(counts, top_n)
    fmt = K.format_distribution(features, "texts")
    emo = K.top_emojis(counts, top_n)
    wl = word_length_histogram_from_counts(counts, 30)
    parts = [
        tag(hist, "length_histogram", F.col("bin"), null_s, F.col("lo"), F.col("hi"), F.col("n")),
        tag(dens, "length_density", F.col("point"), null_s, F.col("x"), F.col("x"), F.col("scaled")),
        tag(top, "top_tokens", F.col("rank"), F.col("token"), null_d, null_d, F.col("n")),
        tag(fmt, "format_distribution", F.col("item"), F.col("format"), null_d, null_d, F.col("n")),
        tag(emo, "top_emojis", F.col("rank"), F.col("emoji"), null_d, null_d, F.col("n")),
        tag(wl, "word_length_histogram", F.col("bin"), null_s, F.col("lo"), F.col("hi"), F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

def _valid_lengths_sql() -> str:
    return f"SELECT length(text) AS x FROM posts WHERE {K._valid_sql()}"


def _word_lengths_sql() -> str:
    from postscope.functions.patterns import ALPHA

    return f"SELECT length(token) AS x FROM ({K.tokens_sql()}) WHERE regexp_matches(token, '{ALPHA}')"


LENGTH_HISTOGRAM_SQL = H.histogram_sql(_valid_lengths_sql(), 50)
LENGTH_DENSITY_SQL = H.density_sql(_valid_lengths_sql(), 200, 50)
WORD_LENGTH_HISTOGRAM_SQL = H.histogram_sql(_word_lengths_sql(), 30)
LABEL_HISTOGRAM_SQL = H.histogram_sql("SELECT label AS x FROM posts", 30)


def profile_sql(table: str = "posts", id_col: str = "row_id", text_col: str = "text", k: int = 20) -> str:
    """The one-row corpus profile of a table."""
    from postscope.functions import patterns as P

    valid = K._valid_sql(text_col)
    counts = K._counts_sql(table, id_col, text_col)
    return f"""
WITH c AS ({counts}),
top AS (SELECT token, n, k FROM c ORDER BY n DESC, k LIMIT {k}),
rare AS (SELECT token, k FROM c WHERE n = 1 ORDER BY k LIMIT {k})
SELECT count(*)::BIGINT AS total_texts,
       sum(CASE WHEN {valid} THEN length({text_col}) END)::DOUBLE / count(*) AS avg_length,
       max(CASE WHEN {valid} THEN length({text_col}) END)::INT AS max_length,
       min(CASE WHEN {valid} THEN length({text_col}) END)::INT AS min_length,
       count_if({valid} AND regexp_matches({text_col}, '{P.HTML}'))::BIGINT AS html_texts,
       count_if({valid} AND regexp_matches({text_col}, '{P.MARKDOWN}'))::BIGINT AS markdown_texts,
       count_if({valid} AND regexp_matches({text_col}, '{P.LATEX_LOOSE}'))::BIGINT AS latex_texts,
       count_if({valid} AND regexp_matches({text_col}, '{P.has_emoji_pattern()}'))::BIGINT AS emoji_texts,
       (SELECT coalesce(list({{'token': token, 'n': n::BIGINT}} ORDER BY n DESC, k), []) FROM top) AS top_tokens,
       (SELECT coalesce(list(token ORDER BY k), []) FROM rare) AS rare_tokens
FROM {table}
"""


PROFILE_CORPUS_SQL = profile_sql()
PROFILE_GENERATED_TEXTS_SQL = profile_sql("generated_texts", "gen_id", "Question")


def format_by_group(df: DataFrame, group_cols, text_col: str = "text") -> DataFrame:
    """Per group with at least one valid text, five rows: valid texts of
    each format class, zeros included."""
    valid = df.where(is_present(text_col)).select(*group_cols, T.format_class(text_col).alias("__f"))
    counts = valid.groupBy(*group_cols).agg(
        *[F.count_if(F.col("__f") == c).alias(f"f{i}") for i, c in enumerate(T.FORMAT_CLASSES)]
    )
    entries = ", ".join(f"'{c}', f{i}" for i, c in enumerate(T.FORMAT_CLASSES))
    return counts.selectExpr(*group_cols, f"stack({len(T.FORMAT_CLASSES)}, {entries}) as (format, n)").select(
        *group_cols, "format", F.col("n").cast("bigint")
    )


def language_label_groups(df: DataFrame) -> DataFrame:
    """Rows whose language is present and label not null."""
    return df.where(is_present("language") & F.col("label").isNotNull())


def top_tokens_by_language_label(df: DataFrame, k: int = 20) -> DataFrame:
    rows = language_label_groups(df)
    counts = K.token_counts(K.post_tokens(rows, keep=["language", "label"]), group_cols=["language", "label"])
    return K.top_tokens_by_group(counts, ["language", "label"], k)


def format_by_language_label(df: DataFrame) -> DataFrame:
    return format_by_group(language_label_groups(df), ["language", "label"])


def _grouped_sql() -> tuple[str, str, str]:
    from postscope.functions.markers import sql_marker_list

    m = sql_marker_list()
    groups = f"SELECT * FROM posts WHERE language IS NOT NULL AND language NOT IN {m} AND label IS NOT NULL"
    fmt = f"""
WITH f AS (SELECT p.language, p.label, t.format_class FROM ({K.TEXT_FEATURES_SQL}) t JOIN posts p USING (row_id)
           WHERE p.language IS NOT NULL AND p.language NOT IN {m} AND p.label IS NOT NULL),
g AS (SELECT DISTINCT language, label FROM f)
SELECT g.language, g.label, c.format, count(f.format_class)::BIGINT AS n
FROM g CROSS JOIN (VALUES ('HTML'), ('Markdown'), ('LaTeX'), ('Emoji'), ('None')) c(format)
LEFT JOIN f ON f.language = g.language AND f.label = g.label AND f.format_class = c.format
GROUP BY g.language, g.label, c.format
"""
    top = f"""
WITH r AS ({groups}),
t AS ({K.tokens_sql('r', keep='language, label')}),
c AS (SELECT language, label, token, count(*) AS n, min(row_id::HUGEINT * 2147483648 + position) AS k
      FROM t GROUP BY language, label, token)
SELECT language, label, rank::INT AS rank, token, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY language, label ORDER BY n DESC, k) AS rank FROM c) WHERE rank <= 20
"""
    valid = K._valid_sql()
    from postscope.functions import patterns as P

    prof = f"""
WITH r AS (SELECT * FROM posts WHERE language IS NOT NULL AND language NOT IN {m}),
t AS ({K.tokens_sql('r', keep='language')}),
c AS (SELECT language, token, count(*) AS n, min(row_id::HUGEINT * 2147483648 + position) AS k
      FROM t GROUP BY language, token),
top AS (SELECT language, list({{'token': token, 'n': n::BIGINT}} ORDER BY rn) AS top_tokens FROM (
          SELECT *, row_number() OVER (PARTITION BY language ORDER BY n DESC, k) AS rn FROM c) WHERE rn <= 20
        GROUP BY language),
rare AS (SELECT language, list(token ORDER BY rn) AS rare_tokens FROM (
          SELECT *, row_number() OVER (PARTITION BY language ORDER BY k) AS rn FROM c WHERE n = 1) WHERE rn <= 20
         GROUP BY language),
s AS (SELECT language, count(*)::BIGINT AS total_texts,
             sum(CASE WHEN {valid} THEN length(text) END)::DOUBLE / count(*) AS avg_length,
             max(CASE WHEN {valid} THEN length(text) END)::INT AS max_length,
             min(CASE WHEN {valid} THEN length(text) END)::INT AS min_length,
             count_if({valid} AND regexp_matches(text, '{P.HTML}'))::BIGINT AS html_texts,
             count_if({valid} AND regexp_matches(text, '{P.MARKDOWN}'))::BIGINT AS markdown_texts,
             count_if({valid} AND regexp_matches(text, '{P.LATEX_LOOSE}'))::BIGINT AS latex_texts,
             count_if({valid} AND regexp_matches(text, '{P.has_emoji_pattern()}'))::BIGINT AS emoji_texts
      FROM r GROUP BY language)
SELECT s.*, coalesce(top.top_tokens, []) AS top_tokens, coalesce(rare.rare_tokens, []) AS rare_tokens
FROM s LEFT JOIN top USING (language) LEFT JOIN rare USING (language)
"""
    return fmt, top, prof


FORMAT_BY_LANGUAGE_LABEL_SQL, TOP_TOKENS_BY_LANGUAGE_LABEL_SQL, PROFILE_BY_LANGUAGE_SQL = _grouped_sql()


def _overview_sql() -> str:
    null_d = "NULL::DOUBLE"
    parts = [
        f"SELECT 'length_histogram' AS section, bin AS item, NULL::VARCHAR AS label, lo, hi, n::DOUBLE AS value FROM ({LENGTH_HISTOGRAM_SQL})",
        f"SELECT 'length_density', point, NULL, x, x, scaled FROM ({LENGTH_DENSITY_SQL})",
        f"SELECT 'top_tokens', rank, token, {null_d}, {null_d}, n::DOUBLE FROM ({K.TOP_TOKENS_SQL})",
        "SELECT 'format_distribution', CASE format WHEN 'HTML' THEN 0 WHEN 'Markdown' THEN 1 WHEN 'LaTeX' THEN 2 "
        f"WHEN 'Emoji' THEN 3 ELSE 4 END, format, {null_d}, {null_d}, n::DOUBLE FROM ({K.FORMAT_DISTRIBUTION_SQL})",
        f"SELECT 'top_emojis', rank, emoji, {null_d}, {null_d}, n::DOUBLE FROM ({K.TOP_EMOJIS_SQL})",
        f"SELECT 'word_length_histogram', bin, NULL, lo, hi, n::DOUBLE FROM ({WORD_LENGTH_HISTOGRAM_SQL})",
    ]
    return "\nUNION ALL\n".join(parts)


OVERVIEW_REPORT_SQL = _overview_sql()
