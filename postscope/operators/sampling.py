"""Splits, samples and dense numbering of corpus rows.

Every operator here is exact and repeatable, and none sends a whole
language or class to one task:

* The training/validation split orders rows by an md5 hash of
  (seed, row id) and takes the first ``ceil(share * n)`` as validation.
  Rows are counted per 20-bit hash prefix; the running counts of those
  buckets locate the single bucket that holds the cut, only that bucket's
  rows are ranked, and the resulting threshold turns the split into a
  column of every row with no join.
* Dense numbering within a (language, class) counts rows per row-id
  range, turns the counts into offsets with a window over that small
  table, and numbers rows only within their range.
* Class-prefix samples find the quota-th row of each class with a
  window whose rank filter becomes a partial per-task group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.markers import is_present, missing_to_null
from postscope.plans.workspace import run_folder

PREFIX_HEX = 5  # 20-bit hash prefix: 1,048,576 buckets


def split_hash(seed: int, id_col: str = "row_id") -> Column:
    """The row's hash for the split: md5 of 'seed:row_id', as hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def split_threshold(df: DataFrame, seed: int = 20, share: float = 0.2, id_col: str = "row_id") -> Column:
    """The cut-th smallest (hash, row id) pair of ``df``, as a scalar
    subquery (null when there is no validation row).

    Rows are counted per 20-bit hash prefix; the running sums of that
    small table locate the one bucket holding the cut, and only that
    bucket's rows are ranked."""
    keyed = df.select(F.col(id_col).cast("bigint").alias(id_col), split_hash(seed, id_col).alias("__h")).withColumn(
        "__b", F.substring("__h", 1, PREFIX_HEX)
    )
    buckets = keyed.groupBy("__b").agg(F.count(F.lit(1)).alias("__c"))
    running = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("__b", "__c", F.coalesce(F.sum("__c").over(running), F.lit(0)).alias("__before"))
    total = buckets.agg(F.sum("__c").alias("n")).select("n").scalar()
    cut = F.ceil(F.lit(float(share)) * total)
    edge = buckets.where((F.col("__before") < cut) & (F.col("__before") + F.col("__c") >= cut))
    edge_bucket = edge.select("__b").scalar()
    needed = edge.select(cut - F.col("__before")).scalar()
    ranked = keyed.where(F.col("__b") == edge_bucket).withColumn(
        "__rn", F.row_number().over(Window.orderBy("__h", id_col))
    )
    return ranked.where(F.col("__rn") == needed).select(F.struct("__h", id_col)).scalar()


def fixed_split_threshold(df: DataFrame, seed: int = 20, share: float = 0.2, id_col: str = "row_id") -> Column:
    """``split_threshold`` evaluated once, as a literal: jobs that read the
    split in several actions (fitting, then scoring) then do not repeat
    the bucket counts.  Only one (hash, id) pair reaches the driver."""
    spark = df.sparkSession
    value = spark.range(1).select(split_threshold(df, seed, share, id_col).alias("t")).first().t
    if value is None:
        return F.lit(None).cast(f"struct<__h:string,{id_col}:bigint>")
    return F.struct(F.lit(value[0]).alias("__h"), F.lit(value[1]).cast("bigint").alias(id_col))


def with_split_column(
    df: DataFrame, seed: int = 20, share: float = 0.2, id_col: str = "row_id", split_col: str = "split",
    threshold: Column | None = None,
) -> DataFrame:
    """Add ``split`` ('validation' or 'train') to every row, without a join.

    Rows are ordered by (md5 of 'seed:row_id', row_id) and the first
    ``ceil(share * n)`` are validation, so a row is validation exactly when
    its (hash, id) pair is at most the cut-th smallest pair (see
    ``split_threshold``).  The rows themselves are only mapped, never
    shuffled."""
    if threshold is None:
        threshold = split_threshold(df, seed, share, id_col)
    inside = F.struct(split_hash(seed, id_col).alias("__h"), F.col(id_col).cast("bigint")) <= threshold
    return df.withColumn(split_col, F.when(inside, F.lit("validation")).otherwise(F.lit("train")))


def train_validation_split(
    df: DataFrame, seed: int = 20, share: float = 0.2, id_col: str = "row_id"
) -> DataFrame:
    """Assign every row to 'validation' or 'train'; exactly
    ``ceil(share * n)`` rows are validation.  A row's place in the order
    depends only on its id and the seed."""
    return with_split_column(df.select(id_col), seed, share, id_col).select(id_col, "split")


def english_split(posts: DataFrame, language: str = "en", seed: int = 20, share: float = 0.2) -> DataFrame:
    """The split of one language's rows (language compared exactly)."""
    return train_validation_split(posts.where(F.col("language") == language), seed, share)


def with_split(rows: DataFrame, split: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Attach each row's split by id."""
    return rows.join(split, id_col)


def class_weights(train_rows: DataFrame, classes=(0, 1), label_col: str = "label") -> DataFrame:
    """N / (classes x class count) for each class, from rows whose label
    is one of ``classes``; null for a class with no rows."""
    spark = train_rows.sparkSession
    kept = train_rows.where(F.col(label_col).isin(*classes))
    counts = kept.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("__n"))
    grid = spark.createDataFrame([(int(c),) for c in classes], "label int")
    total = F.sum("__n").over(Window.partitionBy())  # over one row a class
    return grid.join(counts, "label", "left").select(
        "label",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(total.cast("double"), F.lit(len(classes)) * F.col("__n")).alias("weight"),
    )


def augment_train(train_rows: DataFrame, generated: DataFrame, id_col: str = "row_id", gen_id_col: str = "gen_id") -> DataFrame:
    """Training rows plus every generated question, all kept as they are;
    ``source`` and ``ref`` say where each row came from."""
    from postscope.operators.prepare import normalize_text_column

    gen = normalize_text_column(generated)
    return train_rows.select(
        F.lit("posts").alias("source"), F.col(id_col).cast("bigint").alias("ref"), "text", "label"
    ).unionByName(
        gen.select(F.lit("generated").alias("source"), F.col(gen_id_col).cast("bigint").alias("ref"), "text", "label")
    )


def class_prefix_sample(
    df: DataFrame, quota: int = 10, group_cols=(), id_col: str = "row_id", label_col: str = "label",
    cap: bool = False,
) -> DataFrame:
    """Per group (e.g. language), the shortest prefix in id order holding
    at least ``quota`` positive (label 1) and ``quota`` negative (any other
    label) rows; all of the group's rows if a class falls short.  With
    ``cap`` only the first ``quota`` rows of each class are kept."""
    group_cols = list(group_cols)
    klass = F.when(F.col(label_col) == 1, F.lit("positive")).otherwise(F.lit("negative"))
    rows = df.withColumn("class", klass)
    w = Window.partitionBy(*group_cols, "class").orderBy(id_col)
    firsts = rows.select(*group_cols, "class", id_col).withColumn("__rn", F.row_number().over(w)).where(
        F.col("__rn") <= quota
    )
    reached = firsts.where(F.col("__rn") == quota).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__classes"), F.max(id_col).alias("__cut")
    )
    cut = reached.where(F.col("__classes") == 2).select(*group_cols, "__cut")
    if group_cols:
        # Written first, so that the table's measured size decides the join
        # and one very large group isn't shuffled to one task.
        path = run_folder(df.sparkSession, "prefix_cuts")
        cut.write.parquet(path)
        joined = rows.join(df.sparkSession.read.schema(cut.schema).parquet(path), group_cols, "left")
    else:
        joined = rows.withColumn("__cut", cut.select("__cut").scalar())
    kept = joined.where(F.col("__cut").isNull() | (F.col(id_col) <= F.col("__cut")))
    if cap:
        kept = kept.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= quota)
    return kept.select(*group_cols, id_col, "text", label_col, "class")


def dense_index(df: DataFrame, group_cols, id_col: str = "row_id", index_col: str = "idx") -> DataFrame:
    """Number rows 0, 1, ... within each group in id order, without gaps.

    Rows are dealt to tasks in ranges of about equal numbers of rows, whatever
    their ids, so no task holds a large group whole.  A row's number is its place in
    its range plus the group's rows in the ranges before it, which is a table of
    one row a group and range, sent to the rows.  The ranges are written and read
    again, because a rerun might cut them elsewhere."""
    group_cols = list(group_cols)
    order = [*group_cols, id_col]
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ranges = ranges.select("*", F.spark_partition_id().alias("__range"), place.alias("__place"))
    folder = run_folder(df.sparkSession, "dense_index")
    ranges.write.option("compression", "zstd").parquet(folder)
    rows = df.sparkSession.read.schema(ranges.schema).parquet(folder)
    counts = rows.groupBy(*group_cols, "__range").agg(F.count("*").alias("__n"), F.min("__place").alias("__first"))
    before = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")
    offsets = counts.select(*group_cols, "__range", offset.alias("__offset"))
    numbered = rows.join(F.broadcast(offsets), [*group_cols, "__range"])
    return numbered.select(*df.columns, (F.col("__offset") + F.col("__place")).alias(index_col))


def split_class_rows(df: DataFrame, languages=("en", "ru", "fr", "de")) -> DataFrame:
    """Rows of the listed languages with label 0 or 1, tagged by polarity
    and numbered from 0 within each (language, polarity) in row order."""
    rows = df.where(F.col("language").isin(*languages) & F.col("label").isin(0, 1)).select(
        "language",
        F.when(F.col("label") == 1, F.lit("positive")).otherwise(F.lit("negative")).alias("polarity"),
        "row_id",
        missing_to_null("text").alias("text"),
        "label",
    )
    return dense_index(rows, ["language", "polarity"]).select("language", "polarity", "idx", "row_id", "text", "label")


def trainable(rows: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Rows a classifier can learn from: label 0 or 1 and a valid text."""
    return rows.where(F.col(label_col).isin(0, 1) & is_present(text_col))


# --- SQL cross-checks (DuckDB) -----------------------------------------------------

TRAIN_VALIDATION_SPLIT_SQL = """
SELECT row_id, CASE WHEN row_number() OVER (ORDER BY md5('20:' || row_id::VARCHAR), row_id)
                         <= ceil(0.2 * count(*) OVER ()) THEN 'validation' ELSE 'train' END AS split
FROM posts WHERE language = 'en'
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS ({TRAIN_VALIDATION_SPLIT_SQL}),
t AS (SELECT p.label FROM posts p JOIN s USING (row_id) WHERE s.split = 'train' AND p.label IN (0, 1)),
c AS (SELECT g.label, count(t.label) AS n FROM (VALUES (0), (1)) g(label) LEFT JOIN t USING (label) GROUP BY g.label)
SELECT label::INT AS label, n::BIGINT AS n,
       CASE WHEN n = 0 THEN NULL ELSE (SELECT count(*) FROM t)::DOUBLE / (2 * n) END AS weight FROM c
"""

AUGMENT_TRAIN_SQL = f"""
WITH s AS ({TRAIN_VALIDATION_SPLIT_SQL})
SELECT 'posts' AS source, p.row_id AS ref, p.text, p.label FROM posts p JOIN s USING (row_id) WHERE s.split = 'train'
UNION ALL
SELECT 'generated', gen_id, Question, label FROM generated_texts
"""


def _prefix_sql(where: str, group: str) -> str:
    part = f"PARTITION BY {group}, cls" if group else "PARTITION BY cls"
    gpart = f"PARTITION BY {group}" if group else ""
    sel = f"{group}, " if group else ""
    return f"""
WITH r AS (SELECT *, CASE WHEN label = 1 THEN 'positive' ELSE 'negative' END AS cls FROM posts WHERE {where}),
q AS (SELECT *, row_number() OVER ({part} ORDER BY row_id) AS rn FROM r),
c AS (SELECT {sel}count(*) AS k, max(row_id) AS cut FROM q WHERE rn = 10 {"GROUP BY " + group if group else ""})
SELECT {("r." + group + ", ") if group else ""}r.row_id, r.text, r.label, r.cls AS class FROM r
LEFT JOIN c ON {("c." + group + " = r." + group) if group else "TRUE"}
WHERE c.k IS NULL OR c.k < 2 OR r.row_id <= c.cut
"""


CLASS_PREFIX_SAMPLE_SQL = _prefix_sql("language = 'ru'", "")
CLASS_PREFIX_SAMPLES_ALL_LANGUAGES_SQL = _prefix_sql("language IS NOT NULL", "language")

SPLIT_CLASS_FILES_SQL = """
SELECT language, CASE WHEN label = 1 THEN 'positive' ELSE 'negative' END AS polarity,
       (row_number() OVER (PARTITION BY language, label ORDER BY row_id) - 1)::BIGINT AS idx, row_id,
       CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                          '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END AS text,
       label
FROM posts WHERE language IN ('en', 'ru', 'fr', 'de') AND label IN (0, 1)
"""
