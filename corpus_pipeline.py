"""Turn raw documents into training input: drop toxic texts and texts without
a language, keep one of each group of near duplicates, mix the sources
to their weights, and encode the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm.language import UNKNOWN, detect_language, fit_languages
from postscope.llm.mixing import take_mix, word_count
from postscope.llm.near_duplicates import near_duplicates
from postscope.llm.queries import encode_documents
from postscope.llm.shared import keep
from postscope.llm.toxicity import fit_toxicity, score_toxicity
from postscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, learned from the table ``labels``."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter("score < 0.7").select("document.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in any language or mixture of languages.  Texts without letters go."""
    found = detect_language(F.col("text"), fit_languages(docs), docs)
    return docs.filter(found["lang"] != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80% of its 5-word shingles.

    Rows are told apart by a number of their own, so documents that share an id, or have
    none, are judged by their texts like all others."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = keep(rows, "numbered-documents")
    groups = near_duplicates(rows.select("row", "document.text"), width=5, percent=80, id_column="row")
    copies = groups.filter("doc_id > component_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn, and repeated up to three times, so that sources weigh 1, 2 and 3 in turn."""
    return take_mix(docs, word_count(F.col("text")), F.array("source"), [1, 2, 3])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
