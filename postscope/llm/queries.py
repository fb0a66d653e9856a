"""Jobs of (spark, data_dir) that apply the operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm.centroids import cluster_vectors
from postscope.llm.fingerprints import similar_fingerprints
from postscope.llm.inner_products import highest_products
from postscope.llm.language import detect_language, fit_languages
from postscope.llm.mixing import mix_sources, word_count
from postscope.llm.near_duplicates import near_duplicates
from postscope.llm.nearest_vectors import nearest_vectors
from postscope.llm.pieces import encode_pieces
from postscope.llm.sharding import shard_documents
from postscope.llm.toxicity import fit_toxicity, score_toxicity
from postscope.llm.url_rules import judge_urls, url_path
from postscope.sources.tables import read_table


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)


def _learnable(doc_id: Column) -> Column:
    """Two thirds of the documents, by a checksum of their id; the others are held out of all learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 != 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the known languages of two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.filter(_learnable(F.col("doc_id"))))
    found = documents.select("doc_id", detect_language(F.col("text"), model, documents).alias("found"))
    return found.select("doc_id", (~_learnable(F.col("doc_id"))).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(_learnable(F.col("doc_id")))
    scores = score_toxicity(documents.select("doc_id", "text"), fit_toxicity(documents, labels))
    return scores.select(
        "document.doc_id",
        (~_learnable(F.col("document.doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes from every document so that sources come near their target weights."""
    documents = read_table(spark, data_dir, "documents")
    mix = mix_sources(documents, word_count(F.col("text")), F.array("source"), [1, 2, 3])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text again."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, tokenizer_dir)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode (``doc_id``, ``text``) with the vocabulary file of ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark, model = documents.sparkSession, path.read_bytes()
    encoded = documents.select("doc_id", encode_pieces(F.col("text"), model, spark).alias("found"))
    pieces = F.col("found.ids")
    return encoded.select("doc_id", F.size(pieces).alias("n_pieces"), pieces.alias("pieces"), F.col("found.exact").alias("round_trip"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def highest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, components scaled to integers."""
    return highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among sixteen, after three moves of the centroids."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=16, rounds=3, scale=64, width=64, seed=1)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most three bits."""
    found = similar_fingerprints(read_table(spark, data_dir, "documents"), width=3, radius=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


#: Hosts and paths judged by hand: most of net is blocked, French pages of org are allowed.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page.  Rules are mined from the quality labels of
    the documents whose number ends the pages' paths."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    labelled = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, labelled, URL_RULES)
