"""Cleaning jobs: combined corpora match SQL, per-language folders hold
exactly their language's rows, and a missing metadata column fails early."""

import os
import random

import pytest
from conftest import assert_same_rows

from postscope.operators import prepare
from postscope.plans import jobs
from postscope.plans.csv_cleaning import clean_csv
from postscope.sources import csv as csv_source
from postscope.sources.csv_parts import csv_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_raw_posts_round_trip(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(jobs.read_raw_posts(spark, data_dir), data_dir, csv_source.READ_RAW_POSTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_train_corpus(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(jobs.clean_train_corpus(spark, data_dir), data_dir, prepare.CLEAN_TRAIN_CORPUS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_dev_corpus(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(jobs.clean_dev_corpus(spark, data_dir), data_dir, prepare.CLEAN_DEV_CORPUS_SQL)


def test_missing_metadata_column_fails_before_writing(spark, sf_small, scratch):
    posts = spark.read.parquet(os.path.join(sf_small, "posts.parquet")).drop("origin")
    out = os.path.join(scratch, "clean")
    with pytest.raises(ValueError, match="origin"):
        prepare.clean_and_write(posts, out)
    assert not os.path.exists(out)


def test_csv_keeps_quotes_blanks_and_line_breaks(spark, scratch):
    # Made-up rows for the test: awkward CSV content and missing-value markers.
    rows = [
        (1, 'say "hi", friend', " padded ", "a\nb\r\nc\rd e", 0),
        (2, "trailing\\", "NA", "", 1),
        (3, None, "   ", "#N/A N/A", None),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, id string, language string, text string, label int")
    path = os.path.join(scratch, "csv")
    csv_source.write_quoted_csv(df, path)
    back = csv_source.read_raw_csv(spark, path, "row_id bigint, id string, language string, text string, label int")
    got = {r.row_id: tuple(r) for r in back.collect()}
    assert got[1] == (1, 'say "hi", friend', " padded ", "a\nb\r\nc\rd e", 0)
    assert got[2] == (2, "trailing\\", None, None, 1)
    assert got[3] == (3, None, "   ", None, None)


def test_ingest_numbers_rows_in_export_order(spark, sf_mid, scratch):
    posts = spark.read.parquet(os.path.join(sf_mid, "posts.parquet")).orderBy("row_id")
    raw_dir = os.path.join(scratch, "raw")
    # Three export files without row ids, in row_id order across and within the files.
    rows = posts.collect()
    cut = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    cols = [c for c in posts.columns if c != "row_id"]
    for i in range(3):
        part = spark.createDataFrame(rows[cut[i]:cut[i + 1]], posts.schema).select(*cols).coalesce(1)
        csv_source.write_quoted_csv(part, os.path.join(raw_dir, f"part{i}"))
    schema = "id string, file_name string, origin string, type string, split string, language string, text string, label int"
    got = csv_source.ingest_raw_csv(spark, os.path.join(raw_dir, "*"), schema, os.path.join(scratch, "landed"))
    got_rows = got.orderBy("row_id").collect()
    assert [r.row_id for r in got_rows] == list(range(len(rows)))
    want = csv_source.read_raw_csv(spark, os.path.join(raw_dir, "*"), schema).collect()
    key = lambda r: (r.id, r.text or "", r.label if r.label is not None else -99)
    assert sorted(key(r) for r in got_rows) == sorted(key(r) for r in want)
    for got_row, src in zip(got_rows, rows):
        assert got_row.id == src.id and got_row.file_name == src.file_name


def test_csv_export_without_row_ids(spark, scratch):
    # Made-up posts for the test, in an export that numbers no rows.
    columns = "id string, file_name string, origin string, type string, split string, language string, text string, label int"
    rows = [("a", "f", "o", "t", "s", lang, text, label) for lang, text, label in
            [("en", 'two\nlines, "quoted"', 1), ("en", "NA", 0), ("xx", " padded ", 0), (None, None, None)]]
    csv_source.write_quoted_csv(spark.createDataFrame(rows, columns).coalesce(1), os.path.join(scratch, "csv"))

    def sizes(mode):
        found = clean_csv(spark, os.path.join(scratch, "csv"), os.path.join(scratch, mode), mode, ["en", "ru"])
        return {tuple(r) for r in found.collect()}

    assert sizes("train") == {("train", "combined", 4, 2, 27), ("train", "en", 2, 1, 19)}
    assert sizes("split") == {("split", "en_positive", 1, 1, 19), ("split", "en_negative", 1, 0, 0)}


def test_csv_without_metadata_column_fails_before_writing(spark, scratch):
    csv_source.write_quoted_csv(spark.createDataFrame([("x", 1)], "text string, label int"), os.path.join(scratch, "csv"))
    with pytest.raises(ValueError, match="file_name"):
        clean_csv(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def _odd_rows(n: int) -> list[tuple]:
    """Made-up rows whose texts hold quotes, commas and line breaks of every kind, some over many lines."""
    rng = random.Random(n)
    pieces = ['"', '""', ",", "\n", "\r\n", "\r", "\u2028", " ", "word", "Wörter", "\\", "😀", "\n\n", "NA"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 40]))) for _ in range(n)]
    texts[n // 2] = "a long text,\n" * 3_000
    return [(i, text, rng.choice([None, "", "x", "NA", '"'])) for i, text in enumerate(texts)]


def test_one_csv_file_is_read_by_many_tasks(spark, scratch):
    schema = "row_id bigint, text string, note string"
    rows = _odd_rows(2_000)
    path = os.path.join(scratch, "csv")
    csv_source.write_quoted_csv(spark.createDataFrame(rows, schema).coalesce(1), path)
    with open(os.path.join(scratch, "windows.csv"), "wb") as file:  # another writer's line ends, an empty line, no last line end
        file.write(b'row_id,text,note\r\n1,"a\r\nb",\r\n\r\n2,plain,"x ""y"""\r\n3,"",z')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = csv_source.read_raw_csv(spark, path, schema, in_parts=False).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert csv_source.has_large_files(spark, path)
        parts = csv_records(spark, path)
        assert parts.select("part").distinct().count() > 10
        assert sorted(csv_source.read_raw_csv(spark, path, schema).collect()) == sorted(whole)
        landed = csv_source.ingest_raw_csv(spark, path, schema, os.path.join(scratch, "landed"), id_col="line").collect()
        assert sorted((r.line, r.row_id) for r in landed) == [(i, i) for i in range(2_000)]
        windows = csv_source.read_raw_csv(spark, os.path.join(scratch, "windows.csv"), schema, in_parts=True).orderBy("row_id")
        assert [tuple(r) for r in windows.collect()] == [(1, "a\r\nb", None), (2, "plain", 'x "y"'), (3, None, "z")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _bytes_below(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize(("mode", "copies"), [("train", 1), ("split", 2)])
def test_cleaning_a_large_csv_file_keeps_few_copies_of_it(spark, scratch, mode, copies):
    # Made-up posts for the test, with texts that hardly compress.
    rng = random.Random(1)
    rows = [(i, *"abcde", "en", "".join(chr(rng.randrange(0x4E00, 0x9E00)) for _ in range(500)), i % 2) for i in range(2_000)]
    path = os.path.join(scratch, "csv")
    csv_source.write_quoted_csv(spark.createDataFrame(rows, csv_source.RAW_POSTS_SCHEMA).coalesce(1), path)
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    size, before = _bytes_below(path), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        start = _bytes_below(kept)
        found = clean_csv(spark, path, os.path.join(scratch, "out"), mode).collect()
        assert _bytes_below(kept) - start < (copies + 0.3) * size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.n_chars for r in found} == ({1_000_000} if mode == "train" else {500_000})
