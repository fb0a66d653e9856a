"""The command line lists the jobs and writes a job's result."""

import os

from postscope.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available_jobs())
    assert {"label_counts", "profile_corpus", "train_classifier", "stream_clean_corpus"} <= set(listed)


def test_writes_a_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "label_counts")
    assert main(["label_counts", sf_small, "--output", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["rank", "label", "n"]
    assert got.count() > 0
