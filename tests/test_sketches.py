"""Approximate summaries stay within their stated error of exact answers."""

import math
import os

import duckdb
import pytest

from postscope.functions.markers import sql_marker_list
from postscope.operators import tokens
from postscope.plans import jobs


def _con(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW posts AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'posts.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_size_within_two_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = _con(data_dir)
    exact_distinct, exact_total = con.execute(
        f"SELECT count(DISTINCT token), count(*) FROM ({tokens.POST_TOKENS_SQL})"
    ).fetchone()
    got = jobs.approx_vocabulary_size(spark, data_dir).collect()[0]
    assert got.token_occurrences == exact_total
    assert abs(got.distinct_tokens - exact_distinct) <= 0.02 * exact_distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = _con(data_dir)
    counts = dict(con.execute(f"SELECT token, count(*) FROM ({tokens.POST_TOKENS_SQL}) GROUP BY token").fetchall())
    n = sum(counts.values())
    got = {r.token: r.n_est for r in jobs.heavy_hitter_tokens(spark, data_dir).collect()}
    for tok, c in counts.items():
        if c >= 0.001 * n:
            assert tok in got
    for tok, est in got.items():
        assert counts[tok] >= (0.001 - 0.0001) * n
        assert abs(est - counts[tok]) <= 0.0001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = _con(data_dir)
    m = sql_marker_list()
    rows = con.execute(
        f"SELECT CASE WHEN language IN {m} THEN NULL ELSE language END, length(text) FROM posts "
        f"WHERE text IS NOT NULL AND text NOT IN {m}"
    ).fetchall()
    groups = {None: sorted(x for _, x in rows)}
    for lang, x in rows:
        if lang is not None:
            groups.setdefault(lang, []).append(x)
    for k in groups:
        groups[k].sort()
    got = jobs.approx_length_quantiles(spark, data_dir).collect()
    assert {(r.language, r.q) for r in got} == {(g, q) for g in groups for q in (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)}
    for r in got:
        xs = groups[r.language]
        assert r.m == len(xs)
        target = math.ceil(r.q * len(xs))
        lo = xs.index(r.length_est) + 1
        hi = len(xs) - xs[::-1].index(r.length_est)
        dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert dist <= 0.01 * len(xs)
