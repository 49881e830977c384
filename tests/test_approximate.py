"""Approximate and pairwise queries against brute force over the same data."""

import itertools
import random

import pytest
from termweave.plans import corpus_reports, sketches
from termweave.plans.indexing import corpus


@pytest.fixture(scope="module")
def exact(spark, sf001):
    counts = corpus_reports.term_counts_job(spark, sf001).collect()
    sets, cf, df = {}, {}, {}
    for r in counts:
        sets.setdefault(r.doc_id, set()).add(r.term)
        cf[r.term] = cf.get(r.term, 0) + r.cnt
        df[r.term] = df.get(r.term, 0) + 1
    return sets, cf, df


def brute_pairs(sets, threshold=0.8):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if inter * 5 >= union * 4:
            out[(a, b)] = inter / union
    return out


def test_approx_doc_frequency(spark, sf001, exact):
    df = exact[2]
    got = {r.term: r.df_estimate for r in sketches.approx_doc_frequency_job(spark, sf001).collect()}
    assert got.keys() == df.keys()
    assert all(got[t] == df[t] for t in df if df[t] <= 10)
    assert all(abs(got[t] - df[t]) <= 0.10 * df[t] + 2 for t in df)


def test_heavy_hitters(spark, sf001, exact):
    cf = exact[1]
    got = {r.term: r.cf_estimate for r in sketches.heavy_hitter_terms_job(spark, sf001).collect()}
    c = sorted(cf.values(), reverse=True)[99]
    assert len(got) == 100
    assert all(t in got for t, v in cf.items() if v >= 1.05 * c)
    assert all(cf[t] >= 0.95 * c and abs(v - cf[t]) <= 0.01 * cf[t] for t, v in got.items())


def test_vocabulary_and_quantiles(spark, sf001, exact):
    n_terms = len(exact[2])
    est = sketches.approx_vocabulary_size_job(spark, sf001).first().distinct_terms_estimate
    assert abs(est - n_terms) <= 0.02 * n_terms
    weights = sorted(r.weight for r in corpus_reports.corpus_index(corpus(spark, sf001)).collect())
    n = len(weights)
    rows = sketches.approx_weight_quantiles_job(spark, sf001).orderBy("p").collect()
    assert [r.p for r in rows] == sketches.QUANTILES
    for r in rows:
        # Ties: the rank range of a repeated weight is [below + 1, at_or_below];
        # it must come within 0.5% of p * n.
        below = sum(1 for w in weights if w < r.weight)
        at_or_below = sum(1 for w in weights if w <= r.weight)
        assert below - 0.005 * n <= r.p * n <= at_or_below + 0.005 * n
    assert [r.weight for r in rows] == sorted(r.weight for r in rows)
