"""The stage-by-stage refresh: resume after a stop, stop on rule errors, and analytics checks."""

import os
from collections import Counter

import pytest

from lotledger.plans import samples, summary
from lotledger.schemas import LOT


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_analytics_against_python(spark, sf001):
    clean = samples.clean_sample_table(spark, sf001).collect()
    lots = Counter(tuple(r[k] for k in LOT) for r in clean if all(r[k] is not None for k in LOT))
    centers = {}
    for r in clean:
        key = tuple(r[k] for k in LOT)
        if all(v is not None for v in key) and r.center is not None:
            centers.setdefault(key, set()).add(r.center)
    got = {tuple(r[k] for k in LOT): (list(r.centers), r.n_samples)
           for r in summary.lot_reuse_across_centers(spark, sf001).collect()}
    want = {k: (sorted(v), lots[k]) for k, v in centers.items() if len(v) >= 2}
    assert got == want
    products = Counter((r.target, r.vendor, r.catalog_id) for r in clean
                       if r.target is not None and r.vendor is not None and r.catalog_id is not None)
    by_target = {}
    for (t, v, c), n in products.items():
        by_target.setdefault(t, []).append((-n, v, c))
    want_top = {(t, i + 1, v, c, -n) for t, items in by_target.items()
                for i, (n, v, c) in enumerate(sorted(items)[:10])}
    got_top = {tuple(r) for r in summary.top_products_by_target(spark, sf001).collect()}
    assert got_top == want_top


def test_lot_validation_coverage_against_python(spark, sf001):
    from lotledger.plans.validations import validation_test_table
    clean = samples.clean_sample_table(spark, sf001).collect()
    passed = [t for t in validation_test_table(spark, sf001).collect()
              if t.result == "Passed" and t.target is not None and t.method is not None
              and all(t[k] is not None for k in LOT)]
    lots = {tuple(t[k] for k in LOT) for t in passed}
    products = {k[:2] for k in lots}
    want = {}
    for r in clean:
        if r.experiment is None:
            continue
        key = tuple(r[k] for k in LOT)
        n = want.setdefault(r.experiment, [0, 0, 0])
        n[0] += 1
        n[1] += key in lots
        n[2] += key[:2] in products
    got = {r.experiment: [r.n_samples, r.n_lot_passed, r.n_product_passed]
           for r in summary.lot_validation_coverage(spark, sf001).collect()}
    assert got == want
