"""Priors of nested groups. All counts are made up for the tests."""

import numpy as np
import pytest

from flowlane.llm.shrinkage import with_priors


def rates(spark, rows):
    got = with_priors(spark.createDataFrame(rows, "site string, page string, n long, hits long"), ["site", "page"]).collect()
    assert len(got) == len(rows)
    return {(r.site, r.page): r for r in got}


def test_a_prior_ignores_the_groups_own_outcomes(spark):
    rows = [(s, str(p), 20, 4 + p % 2) for s in "abcd" for p in range(5)]
    got = rates(spark, [*rows, ("e", None, 0, 0)])
    mean = lambda r: r.prior_hits / (r.prior_hits + r.prior_misses)
    assert all(mean(r) == pytest.approx(0.22, abs=0.04) for r in got.values())
    alone = rates(spark, [("a", "x", 50, 50)])["a", "x"]
    assert mean(alone) == pytest.approx(0.5) and alone.prior_hits + alone.prior_misses < 2.1


def test_priors_are_weak_where_groups_differ_and_intervals_hold(spark):
    rng = np.random.default_rng(3)
    for spread, weak in ((3.0, True), (300.0, False)):
        true = {(f"s{s}", str(p)): rng.beta(0.3 * spread, 0.7 * spread) for s in range(12) for p in range(12)}
        rows = [(*k, int(n), int(rng.binomial(n, r))) for (k, r), n in zip(true.items(), rng.integers(0, 40, len(true)))]
        got = rates(spark, rows)
        strength = np.median([r.prior_hits + r.prior_misses for r in got.values()])
        assert (strength < 10) == weak
        inside = 0
        for key, r in got.items():
            a, b = r.prior_hits + r.hits, r.prior_misses + r.n - r.hits
            inside += abs(true[key] - a / (a + b)) < 2 * np.sqrt(a * b / (a + b + 1)) / (a + b)
        assert inside > 0.9 * len(true)


def test_no_groups(spark):
    assert with_priors(spark.createDataFrame([], "site string, page string, n long, hits long"), ["site", "page"]).collect() == []
