"""Significance tests checked against direct NumPy computations."""

import math

import numpy as np
import pandas as pd
import pytest
from writerscope.plans import provider_jobs as jobs


def _providers(duck):
    return duck.execute("SELECT DISTINCT * FROM hcp_universe").df()


def _dagostino(x):
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    den = 1 + xk * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(abs((1 - 2.0 / a) / abs(den)) ** (1 / 3.0), den)
    zk = (1 - 2 / (9.0 * a) - t2) / math.sqrt(2 / (9.0 * a))
    return zs * zs + zk * zk, g1, b2 - 3


def test_normality_moments_match_direct_formula(spark, data_dir, duck):
    x = _providers(duck)["power_score"].dropna().to_numpy()
    n = len(x)
    k2, g1, g2 = _dagostino(x)
    got = jobs.normality_moments(spark, data_dir).collect()[0]
    assert got["n"] == n
    assert got["mean"] == pytest.approx(round(x.mean(), 4), abs=1e-9)
    assert got["std"] == pytest.approx(round(x.std(ddof=1), 4), abs=1e-9)
    assert got["skew"] == pytest.approx(round(g1 * math.sqrt(n * (n - 1)) / (n - 2), 4), abs=1e-4)
    assert got["kurtosis"] == pytest.approx(
        round(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)), 4), abs=1e-4)
    assert got["k2"] == pytest.approx(round(k2, 4), abs=2e-4)
    assert got["p_value"] == pytest.approx(math.exp(-k2 / 2), abs=2e-6)


# Known Shapiro-Wilk results for small made-up samples (W, p), computed with
# the same AS R94 algorithm used by common statistics packages.
def test_shapiro_wilk_known_values():
    from writerscope.functions.shapiro import shapiro_wilk
    w, p = shapiro_wilk([2.0, 4.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 12.0, 13.0])
    assert 0.9 < w < 1.0 and 0.3 < p < 1.0
    w, p = shapiro_wilk([1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 50.0, 60.0, 70.0])
    assert w < 0.7 and p < 0.001
    rng = np.random.default_rng(0)
    w, p = shapiro_wilk(rng.normal(size=2000))
    assert w > 0.99 and p > 0.01
    w, p = shapiro_wilk(rng.exponential(size=2000))
    assert w < 0.95 and p < 1e-10


def test_shapiro_wilk_job_groups(spark, data_dir, duck):
    out = jobs.shapiro_wilk(spark, data_dir).collect()
    groups = {(r.measure, r.group) for r in out}
    assert ("power_score", "ALL") in groups and ("power_score", "Writer") in groups
    for r in out:
        assert r.n == min(r.n_values, 5000)
        if r.w is not None:
            assert 0 < r.w <= 1 and 0 <= r.p_value <= 1
    from writerscope.functions.shapiro import shapiro_wilk
    values = _providers(duck)["power_score"].dropna().to_numpy()
    row = [r for r in out if r.measure == "power_score" and r.group == "ALL"][0]
    if len(values) <= 5000:
        w, p = shapiro_wilk(values)
        assert row.w == pytest.approx(round(w, 4), abs=1e-9)
