"""Shapiro-Wilk W and p-value (Royston 1992, 1995; algorithm AS R94).

Used per group on at most 5,000 values inside ``applyInPandas``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from writerscope.functions.shipping import ship_with_tasks

_NORMAL = NormalDist()

#: Polynomial coefficients of AS R94 (constant term first).
C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
C6 = (-0.4803, -0.082676, 0.0030302)
G = (-2.273, 0.459)


def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_wilk(values) -> tuple:
    """(W, p) for 3 <= n <= 5000 values; (None, None) otherwise or when the
    values are all equal."""
    x = np.sort(np.asarray(values, dtype=np.float64))
    n = len(x)
    if n < 3 or n > 5000:
        return None, None
    ssq = float(((x - x.mean()) ** 2).sum())
    if ssq <= 0:
        return None, None
    half = n // 2
    if n == 3:
        a = np.array([math.sqrt(0.5)])
    else:
        m = np.array([_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)])
        summ2 = 2.0 * float((m ** 2).sum())
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(C1, rsn) - m[0] / ssumm2
        a = np.empty(half)
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(C2, rsn)
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2 - 2.0 * m[1] ** 2) / (1.0 - 2.0 * a1 ** 2 - 2.0 * a2 ** 2))
            a[1] = a2
            start = 2
        else:
            fac = math.sqrt((summ2 - 2.0 * m[0] ** 2) / (1.0 - 2.0 * a1 ** 2))
            start = 1
        a[0] = a1
        a[start:] = -m[start:] / fac
    diffs = x[::-1][:half] - x[:half]
    w = min(1.0, float((a * diffs).sum()) ** 2 / ssq)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3.0))
        return w, min(1.0, p)
    y = math.log1p(-w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu, sigma = _poly(C3, n), math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        mu, sigma = _poly(C5, ln), math.exp(_poly(C6, ln))
    if y == -math.inf:
        return w, 1.0
    return w, 1.0 - _NORMAL.cdf((y - mu) / sigma)


ship_with_tasks(__name__)
