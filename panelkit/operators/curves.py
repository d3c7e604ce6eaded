"""Small numeric helpers for curve models (run inside tasks, one series at a time)."""

from __future__ import annotations

import math

import numpy as np


def logistic_fit(days: np.ndarray, totals: np.ndarray, grid: int = 60, max_ratio: float = 20.0):
    """Least-squares logistic curve ``K / (1 + exp(-r (t - t0)))`` through cumulative totals.

    For each capacity ``K`` on a geometric grid above the largest total the
    curve is linear in ``ln(K / C - 1)``; the start with the smallest
    squared error on the original scale is then refined by
    Levenberg-Marquardt steps on that error.  Returns (K, r, t0, rmse) or
    None when the series has fewer than three positive points or never
    grows.
    """
    ok = ~np.isnan(totals)
    t, c = days[ok].astype(float), totals[ok].astype(float)
    if len(c) < 3 or c.max() <= 0:
        return None
    best = None
    for ratio in np.geomspace(1.01, max_ratio, grid):
        k = c.max() * ratio
        m = (c > 0) & (c < k)
        if m.sum() < 3:
            continue
        slope, intercept = np.polyfit(t[m], np.log(k / c[m] - 1.0), 1)
        r = -slope
        if r <= 0:
            continue
        t0 = intercept / r
        pred = k / (1.0 + np.exp(np.clip(-r * (t - t0), -700, 700)))
        sse = float(((pred - c) ** 2).sum())
        if best is None or sse < best[0]:
            best = (sse, k, r, t0)
    if best is None:
        return None
    sse, k, r, t0 = _refine(t, c, *best)
    return k, r, t0, math.sqrt(sse / len(c))


def _logistic(t, k, r, t0):
    e = np.exp(np.clip(-r * (t - t0), -700, 700))
    return k / (1.0 + e), e


def _refine(t, c, sse, k, r, t0, iterations: int = 100):
    """Levenberg-Marquardt steps on the squared error of the original scale."""
    damping = 1e-3
    for _ in range(iterations):
        pred, e = _logistic(t, k, r, t0)
        d = (1.0 + e) ** 2
        jac = np.column_stack([1.0 / (1.0 + e), k * (t - t0) * e / d, -k * r * e / d])
        resid = c - pred
        a = jac.T @ jac
        g = jac.T @ resid
        try:
            step = np.linalg.solve(a + damping * np.diag(np.diag(a) + 1e-12), g)
        except np.linalg.LinAlgError:
            break
        nk, nr, nt0 = k + step[0], r + step[1], t0 + step[2]
        if nk <= 0 or nr <= 0:
            damping *= 10
            continue
        new_sse = float(((c - _logistic(t, nk, nr, nt0)[0]) ** 2).sum())
        if new_sse < sse:
            improvement = sse - new_sse
            sse, k, r, t0 = new_sse, nk, nr, nt0
            damping = max(damping / 10, 1e-12)
            if improvement <= 1e-12 * max(sse, 1.0):
                break
        else:
            damping *= 10
            if damping > 1e12:
                break
    return sse, k, r, t0


def discretized_gamma(mean: float, sd: float, days: int) -> list[float]:
    """Probabilities of a gamma-distributed interval falling on day 1..``days`` (renormalised).

    Day k takes the mass of (k - 0.5, k + 0.5]; the CDF is integrated with
    the trapezoid rule on a fine grid.
    """
    shape = (mean / sd) ** 2
    scale = sd * sd / mean
    log_norm = -math.lgamma(shape) - shape * math.log(scale)

    def pdf(x: float) -> float:
        if x <= 0:
            return 0.0
        return math.exp(log_norm + (shape - 1) * math.log(x) - x / scale)

    steps = 200
    mass = []
    for k in range(1, days + 1):
        lo, hi = max(k - 0.5, 0.0), k + 0.5
        xs = [lo + (hi - lo) * i / steps for i in range(steps + 1)]
        ys = [pdf(x) for x in xs]
        mass.append(sum((ys[i] + ys[i + 1]) / 2 for i in range(steps)) * (hi - lo) / steps)
    total = sum(mass)
    return [m / total for m in mass]
