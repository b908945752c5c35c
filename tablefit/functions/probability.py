"""Scalar probability helpers for regression inference (Student t, F, chi-square, normality).

These run on the driver over a few summary numbers of a fitted model, never per row.
"""

from __future__ import annotations

import math


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)), the fraction in the incomplete beta function.

    Evaluated from the last of a number of terms backwards; the number doubles until the value stands.
    """

    def term(j: int) -> float:
        m, odd = divmod(j, 2)
        top = -(a + m) * (a + b + m) if odd else m * (b - m)
        return top * x / ((a + j - 1) * (a + j))

    terms, before = 16, math.inf
    while True:
        value = 1.0
        for j in range(terms, 0, -1):
            value = 1.0 + term(j) / value
        if abs(value - before) <= 1e-15 * abs(value) or terms >= 1 << 20:
            return 1.0 / value
        terms, before = 2 * terms, value


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(prob: float, df: float) -> float:
    """Inverse CDF of Student's t, for prob in (0.5, 1), by bisection on the two-sided tail."""
    tail = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > tail:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-14 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_2df_p(stat: float) -> float:
    """Upper tail of chi-square with two degrees of freedom."""
    return math.exp(-stat / 2.0)


def normality_scores(skew: float, kurt: float, n: float) -> tuple[float, float]:
    """How far a sample's skewness and kurtosis lie from a normal sample's, each as a standard normal score.

    Skewness follows D'Agostino (1970), who fits Johnson's S_U curve to its
    variance and fourth moment; kurtosis follows Anscombe and Glynn (1983), who
    fit the reciprocal of a chi-square variable to its first three moments.
    """
    fourth = 3 * (n + 1) * (n + 3) * (n * n + 27 * n - 70) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w = math.sqrt(2 * fourth - 2) - 1
    scaled = skew / math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    by_skew = math.asinh(scaled * math.sqrt((w - 1) / 2)) * math.sqrt(2 / math.log(w))

    expected, spread = 3 - 6 / (n + 1), math.sqrt(24 * n * (n - 2) * (n - 3) / (n + 3) / (n + 5)) / (n + 1)
    third = math.sqrt(6 * (n + 3) * (n + 5) / n / (n - 2) / (n - 3)) * 6 * (n * n - 5 * n + 2) / (n + 7) / (n + 9)
    freedom = 6 + 8 / third * (2 / third + math.hypot(1, 2 / third))
    ratio = (1 - 2 / freedom) / (1 + (kurt - expected) / spread * math.sqrt(2 / (freedom - 4)))
    unit = 2 / (9 * freedom)
    return by_skew, (1 - unit - math.cbrt(ratio)) / math.sqrt(unit)


def omnibus(skew: float, kurt: float, n: float) -> float | None:
    """D'Agostino and Pearson's K^2 normality statistic; None for fewer than 8 values."""
    return sum(score**2 for score in normality_scores(skew, kurt, n)) if n >= 8 else None
