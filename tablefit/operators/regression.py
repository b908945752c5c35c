"""Ordinary least squares on Spark: encoding, split, fit, inference, scoring and diagnostics.

The fit needs one pass over the rows, which reduces them to a triangular factor
(see ``factor``). Estimates, standard errors, simpler models and the fit that
keeps every feature all follow from that factor on the driver. Scoring is a
single projection; residual statistics are one more aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.functions import probability as pr
from tablefit.functions.text import log_positive, seeded_hash_unit
from tablefit.operators.factor import Factor, factors, independent_columns
from tablefit.operators.ordering import rank_within
from tablefit.session import cut_lineage

# Numeric features of the price model, in design order.
MODEL_NUMERIC = ["Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "Ageofcar", "Kilometers_Driven_log"]
# Category columns encoded as dummies, in design order.
MODEL_CATEGORIES = ["Location", "Fuel_Type", "Transmission", "Owner_Type", "Brand_Class"]
TARGET = "Price_log"


def model_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows usable by the model: both log columns present."""
    return clean.where(F.col("Price_log").isNotNull() & F.col("Kilometers_Driven_log").isNotNull())


def fold_label(key: Column, folds: int = 5, seed: int = 42) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, from the same seeded hash of its key as the split."""
    return (seeded_hash_unit(key, seed) % folds).cast("int")


def split_label(key: Column, test_fraction: float = 0.3, seed: int = 42) -> Column:
    """'Test' when the seeded MD5 hash of the key falls in the lowest ``test_fraction`` of its range."""
    return F.when(seeded_hash_unit(key, seed) < F.lit(test_fraction * 2**32), "Test").otherwise("Train")


def assign_split(df: DataFrame, key: str = "s_no", test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    return df.withColumn("split", split_label(F.col(key), test_fraction, seed))


def category_levels(df: DataFrame, columns: Sequence[str] = MODEL_CATEGORIES) -> dict[str, list[str]]:
    """Sorted distinct values of each category column (code point order); the first is the baseline."""
    pairs = (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("kv"))
        .select("kv.*")
        .where(F.col("v").isNotNull())
        .distinct()
    )
    levels = {c: [] for c in columns}
    for r in pairs.toLocalIterator():
        levels[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in levels.items()}


def levels_table(df: DataFrame, columns: Sequence[str] = MODEL_CATEGORIES) -> DataFrame:
    """``category_levels`` as a table: column_name, level, level_index from 0, is_baseline."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])).alias("pair")
    levels = df.select(pairs).select("pair.*").where("level IS NOT NULL").distinct()
    index = (F.col("rank") - 1).cast("int")
    return rank_within(levels, ["column_name"], ["level"]).select("column_name", "level", index.alias("level_index"), (index == 0).alias("is_baseline"))


def levels_frame(spark: SparkSession, levels: dict[str, list[str]]) -> DataFrame:
    rows = [(c, v, i, i == 0) for c, vs in levels.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "column_name string, level string, level_index int, is_baseline boolean")


@dataclass
class Design:
    """Feature names in order (``const`` first) and the expression computing each."""

    names: list[str]
    exprs: list[Column]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.names)

    @property
    def numbers(self) -> int:
        """How many features come before the dummies, const among them."""
        return self.k - sum(len(values[1:]) for values in self.levels.values())


def build_design(levels: dict[str, list[str]], numeric: Sequence[str] = MODEL_NUMERIC) -> Design:
    names, exprs = ["const"], [F.lit(1.0)]
    for c in numeric:
        names.append(c)
        exprs.append(F.col(c).cast("double"))
    for c, values in levels.items():
        for v in values[1:]:
            names.append(f"{c}_{v}")
            exprs.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
    return Design(names, exprs, levels)


def design_wide(df: DataFrame, design: Design, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus one double column per feature, named f0, f1, ..."""
    return df.select(*keep, *[e.alias(f"f{i}") for i, e in enumerate(design.exprs)])


def _dummy_place(column: str, values: Sequence[str]) -> Column:
    """The place, from 1, of a row's level among those that have a dummy; 0 or NULL if it has none."""
    return F.array_position(F.array(*[F.lit(v) for v in values[1:]]), F.col(column)).cast("int")


def design_long(df: DataFrame, design: Design, keep: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``(*keep, feature, feature_index, value)``.

    A row carries its numbers and the places of the few dummies that are one,
    instead of an expression per level: code that grows with the levels soon
    gets too long for Java to compile.
    """
    ones, at = [], design.numbers
    for c, values in design.levels.items():
        if values[1:]:
            place = _dummy_place(c, values)
            ones.append(F.when(place > 0, place + F.lit(at - 1)))
            at += len(values) - 1
    index = F.col("feature_index")
    every = F.explode(F.array(*[F.lit(i) for i in range(design.k)])).alias("feature_index")
    row = df.select(*keep, F.array(*design.exprs[: design.numbers]).alias("_numbers"), F.array(*ones).cast("array<int>").alias("_ones"))
    dummy = F.coalesce(F.array_contains("_ones", index), F.lit(False)).cast("double")
    value = F.when(index < design.numbers, F.get("_numbers", index)).otherwise(dummy)
    name = F.get(F.array(*[F.lit(n) for n in design.names]), index)
    return row.select("*", every).select(*keep, name.alias("feature"), "feature_index", value.alias("value"))


@dataclass
class OlsFit:
    """A least-squares fit. ``estimate`` and ``std_error`` are None for dropped features.

    ``root`` times its transpose is the inverse of the kept features' cross-product
    matrix, and ``spread`` writes every feature as a combination of the kept ones.
    """

    names: list[str]
    kept: list[bool]
    estimate: list[float | None]
    std_error: list[float | None]
    n: int
    k: int
    ssr: float
    sst: float
    t_crit: float
    condition_number: float = float("nan")
    root: np.ndarray = field(repr=False, default=None)
    spread: np.ndarray = field(repr=False, default=None)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def variance(self) -> float:
        """The residual variance; NaN when the features explain every row."""
        return self.ssr / self.df_resid if self.df_resid > 0 else float("nan")

    def coefficients(self) -> list[tuple[str, float]]:
        """(feature name, estimate) for kept features, const first."""
        return [(n, e) for n, kp, e in zip(self.names, self.kept, self.estimate) if kp]


def fit_factor(factor: Factor, names: Sequence[str]) -> OlsFit:
    """Least squares of a factor's last column on the others, called ``names`` (const first).

    Constant features and those that earlier ones determine are dropped.
    """
    k = len(names)
    kept, basis = independent_columns(factor, k)
    inside = basis.T @ factor.r  # every column in terms of the basis
    triangle, target = np.triu(inside[:, kept]), factor.r[:, k]
    # The factor measures columns from a shift; in their own units they gain a multiple of the ones.
    own_units = np.eye(len(kept))
    own_units[0, 1:] = factor.shift[kept[1:]]
    root = np.linalg.solve(own_units, np.linalg.inv(triangle))
    spread = np.linalg.solve(triangle, inside[:, :k])
    spread = np.linalg.solve(own_units, spread + np.outer(spread[:, 0], [0.0, *factor.shift[1:k]]))
    beta = root @ inside[:, k]
    beta[0] += factor.shift[k]
    residual = target - basis @ inside[:, k]
    ssr, df_resid = float(residual @ residual), factor.rows - len(kept)
    singular = np.linalg.svd(triangle @ own_units, compute_uv=False)
    fit = OlsFit(
        names=list(names), kept=[i in set(kept) for i in range(k)], estimate=[None] * k, std_error=[None] * k, n=factor.rows, k=len(kept),
        ssr=ssr, sst=float(target @ target - (basis[:, 0] @ target) ** 2), t_crit=pr.t_quantile(0.975, df_resid) if df_resid > 0 else float("nan"),
        condition_number=float(singular[0] / singular[-1]), root=root, spread=spread,
    )
    errors = np.sqrt(fit.variance) * np.linalg.norm(root, axis=1)
    for i, b, error in zip(kept, beta, errors):
        fit.estimate[i], fit.std_error[i] = float(b), float(error) if df_resid > 0 else None
    return fit


def fit_ols(train: DataFrame, design: Design, target: str = TARGET) -> OlsFit:
    """Least squares with intercept over the training rows that have a target, after dropping constant and aliased features."""
    return fit_factor(design_factors(train, design, target)[0], design.names)


def design_factors(rows: DataFrame, design: Design, target: str = TARGET, fold: str | None = None) -> dict[int, Factor]:
    """The factor of the design and the target per value of ``fold``, over the rows that have a target."""
    numbers = {f"f{i}": design.exprs[i] for i in range(1, design.numbers)}
    coded = {c: values for c, values in design.levels.items() if values[1:]}
    places = {f"place{i}": F.coalesce(_dummy_place(c, values), F.lit(0)) for i, (c, values) in enumerate(coded.items())}
    dummies = dict(zip(places, (len(values) - 1 for values in coded.values())))
    features = [e.alias(name) for name, e in (numbers | places).items()]
    short = rows.where(F.col(target).isNotNull()).select(*features, target, *([fold] if fold else []))
    return factors(short, [*numbers, *places, target], fold, dummies)


def fits_without_fold(rows: DataFrame, design: Design, fold: str, target: str = TARGET) -> dict[int, OlsFit]:
    """For every value of ``fold``, the fit on all other rows; the rows are read once. A single fold has no fit."""
    found = design_factors(rows, design, target, fold)
    others = {k: [f for other, f in found.items() if other != k] for k in found}
    return {k: fit_factor(reduce(Factor.__add__, parts), design.names) for k, parts in others.items() if parts}


def minimum_norm(fit: OlsFit) -> tuple[np.ndarray, np.ndarray]:
    """Estimates and standard errors of all features if none is dropped.

    Of the coefficients with the smallest residuals these have the smallest
    norm: features that depend on each other share their effect.
    """
    share = np.linalg.pinv(fit.spread)
    kept = np.array([e for e in fit.estimate if e is not None])
    return share @ kept, np.sqrt(fit.variance) * np.linalg.norm(share @ fit.root, axis=1)


def simplified(fit: OlsFit, level: float = 0.05) -> tuple[list[tuple[int, float]], dict[int, float]]:
    """Drop the least significant term until each p-value is at most ``level``.

    Returns the removed terms in order as (feature, p-value), and the last
    fit's estimates by feature. The intercept stays. Leaving a term out changes
    the rest of a fit in a known way, so the rows aren't read again.
    """
    terms = [i for i, kept in enumerate(fit.kept) if kept]
    beta, inverse, ssr = np.array([fit.estimate[i] for i in terms]), fit.root @ fit.root.T, fit.ssr
    removed = []
    while len(terms) > 1 and fit.n > len(terms):
        errors = np.sqrt(ssr / (fit.n - len(terms)) * np.diag(inverse))
        p_values = [pr.t_two_sided_p(b / e if e else math.inf, fit.n - len(terms)) for b, e in zip(beta[1:], errors[1:])]
        worst = max(range(1, len(terms)), key=lambda i: (p_values[i - 1], terms[i]))
        if not p_values[worst - 1] > level:
            break
        removed.append((terms[worst], float(p_values[worst - 1])))
        column, own = inverse[:, worst].copy(), inverse[worst, worst]
        ssr += beta[worst] ** 2 / own
        beta = np.delete(beta - column * beta[worst] / own, worst)
        inverse = np.delete(np.delete(inverse - np.outer(column, column) / own, worst, 0), worst, 1)
        terms.pop(worst)
    return removed, dict(zip(terms, beta.tolist()))


def prediction_spread(fit: OlsFit, design: Design) -> Column:
    """sqrt(1 + x'(X'X)^-1 x) of a row's features x: how much wider than the residuals its prediction spreads."""
    features = [e for e, kept in zip(design.exprs, fit.kept) if kept]
    root = fit.root

    @F.arrow_udf("double")
    def spread(*columns: pa.Array) -> pa.Array:
        table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
        return pa.array(np.sqrt(1.0 + ((table @ root) ** 2).sum(axis=1)))

    return spread(*features)


def prediction_expr(fit: OlsFit, design: Design) -> Column:
    """Intercept plus the kept features' estimates times their values, as one expression."""
    return weighted_sum(design, dict(fit.coefficients()))


def weighted_sum(design: Design, estimates: dict[str, float]) -> Column:
    """The estimates, by feature name, times the features' values; a category adds its level's estimate, found by place."""
    total = F.lit(float(estimates["const"]))
    for name, expr in zip(design.names[1 : design.numbers], design.exprs[1 : design.numbers]):
        if name in estimates:
            total = total + F.lit(float(estimates[name])) * expr
    for c, values in design.levels.items():
        if any(f"{c}_{v}" in estimates for v in values[1:]):
            added = F.array(F.lit(0.0), *[F.lit(float(estimates.get(f"{c}_{v}", 0.0))) for v in values[1:]])
            total = total + F.coalesce(F.get(added, _dummy_place(c, values)), F.lit(0.0))
    return total


def coefficient_table(spark: SparkSession, fit: OlsFit) -> DataFrame:
    rows = []
    for i, name in enumerate(fit.names):
        term = "Intercept" if i == 0 else name
        if not fit.kept[i]:
            rows.append((term, i, True, None, None, None, None, None, None))
            continue
        est, se = fit.estimate[i], fit.std_error[i]
        t = est / se if se else None
        p = pr.t_two_sided_p(t, fit.df_resid) if t is not None else None
        half = fit.t_crit * se if se is not None else None
        rows.append((term, i, False, est, se, t, p, est - half if half is not None else None, est + half if half is not None else None))
    return spark.createDataFrame(
        rows,
        "term string, term_index int, dropped boolean, estimate double, std_error double, t_value double, "
        "p_value double, ci_low double, ci_high double",
    )


def fit_summary(spark: SparkSession, fit: OlsFit) -> DataFrame:
    n, k, ssr, sst = fit.n, fit.k, fit.ssr, fit.sst
    r2 = 1.0 - ssr / sst if sst > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - k) if r2 is not None and n > k else None
    f = ((sst - ssr) / (k - 1)) / (ssr / (n - k)) if k > 1 and n > k and ssr > 0 else None
    fp = pr.f_upper_p(f, k - 1, n - k) if f is not None else None
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0) if ssr > 0 else None
    aic = 2 * k - 2 * ll if ll is not None else None
    bic = k * math.log(n) - 2 * ll if ll is not None else None
    return spark.createDataFrame(
        [(n, k - 1, n - k, r2, adj, f, fp, ll, aic, bic)],
        "n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_stat double, f_pvalue double, "
        "log_likelihood double, aic double, bic double",
    )


def consecutive_sq_diff(df: DataFrame, order_col: str, value_col: str, ranges: int | None = None) -> float:
    """Sum of squared differences of ``value_col`` between rows consecutive in ``order_col``.

    Rows are range-partitioned on the order, by default into as many ranges as a
    shuffle has partitions; each range sums its inner differences with ``lag``,
    and the few range boundaries are joined on the driver.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.select(order_col, value_col).repartitionByRange(ranges, order_col).withColumn("_r", F.spark_partition_id()))
    w = Window.partitionBy("_r").orderBy(order_col)
    inner = ranged.withColumn("_d", F.col(value_col) - F.lag(value_col).over(w))
    per_range = inner.groupBy("_r").agg(
        F.sum(F.col("_d") * F.col("_d")).alias("inner"),
        F.min_by(value_col, order_col).alias("first"),
        F.max_by(value_col, order_col).alias("last"),
    ).orderBy("_r").collect()
    total = 0.0
    prev_last = None
    for r in per_range:
        total += r["inner"] or 0.0
        if prev_last is not None:
            total += (r["first"] - prev_last) ** 2
        prev_last = r["last"]
    return total


def residual_diagnostics(spark: SparkSession, train_pred: DataFrame, fit: OlsFit, key: str = "s_no") -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, omnibus, Durbin-Watson and condition number of the training fit.

    ``train_pred`` holds ``key`` and the residual ``e``.
    """
    m = train_pred.agg(
        F.count("e").alias("n"), F.avg("e").alias("mean"),
    ).first()
    mean = m["mean"]
    cen = F.col("e") - F.lit(mean)
    mom = train_pred.agg(
        F.avg(cen * cen).alias("m2"), F.avg(cen * cen * cen).alias("m3"), F.avg(cen * cen * cen * cen).alias("m4"),
        F.sum(F.col("e") * F.col("e")).alias("ssr"),
    ).first()
    n = m["n"]
    skew = mom["m3"] / mom["m2"] ** 1.5
    kurt = mom["m4"] / mom["m2"] ** 2
    jb = n / 6.0 * (skew**2 + (kurt - 3.0) ** 2 / 4.0)
    omni = pr.omnibus(skew, kurt, n)
    dw = consecutive_sq_diff(train_pred, key, "e") / mom["ssr"]
    return spark.createDataFrame(
        [(skew, kurt, jb, pr.chi2_2df_p(jb), omni, pr.chi2_2df_p(omni) if omni is not None else None, dw, fit.condition_number)],
        "skew double, kurtosis double, jarque_bera double, jb_pvalue double, omnibus double, "
        "omnibus_pvalue double, durbin_watson double, condition_number double",
    )


def error_metrics(actual: str = "actual_price", predicted: str = "predicted_price") -> list[Column]:
    """RMSE, MAE and MAPE aggregates on the price scale."""
    e = F.col(actual) - F.col(predicted)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        F.avg(F.abs(e)).alias("MAE"),
        (F.lit(100.0) * F.avg(F.abs(e) / F.col(actual))).alias("MAPE"),
    ]


def override_columns(df: DataFrame, overrides: dict[str, Column]) -> DataFrame:
    """Replace columns by the given values and recompute the log distance."""
    out = df.withColumns(overrides)
    return out.withColumn("Kilometers_Driven_log", log_positive(F.col("Kilometers_Driven")))
