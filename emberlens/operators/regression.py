"""Correlation and least-squares fits over daily statistics.

Every statistic is a distributed aggregation: the data reduce to means and
centred cross-products in one pass.  Only the k x k normal equations of the
fitted model (k features) are solved in Python, on the single aggregated
row, through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.operators.one_row import with_one_row

CORRELATION_VARIABLES = ("fire_count", "total_frp", "avg_frp", "pollution_index")
MODEL_FEATURES = ("fire_count", "total_frp", "max_frp")
MODEL_LABEL = "pollution_index"


def _pearson(x: str, y: str) -> F.Column:
    """Pearson r over rows where both are non-null; NULL if undefined."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_matrix(days: DataFrame, cols: Sequence[str] = CORRELATION_VARIABLES) -> DataFrame:
    """All ordered pairs (var_x, var_y, r); symmetric, 1 on a defined diagonal."""
    cols = list(cols)
    aggs = [_pearson(a, b).alias(f"{a}|{b}") for a, b in combinations(cols, 2)]
    aggs += [F.var_pop(c).alias(f"{c}|var") for c in cols]
    one = days.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            if a == b:
                r = F.when(F.col(f"`{a}|var`") > 0, F.lit(1.0))
            else:
                key = f"{a}|{b}" if cols.index(a) < cols.index(b) else f"{b}|{a}"
                r = F.col(f"`{key}`")
            entries.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                                    r.cast("double").alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def model_rows(days: DataFrame, features: Sequence[str] = MODEL_FEATURES,
               label: str = MODEL_LABEL) -> DataFrame:
    """Days with every feature and the label present."""
    cond = F.lit(True)
    for c in list(features) + [label]:
        cond = cond & F.col(c).isNotNull()
    return days.where(cond)


def _moments(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    cols = list(features) + [label]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.covar_pop(a, b).alias(f"c_{i}_{j}"))
    return rows.agg(*aggs)


def fit_linear_model(days: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                     label: str = MODEL_LABEL) -> DataFrame:
    """Ordinary least squares with intercept.

    Returns one row: ``intercept``, ``coef_<feature>`` per feature, ``n_rows``.
    A second pass fits what the first one left over and corrects it, so that
    features of very different size keep their coefficients.
    """
    rows = model_rows(days, features, label)
    first = _solve(rows, features, label)
    names = ["intercept", *[f"coef_{f}" for f in features]]
    fitted = F.col("intercept")
    for f in features:
        fitted = fitted + F.col(f"coef_{f}") * F.col(f)
    left = with_one_row(rows, first.drop("n_rows")).withColumn("_left", F.col(label) - fitted)
    second = _solve(left.select(*features, "_left"), features, "_left").withColumnsRenamed({c: f"_{c}" for c in names})
    return with_one_row(second, first.drop("n_rows")).select(
        *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0.0))).alias(c) for c in names], "n_rows")


def _solve(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One least-squares pass on centred moments, with every feature scaled to unit variance."""
    features = list(features)
    k = len(features)
    moments = _moments(rows, features, label)
    out_cols = ["intercept"] + [f"coef_{f}" for f in features]
    schema = ", ".join(f"{c} double" for c in out_cols) + ", n_rows bigint"

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                n = int(r["n"])
                cov = np.empty((k + 1, k + 1))
                for i in range(k + 1):
                    for j in range(i, k + 1):
                        v = r[f"c_{i}_{j}"]
                        cov[i, j] = cov[j, i] = np.nan if v is None else float(v)
                means = np.array([np.nan if r[f"m_{i}"] is None else float(r[f"m_{i}"])
                                  for i in range(k + 1)])
                if n == 0 or np.isnan(cov).any():
                    rows.append([None] * (k + 1) + [n])
                    continue
                sxx, sxy = cov[:k, :k], cov[:k, k]
                scale = np.sqrt(np.diag(sxx))
                scale[scale == 0] = 1
                beta = np.linalg.lstsq(sxx / np.outer(scale, scale), sxy / scale, rcond=None)[0] / scale
                intercept = means[k] - float(beta @ means[:k])
                rows.append([intercept, *map(float, beta), n])
            yield pd.DataFrame(rows, columns=out_cols + ["n_rows"])

    return moments.mapInPandas(solve, schema)


def predict_linear(days: DataFrame, coefs: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                   label: str = MODEL_LABEL) -> DataFrame:
    """Fitted value and residual for each day used by the model."""
    rows = model_rows(days, features, label)
    pred = F.col("intercept")
    for f in features:
        pred = pred + F.col(f"coef_{f}") * F.col(f)
    scored = with_one_row(rows, coefs.drop("n_rows")).withColumn("predicted", pred)
    return scored.select("acq_date", label, "predicted",
                         (F.col(label) - F.col("predicted")).alias("residual"))


def regression_metrics(scored: DataFrame, label: str = MODEL_LABEL) -> DataFrame:
    """In-sample R² and RMSE (divisor n)."""
    r = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("residual") * F.col("residual")).alias("sse"),
                   (F.var_pop(label) * F.count(F.lit(1))).alias("sst"))
    return r.select("n", (F.lit(1.0) - F.try_divide("sse", F.when(F.col("sst") > 0, F.col("sst"))))
                    .alias("r2"),
                    F.sqrt(F.try_divide("sse", "n")).alias("rmse"))


def trend_line(days: DataFrame, x: str = "fire_count", y: str = "pollution_index") -> DataFrame:
    """Least-squares line ``y = intercept + slope * x``; NULL when x is constant."""
    rows = days.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = rows.agg(F.covar_pop(y, x).alias("cxy"), F.var_pop(x).alias("vx"),
                 F.avg(x).alias("mx"), F.avg(y).alias("my"), F.count(F.lit(1)).alias("n_rows"))
    slope = F.try_divide("cxy", F.when(F.col("vx") > 0, F.col("vx")))
    return r.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    "n_rows")
