"""Ordinary least squares as a two-step distributed job: moments, then a small solve.

Step 1 is one aggregation over the rows (partial aggregates per task, merged after the
shuffle): count, means, population covariances between features and with the label. Spark's
covariance aggregates use a streaming update that stays accurate for features such as years
around 2000, where raw sums of squares would lose digits.

Step 2 solves the k x k normal equations of the centred data for each group. The moments
table has one row per group (one row for a catalogue-wide fit), so the solve is a
``mapInPandas`` over small batches; only model-sized rows ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.session import ship_package

# Smallest eigenvalue of the feature correlation matrix below which the training
# vectors (1, x1, ..., xk) are taken to span fewer than k + 1 dimensions.
SINGULAR_TOLERANCE = 1e-9

REASON_NO_ROWS = "no training rows"
REASON_BAD_LABEL = "invalid label"
REASON_SINGULAR = "singular fit"


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def moment_columns(features: list[str], label: str, where: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregate expressions for the fit; rows where ``where`` is false are ignored.

    ``prefix`` goes before their names, so that one aggregation can hold the moments of several sets of rows.
    """

    def on(c: str) -> Column:
        return F.col(c) if where is None else F.when(where, F.col(c))

    cond = F.lit(True) if where is None else where
    y = F.col(label)
    bad = cond & (y.isNull() | y.isin(float("inf"), float("-inf")))
    aggs = [
        F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(prefix + "n"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias(prefix + "bad_labels"),
        F.avg(on(label)).alias(prefix + "m_y"),
        F.var_pop(on(label)).alias(prefix + "v_y"),
    ]
    aggs += [F.avg(on(f)).alias(prefix + f"m_{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(on(features[i]), on(features[j])).alias(prefix + f"c_{i}_{j}") for i, j in _pairs(len(features))]
    aggs += [F.covar_pop(on(f), on(label)).alias(prefix + f"cy_{i}") for i, f in enumerate(features)]
    return aggs


def coefficient_schema(by: list[T.StructField], features: list[str]) -> T.StructType:
    fields = list(by) + [
        T.StructField("n", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("label_mean", T.DoubleType()),
        T.StructField("label_var", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
    fields += [T.StructField(f"coef_{f}", T.DoubleType()) for f in features]
    fields += [T.StructField(f"mean_{f}", T.DoubleType()) for f in features]
    return T.StructType(fields)


#: Merging partial variances of a constant feature leaves rounding noise up to about this share
#: of its squared mean.
ROUNDING = 1e-22


def solve_moments_batch(pdf: pd.DataFrame, by: list[str], features: list[str], ridge: float = 0.0, unique: bool = True) -> pd.DataFrame:
    """Solve the normal equations for every row of a moments batch.

    With ``ridge`` > 0 the objective is mean squared residual / 2 + ridge / 2 * |b|^2 on the
    given features (the intercept is not penalised), i.e. (C + ridge I) b = c.
    That always has one answer. Without a penalty, rows whose features depend on each other have
    many; they fail, or with ``unique`` off get the one of least norm on the standardized scale
    (all of them fit alike).
    """
    k = len(features)
    rows = len(pdf)
    cov = np.zeros((rows, k, k))
    for i, j in _pairs(k):
        v = pdf[f"c_{i}_{j}"].to_numpy(dtype=float, na_value=np.nan)
        cov[:, i, j] = v
        cov[:, j, i] = v
    cy = np.stack([pdf[f"cy_{i}"].to_numpy(dtype=float, na_value=np.nan) for i in range(k)], axis=1) if rows else np.zeros((0, k))
    means = np.stack([pdf[f"m_{i}"].to_numpy(dtype=float, na_value=np.nan) for i in range(k)], axis=1) if rows else np.zeros((0, k))
    m_y = pdf["m_y"].to_numpy(dtype=float, na_value=np.nan)
    n = pdf["n"].to_numpy(dtype=float, na_value=0.0)
    bad = pdf["bad_labels"].to_numpy(dtype=float, na_value=0.0)

    status = np.array(["ok"] * rows, dtype=object)
    reason = np.array([None] * rows, dtype=object)
    coef = np.full((rows, k), np.nan)
    intercept = np.full(rows, np.nan)

    no_rows = n <= 0
    bad_label = ~no_rows & (bad > 0)
    finite = np.isfinite(cov).all(axis=(1, 2)) & np.isfinite(cy).all(axis=1) & np.isfinite(means).all(axis=1)
    diag = np.diagonal(cov, axis1=1, axis2=2)
    varies = diag > ROUNDING * means**2
    usable = ~no_rows & ~bad_label & finite
    singular = ~no_rows & ~bad_label
    spread = np.where(varies, np.sqrt(np.where(varies, diag, 1.0)), np.inf)
    corr = np.where(usable[:, None, None], cov, 0.0) / (spread[:, :, None] * spread[:, None, :])
    full_rank = usable & varies.all(axis=1) & (n > k)
    if rows:
        full_rank &= np.linalg.eigvalsh(corr)[:, 0] > SINGULAR_TOLERANCE
    solved = usable if ridge > 0 else full_rank
    coef[solved] = np.linalg.solve(cov[solved] + ridge * np.eye(k), cy[solved][:, :, None])[:, :, 0]
    if ridge == 0 and not unique:
        rest = usable & ~full_rank
        inverse = np.linalg.pinv(corr[rest], rcond=SINGULAR_TOLERANCE, hermitian=True)
        coef[rest] = np.einsum("nij,nj->ni", inverse, cy[rest] / spread[rest]) / spread[rest]
        solved = usable
    intercept[solved] = m_y[solved] - np.einsum("ij,ij->i", coef[solved], means[solved])
    singular &= ~solved
    status[no_rows | bad_label | singular] = "failed"
    reason[singular] = REASON_SINGULAR
    reason[bad_label] = REASON_BAD_LABEL
    reason[no_rows] = REASON_NO_ROWS

    out = pdf[by].copy() if by else pd.DataFrame(index=range(rows))
    out["n"] = pdf["n"].astype("int64").to_numpy()
    out["status"] = status
    out["reason"] = reason
    out["label_mean"] = m_y
    out["label_var"] = pdf["v_y"].to_numpy(dtype=float, na_value=np.nan)
    out["intercept"] = intercept
    for i, f in enumerate(features):
        out[f"coef_{f}"] = coef[:, i]
    for i, f in enumerate(features):
        out[f"mean_{f}"] = means[:, i]
    return out


def fit_groups(
    df: DataFrame,
    features: list[str],
    label: str,
    by: list[str] | None = None,
    where: Column | None = None,
    ridge: float = 0.0,
    unique: bool = True,
) -> DataFrame:
    """One least-squares fit per group of ``by`` (or one for the whole table).

    Returns one row per group with n, status ('ok' or 'failed'), reason, the intercept,
    ``coef_<feature>`` and ``mean_<feature>``. Groups are aggregated map-side first, so a group
    holding a third of all rows costs one partial aggregate per task, not one hot task.
    """
    by = list(by or [])
    aggs = moment_columns(features, label, where)
    ship_package(df.sparkSession)
    moments = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    by_fields = [df.schema[c] for c in by]
    schema = coefficient_schema(by_fields, features)

    def solve(batches):
        for pdf in batches:
            yield solve_moments_batch(pdf, by, features, ridge, unique)

    return moments.mapInPandas(solve, schema)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model on raw features: intercept + sum(coef * x)."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    means: tuple[float, ...]
    n: int
    label_mean: float
    label_var: float

    def predict(self, prefix: str = "") -> Column:
        """Column expression of the fitted value; the parameters travel as literals."""
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(prefix + f)
        return expr


def fit_linear_model(
    df: DataFrame,
    features: list[str],
    label: str,
    target: str,
    where: Column | None = None,
    ridge: float = 0.0,
    unique: bool = True,
) -> LinearModel:
    """Fit one model over ``df`` (rows where ``where`` holds) and bring its parameters to the driver.

    Raises ValueError naming ``target`` when a training label is null or infinite, and
    ValueError('singular fit') when the training vectors do not determine the coefficients
    (unless ``unique`` is off, for callers that only need fitted values).
    """
    row = fit_groups(df, features, label, where=where, ridge=ridge, unique=unique).first()
    if row is None or row["n"] == 0:
        raise ValueError("no training rows")
    if row["reason"] == REASON_BAD_LABEL:
        raise ValueError(
            f"column '{target}': a training label ln({target} + 1) is null or infinite "
            f"({target} <= -1 or infinite)"
        )
    if row["reason"] == REASON_SINGULAR:
        raise ValueError("singular fit: the training rows do not determine the coefficients")
    return LinearModel(
        features=tuple(features),
        intercept=float(row["intercept"]),
        coefficients=tuple(float(row[f"coef_{f}"]) for f in features),
        means=tuple(float(row[f"mean_{f}"]) for f in features),
        n=int(row["n"]),
        label_mean=float(row["label_mean"]),
        label_var=float(row["label_var"]),
    )


def predict_with(coef_prefix: str, features: list[str]) -> Column:
    """Fitted value from coefficient columns joined beside the feature columns."""
    expr = F.col(f"{coef_prefix}intercept")
    for f in features:
        expr = expr + F.col(f"{coef_prefix}coef_{f}") * F.col(f)
    return expr


def squared_error(intercept: Column, slopes: list[Column], prefix: str = "") -> Column:
    """Mean squared residual of a linear model over the rows whose ``moment_columns`` stand beside it.

    It is the variance of the residuals plus their squared mean, so the rows needn't be read again. Rounding leaves
    about 1e-16 of the label's variance; measure fits that may be exact on the rows themselves.
    """

    def m(name: str) -> Column:
        return F.col(prefix + name)

    off, spread = m("m_y") - intercept, m("v_y")
    for i, b in enumerate(slopes):
        off, spread = off - b * m(f"m_{i}"), spread - 2 * b * m(f"cy_{i}")
    for i, j in _pairs(len(slopes)):
        spread = spread + (1 if i == j else 2) * slopes[i] * slopes[j] * m(f"c_{i}_{j}")
    return F.when(spread > 0, spread).when(spread.isNotNull(), 0.0) + off * off
