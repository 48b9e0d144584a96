"""Column expressions of the regression flow: cleaning, label, split, inverse and clip.

All are built-in Spark expressions, so they stay inside whole-stage code generation
and push down to the scan where Spark can push them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.spec import CATALOGUE, ModelSpec


def present(c: str | Column) -> Column:
    """Non-null and, for floating columns, not NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def year_after(spec: ModelSpec = CATALOGUE) -> Column:
    """The year threshold: strictly above ``min_year_exclusive``; a null year fails it.

    ``NaN > t`` is true in Spark, so a NaN year passes this step and ``all_present`` removes it.
    """
    return F.col(spec.year_col) > F.lit(spec.min_year_exclusive)


def all_present(spec: ModelSpec = CATALOGUE) -> Column:
    return reduce(lambda a, b: a & b, [present(c) for c in spec.model_columns])


def is_clean(spec: ModelSpec = CATALOGUE) -> Column:
    """A row is clean when its year passes the threshold and every model column is present.

    Never null: a null column makes its presence test false, so the conjunction is false.
    Kept as a plain conjunction so the year bound and null checks reach the Parquet scan.
    """
    return all_present(spec) & year_after(spec)


def rejection_reason(spec: ModelSpec = CATALOGUE) -> Column:
    """The first cleaning rule that drops a row, or null for a clean row."""
    y = F.col(spec.year_col)
    rules = [(~present(y), f"{spec.year_col} missing"),
             (~year_after(spec), f"{spec.year_col} not after {spec.min_year_exclusive}")]
    rules += [(~present(c), f"{c} missing") for c in spec.model_columns if c != spec.year_col]
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def trimmed(column: str) -> Column:
    """A text column without surrounding white space of any kind."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def log_target(c: str | Column) -> Column:
    """ln(x + 1): -infinity at x = -1, null below -1, infinity for infinite x."""
    x = F.col(c) if isinstance(c, str) else c
    return (
        F.when(x == -1.0, F.lit(float("-inf")))
        .when(x < -1.0, F.lit(None).cast("double"))
        .otherwise(F.log1p(x))
    )


def inverse_log(c: str | Column) -> Column:
    """e^x - 1, the inverse of ``log_target``, with no bias correction."""
    x = F.col(c) if isinstance(c, str) else c
    return F.expm1(x)


def clip_negative(c: str | Column, floor: float = 0.0) -> Column:
    """Negative values become ``floor``; null and NaN pass through unchanged."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x < F.lit(floor), F.lit(floor)).otherwise(x)


def split_bucket(spec: ModelSpec = CATALOGUE) -> Column:
    """md5 bucket of the text '<seed>:<key1>:<key2>...': first 8 hex digits as a number, mod buckets.

    It depends only on the row's key, so it is the same under any partitioning, order or retry.
    """
    text = F.concat_ws(":", F.lit(str(spec.seed)), *[F.col(k).cast("string") for k in spec.key])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(spec.buckets)).cast("int")


def is_test(spec: ModelSpec = CATALOGUE, bucket: Column | None = None) -> Column:
    b = split_bucket(spec) if bucket is None else bucket
    return b >= F.lit(spec.train_buckets)
