"""A small parameter store for fitted linear models.

A fit is stored as one row per term (intercept, then each feature) with its raw coefficient
and the feature's scaling statistics, so a later job can score without refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.least_squares import LinearModel

SCHEMA = (
    "term string, position int, coefficient double, feature_mean double, feature_std double, "
    "train_rows bigint, label_mean double, label_var double"
)


def model_frame(spark: SparkSession, model: LinearModel, stats: dict | None = None) -> DataFrame:
    stats = stats or {}
    rows = [("intercept", 0, model.intercept, None, None, model.n, model.label_mean, model.label_var)]
    for i, (f, b) in enumerate(zip(model.features, model.coefficients), start=1):
        mean, std = stats.get(f, (None, None))
        rows.append((f, i, b, mean, std, model.n, model.label_mean, model.label_var))
    return spark.createDataFrame(rows, SCHEMA)


def save_model(spark: SparkSession, model: LinearModel, stats: dict | None, path: str) -> None:
    """Write the parameters to ``path``, replacing an earlier model there."""
    model_frame(spark, model, stats).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[LinearModel, dict]:
    """Read a stored model: the ``LinearModel`` and its {feature: (mean, std)} statistics."""
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    head, terms = rows[0], rows[1:]
    model = LinearModel(
        features=tuple(r["term"] for r in terms),
        intercept=head["coefficient"],
        coefficients=tuple(r["coefficient"] for r in terms),
        means=tuple(r["feature_mean"] for r in terms),
        n=head["train_rows"],
        label_mean=head["label_mean"],
        label_var=head["label_var"],
    )
    return model, {r["term"]: (r["feature_mean"], r["feature_std"]) for r in terms}
