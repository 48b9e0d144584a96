"""The catalogue-wide log-mass model: clean, label, split, fit, score and evaluate.

The flow of every job here (the rows stay on the executors; only model parameters and
one-row summaries reach the driver):

    landings -> year > 1900 -> drop missing -> label ln(mass + 1) -> md5 split
             -> least squares on training rows -> fitted value p -> e^p - 1 -> clip at 0

The model is invariant to feature scaling, so it is fitted on raw features; standardized
coefficients are derived from the catalogue-wide feature statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.model_columns import (
    clip_negative,
    inverse_log,
    is_clean,
    log_target,
    present,
    rejection_reason,
    split_bucket,
    year_after,
)
from tabfit.operators.least_squares import LinearModel, fit_linear_model
from tabfit.operators.order_stats import lower_median
from tabfit.session import new_work_dir
from tabfit.sources.tables import read_table
from tabfit.spec import CATALOGUE, ModelSpec


def model_rows(df: DataFrame, spec: ModelSpec = CATALOGUE, keep: list[str] | None = None) -> DataFrame:
    """Clean rows with the label, split bucket and side (``is_test``).

    ``keep`` lists extra columns to carry along; by default only the key, the features and
    the target are kept, so the scan reads just those columns.
    """
    cols = list(dict.fromkeys([*spec.key, *spec.features, spec.target, *(keep or [])]))
    return (
        df.where(is_clean(spec))
        .select(*cols)
        .withColumn(spec.label, log_target(spec.target))
        .withColumn("bucket", split_bucket(spec))
        .withColumn("is_test", F.col("bucket") >= F.lit(spec.train_buckets))
    )


@dataclass
class CatalogueModel:
    """One fit of the log-mass model over a landings table.

    Features that depend on each other still give fitted values; with ``unique`` such a table is
    refused, as its coefficients have no single answer.
    """

    landings: DataFrame
    spec: ModelSpec = CATALOGUE
    unique: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        return model_rows(self.landings, self.spec)

    @cached_property
    def model(self) -> LinearModel:
        s = self.spec
        return fit_linear_model(self.rows, list(s.features), s.label, s.target, where=~F.col("is_test"), unique=self.unique)

    def prediction(self) -> Column:
        return self.model.predict()

    def scored(self, rows: DataFrame | None = None) -> DataFrame:
        """Rows with ``prediction``, ``predicted_mass`` and ``clipped_prediction``."""
        rows = self.rows if rows is None else rows
        return (
            rows.withColumn("prediction", self.prediction())
            .withColumn("predicted_mass", inverse_log("prediction"))
            .withColumn("clipped_prediction", clip_negative("predicted_mass", self.spec.clip_floor))
        )

    def report(self) -> DataFrame:
        """Held-out rows with the four inputs and the clipped mass estimate."""
        s = self.spec
        return self.scored(self.rows.where("is_test")).select(
            *s.key, *s.features, s.target, "clipped_prediction"
        )

    def training_fit(self) -> DataFrame:
        """One row: training RMSE and R^2 on the log scale (R^2 null when the label is constant)."""
        s = self.spec
        m = self.model
        resid = F.col(s.label) - self.prediction()
        dev = F.col(s.label) - F.lit(m.label_mean)
        return (
            self.rows.where(~F.col("is_test"))
            .agg(F.sum(resid * resid).alias("sse"), F.sum(dev * dev).alias("sst"), F.count(F.lit(1)).alias("n"))
            .select(
                F.sqrt(F.col("sse") / F.col("n")).alias("training_rmse"),
                F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("training_r2"),
            )
        )


def feature_statistics(rows: DataFrame, spec: ModelSpec = CATALOGUE) -> DataFrame:
    """Mean and sample standard deviation of each feature over ``rows`` (one row per feature)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(spec.features):
        aggs += [F.avg(f).alias(f"mean_{i}"), F.stddev_samp(f).alias(f"std_{i}")]
    wide = rows.agg(*aggs)
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"),
                 F.col(f"mean_{i}").alias("mean"), F.col(f"std_{i}").alias("std"))
        for i, f in enumerate(spec.features)
    ]
    return wide.select("n", F.inline(F.array(*entries))).select(
        "feature", F.col("feature_index").cast("int"), "n", "mean", "std"
    )


def scaling(rows: DataFrame, spec: ModelSpec = CATALOGUE) -> dict[str, tuple[float | None, float | None]]:
    """Feature statistics as a small driver-side dict {feature: (mean, std)}."""
    return {r["feature"]: (r["mean"], r["std"]) for r in feature_statistics(rows, spec).collect()}


def standardize(rows: DataFrame, stats: dict[str, tuple[float | None, float | None]], prefix: str = "z_") -> DataFrame:
    """(x - mean) / std per feature; 0 where std is 0 or null."""
    out = rows
    for f, (mean, std) in stats.items():
        if std is None or std == 0 or mean is None:
            out = out.withColumn(prefix + f, F.lit(0.0))
        else:
            out = out.withColumn(prefix + f, (F.col(f) - F.lit(mean)) / F.lit(std))
    return out


# ---------------------------------------------------------------------------------------------
# Named jobs over a data folder


def _landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landings")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped mass predictions for held-out catalogue rows, from one catalogue-wide fit."""
    return CatalogueModel(_landings(spark, data_dir)).report()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each cleaning stage and the training RMSE and R^2 of the catalogue model."""
    spec = CATALOGUE
    landings = _landings(spark, data_dir)
    cm = CatalogueModel(landings, spec)
    m = cm.model
    clean = is_clean(spec)
    test = clean & (split_bucket(spec) >= F.lit(spec.train_buckets))
    train = clean & ~test
    p = m.predict()
    y = log_target(spec.target)
    resid = y - p
    dev = y - F.lit(m.label_mean)

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return landings.agg(
        F.count(F.lit(1)).alias("rows_read"),
        count_if(F.coalesce(year_after(spec), F.lit(False))).alias("rows_after_year"),
        count_if(clean).alias("clean_rows"),
        count_if(train).alias("train_rows"),
        count_if(test).alias("test_rows"),
        count_if(test & (inverse_log(p) < 0)).alias("clipped_rows"),
        F.sum(F.when(train, resid * resid)).alias("_sse"),
        F.sum(F.when(train, dev * dev)).alias("_sst"),
    ).select(
        "rows_read", "rows_after_year", "clean_rows", "train_rows", "test_rows", "clipped_rows",
        F.sqrt(F.col("_sse") / F.col("train_rows")).alias("training_rmse"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("training_r2"),
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Twenty report rows, uncut, as a console preview shows them (any twenty rows)."""
    return regression_report(spark, data_dir).limit(n)


def clean_observations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned, labelled model table (replacing any previous version) and read it back."""
    spec = CATALOGUE
    path = path or new_work_dir(spark, "clean_observations")
    rows = model_rows(_landings(spark, data_dir), spec).drop("bucket", "is_test")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every landings row the cleaning drops, with the first rule that dropped it.

    All columns of each rejected row are written to the quarantine table; the returned frame
    is its key and reason.
    """
    spec = CATALOGUE
    path = path or new_work_dir(spark, "quarantine")
    rejected = _landings(spark, data_dir).withColumn("reason", rejection_reason(spec)).where(F.col("reason").isNotNull())
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("upload_id", "line_no", "record_id", "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: rows read, after the year rule, clean, train, test, zero mass, (0, 0) places."""
    spec = CATALOGUE
    clean = is_clean(spec)
    test = clean & (split_bucket(spec) >= F.lit(spec.train_buckets))

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return _landings(spark, data_dir).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        count_if(F.coalesce(year_after(spec), F.lit(False))).alias("after_year"),
        count_if(clean).alias("clean"),
        count_if(clean & ~test).alias("train"),
        count_if(test).alias("test"),
        count_if(clean & (F.col("mass") == 0)).alias("zero_mass"),
        count_if(clean & (F.col("reclat") == 0) & (F.col("reclong") == 0)).alias("placeholder_place"),
    )


def feature_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each model feature over all clean rows."""
    return feature_statistics(model_rows(_landings(spark, data_dir)))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its features centred and scaled by the catalogue-wide statistics."""
    spec = CATALOGUE
    rows = model_rows(_landings(spark, data_dir), spec)
    out = standardize(rows, scaling(rows, spec))
    return out.select(*spec.key, *[F.col("z_" + f) for f in spec.features])


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable md5 bucket and side of every clean row."""
    rows = model_rows(_landings(spark, data_dir))
    return rows.select(
        "upload_id", "line_no", "bucket",
        F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("side"),
    )


def coefficient_table(spark: SparkSession, cm: CatalogueModel) -> DataFrame:
    """Intercept and coefficients on raw and standardized scales, one row per term."""
    m = cm.model
    stats = scaling(cm.rows, cm.spec)
    scaled_intercept = m.intercept + sum(
        b * (stats[f][0] if stats[f][0] is not None else 0.0) for f, b in zip(m.features, m.coefficients)
    )
    rows = [("intercept", m.intercept, scaled_intercept)]
    for f, b in zip(m.features, m.coefficients):
        std = stats[f][1]
        rows.append((f, b, None if std is None else b * std))
    schema = "term string, raw_coefficient double, scaled_coefficient double"
    return spark.createDataFrame(rows, schema)


def model_coefficients(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the catalogue model, store its parameters for later scoring, and return them."""
    from tabfit.operators.model_store import save_model

    cm = CatalogueModel(_landings(spark, data_dir), unique=True)
    path = path or new_work_dir(spark, "model")
    save_model(spark, cm.model, scaling(cm.rows, cm.spec), path)
    return coefficient_table(spark, cm)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row error of the catalogue model on the log and the gram scale."""
    spec = CATALOGUE
    cm = CatalogueModel(_landings(spark, data_dir), spec)
    test = cm.scored(cm.rows.where("is_test")).withColumn("_r", F.col(spec.label) - F.col("prediction"))
    finite_mass = ~F.col(spec.target).isin(float("inf"), float("-inf"))
    test = test.withColumn("_g", F.when(finite_mass, F.col(spec.target) - F.col("clipped_prediction")))
    summary = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse_log"),
        F.avg(F.abs("_r")).alias("mae_log"),
        F.sum(F.col("_r") * F.col("_r")).alias("_sse"),
        (F.var_pop(spec.label) * F.count(spec.label)).alias("_sst"),
        F.sqrt(F.avg(F.col("_g") * F.col("_g"))).alias("rmse_grams"),
        F.lit(1).alias("_k"),
    )
    median = lower_median(test.withColumn("_k", F.lit(1)).withColumn("_a", F.abs("_g")), ["_k"], "_a", "median_abs_error_grams")
    return summary.join(median.drop("n"), "_k", "left").select(
        "test_rows", "rmse_log", "mae_log",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2_log"),
        "rmse_grams", "median_abs_error_grams",
    )


def mass_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose log mass lies more than three training RMSEs from the model's value."""
    spec = CATALOGUE
    cm = CatalogueModel(_landings(spark, data_dir), spec)
    s = cm.training_fit().first()["training_rmse"]
    rows = model_rows(cm.landings, spec, keep=["record_id"])
    finite = F.lit(True)
    for c in (spec.label, *spec.features):
        finite = finite & present(c) & ~F.col(c).cast("double").isin(float("inf"), float("-inf"))
    scored = rows.where(finite).withColumn("prediction", cm.prediction()).withColumn(
        "residual", F.col(spec.label) - F.col("prediction")
    )
    return scored.where(F.abs("residual") > F.lit(3 * s)).select(
        "upload_id", "line_no", "record_id", spec.target, "prediction", "residual",
        (F.col("residual") / F.lit(s)).alias("z"),
    )


__all__ = [
    "CatalogueModel",
    "model_rows",
    "feature_statistics",
    "standardize",
    "regression_report",
    "regression_metrics",
    "preview_rows",
    "clean_observations",
    "quarantine_rejected_rows",
    "cleaning_funnel",
    "feature_statistics_job",
    "standardized_features",
    "train_test_assignment",
    "model_coefficients",
    "holdout_metrics",
    "mass_outliers",
]


def csv_regression_script(spark: SparkSession, csv_path: str, show_rows: int = 20) -> DataFrame:
    """The whole script job on a catalogue CSV file: read with inferred types, clean, fit, report.

    Prints twenty report rows uncut and the training RMSE and R^2 (log scale), and returns the
    report rows.
    """
    from tabfit.sources.files import read_catalogue_csv

    cm = CatalogueModel(read_catalogue_csv(spark, csv_path))
    report = cm.report()
    report.show(show_rows, truncate=False)
    fit = cm.training_fit().first()
    share = fit["training_r2"]
    explained = "no variance to explain" if share is None else f"{share:.1%} of the variance explained"
    print(f"Training rows, log mass: typical error {fit['training_rmse']:.4f}, {explained}")
    return report
