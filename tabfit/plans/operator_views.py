"""Each step of the regression flow on its own, over the whole landings table.

These expose the building blocks (threshold, missing-value drop, label, feature vector,
inverse transform, clip, prediction, training metrics, result sink) as separate outputs, so
a step can be inspected or reused without running the whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.model_columns import all_present, clip_negative, inverse_log, log_target, year_after
from tabfit.plans.catalogue_model import CatalogueModel, model_rows
from tabfit.session import new_work_dir
from tabfit.sources.tables import read_table
from tabfit.spec import CATALOGUE

KEY = list(CATALOGUE.key)
INPUTS = [*CATALOGUE.features, CATALOGUE.target]


def _landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landings")


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose year is strictly above 1900 (null years drop, NaN would pass)."""
    return _landings(spark, data_dir).where(year_after()).select(*KEY, *INPUTS)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows past the year threshold with every model column present (not null, not NaN)."""
    return _landings(spark, data_dir).where(year_after()).where(all_present()).select(*KEY, *INPUTS)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the derived label column appended, every other column kept."""
    return drop_missing(spark, data_dir).withColumn(CATALOGUE.label, log_target(CATALOGUE.target))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows narrowed to the features, the raw target and the label."""
    return derive_column(spark, data_dir).select(*KEY, *INPUTS, CATALOGUE.label)


def log_target_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(mass + 1) of every clean row."""
    return drop_missing(spark, data_dir).select(*KEY, CATALOGUE.target, log_target(CATALOGUE.target).alias("value"))


def inverse_log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """e^y - 1 of every clean row's label: gives back the mass."""
    rows = derive_column(spark, data_dir)
    return rows.select(*KEY, CATALOGUE.label, inverse_log(CATALOGUE.label).alias("value"))


def clip_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A signed, nullable column (latitude) clipped at 0, for every landings row."""
    return _landings(spark, data_dir).select(*KEY, "reclat", clip_negative("reclat").alias("value"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the feature vector [year, reclat, reclong] in that order."""
    return model_rows(_landings(spark, data_dir)).select(
        *KEY, F.array(*[F.col(f).cast("double") for f in CATALOGUE.features]).alias("features_unscaled")
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the model's fitted value on the log scale."""
    cm = CatalogueModel(_landings(spark, data_dir))
    return cm.scored(cm.rows.where("is_test")).select(*KEY, CATALOGUE.label, "prediction")


def training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared residual over training rows, log scale."""
    return CatalogueModel(_landings(spark, data_dir)).training_fit().select("training_rmse")


def training_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - SSE/SST over training rows, log scale (null for a constant label)."""
    return CatalogueModel(_landings(spark, data_dir)).training_fit().select("training_r2")


REPORT_SCHEMA = "upload_id bigint, line_no int, year int, reclat double, reclong double, mass double, clipped_prediction double"


def csv_result_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the report as CSV with a header (replacing the last one) and read it back."""
    path = path or new_work_dir(spark, "report_csv")
    report = CatalogueModel(_landings(spark, data_dir)).report()
    report.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)
