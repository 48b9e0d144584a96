"""The catalogue over time: refreshed with waiting files, compared between releases, and backtested by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions.model_columns import clip_negative, inverse_log, is_clean, log_target, year_after
from tabfit.operators.bucketed_catalogue import BucketedCatalogue
from tabfit.operators.catalog import VALUE_COLUMNS
from tabfit.operators.least_squares import fit_linear_model, moment_columns
from tabfit.operators.moments import Moments
from tabfit.operators.model_store import save_model
from tabfit.operators.run_store import RunStore
from tabfit.plans.catalogue_model import model_rows
from tabfit.plans.record_loading import load_files, loaded_records
from tabfit.session import new_work_dir
from tabfit.sources.tables import read_table
from tabfit.spec import CATALOGUE

FEATURES, LABEL = list(CATALOGUE.features), CATALOGUE.label


def _finite(*columns: str) -> Column:
    """Whether all columns hold finite numbers; never null."""
    out = F.lit(True)
    for c in columns:
        out = out & F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False))
    return out


# ----------------------------------------------------------------------------- refresh


def catalogue_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the waiting files, merge them into the stored catalogue, refit, and estimate missing masses.

    Run again with the same ``path``, it loads only files that are new and rewrites only what they change. A record's
    mass is estimated if it has none, its year is in the model's range and its place is known.
    """
    path = path or new_work_dir(spark, "catalogue_refresh")
    files = read_table(spark, data_dir, "inbox_files")
    loads = RunStore(spark, f"{path}/loads")
    load_files(loads, files)
    loaded = loaded_records(loads).join(files.select("upload_id", F.col("modified_at").alias("received_at")), "upload_id")
    rows = read_table(spark, data_dir, "landings").unionByName(loaded)
    catalogue = BucketedCatalogue(spark, f"{path}/catalogue")
    catalogue.merge(rows)

    training = ~F.col("is_test") & _finite(LABEL, "reclat", "reclong")
    model = fit_linear_model(model_rows(rows), FEATURES, LABEL, CATALOGUE.target, where=training)
    save_model(spark, model, None, f"{path}/model")
    lacking = (F.col("mass").isNull() | F.isnan("mass")) & year_after() & _finite("reclat", "reclong")
    estimate = F.when(lacking, clip_negative(inverse_log(model.predict())))
    return catalogue.rows().select("record_id", "upload_id", "line_no", "year", "reclat", "reclong", "mass", estimate.alias("estimated_mass"))


# ----------------------------------------------------------------------------- releases


def release_changes(landings: DataFrame, older: str, newer: str) -> DataFrame:
    """Records added or changed between the catalogues of two instants (ISO 8601 with offset).

    Both states of a record come from one aggregation. Null equals null, NaN equals NaN and 0 equals -0.
    """
    at = {name: F.lit(instant).cast("timestamp") for name, instant in (("old", older), ("new", newer))}
    version = F.struct("received_at", "upload_id", "line_no", *VALUE_COLUMNS)
    states = [F.max(F.when(F.col("received_at") < at[name], version)).alias(name) for name in ("old", "new")]
    both = landings.where("record_id IS NOT NULL").where(F.col("received_at") < at["new"]).groupBy("record_id").agg(*states)
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in VALUE_COLUMNS]
    added = F.col("old").isNull()
    columns = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    found = both.select("record_id", F.when(added, "added").otherwise("changed").alias("change"), columns.alias("changed_columns"))
    return found.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def catalogue_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the catalogue in the second half of 2026."""
    return release_changes(read_table(spark, data_dir, "landings"), "2026-07-01T00:00:00Z", "2027-01-01T00:00:00Z")


# ----------------------------------------------------------------------------- random split


def random_split(rows: DataFrame, weights: dict[str, float], seed: int, key: tuple[str, ...] = CATALOGUE.key) -> DataFrame:
    """``rows`` with the ``side`` each falls on at random; only the ratio of the weights matters.

    Every row draws for itself, copies of a row too: they are numbered, and a draw depends on seed, key and number
    alone. So the same stored rows are split alike under any layout of files and tasks.
    """
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key, "copy"), 11) / float(1 << 53)
    total, reached, side = sum(weights.values()), 0.0, None
    for name, weight in list(weights.items())[:-1]:
        reached += weight / total
        side = F.when(F.col("draw") < reached, name) if side is None else side.when(F.col("draw") < reached, name)
    last = F.lit(list(weights)[-1])
    drawn = rows.withColumn("copy", copy).withColumn("draw", draw)
    return drawn.withColumn("side", last if side is None else side.otherwise(last)).drop("copy", "draw")


def weighted_random_split(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None, seed: int = 42) -> DataFrame:
    """Clean catalogue rows on a random training and test side, four to one unless ``weights`` say otherwise."""
    clean = read_table(spark, data_dir, "landings").where(is_clean()).select("upload_id", "line_no")
    return random_split(clean, weights or {"train": 0.8, "test": 0.2}, seed)


# ----------------------------------------------------------------------------- backtest


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each month's rows under the model of all rows received before that month.

    One aggregation gives the moments of every month. They are merged month after month, and a month's error
    follows from its own moments, so no row is read twice. Only one row a month reaches the driver.
    """
    clean = read_table(spark, data_dir, "landings").where(is_clean()).withColumn(LABEL, log_target(CATALOGUE.target))
    days = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
    months = clean.groupBy(month.alias("month_start")).agg(*moment_columns(FEATURES, LABEL)).toPandas().sort_values("month_start")
    if months["bad_labels"].sum():
        raise ValueError(f"column '{CATALOGUE.target}': a label ln({CATALOGUE.target} + 1) is null or infinite")
    out, before = [], None
    for _, row in months.iterrows():
        own, rmse, r2 = Moments.of(row, FEATURES), None, None
        model = None if before is None else before.fit()
        if model is not None and model["status"] == "ok":
            rmse, r2 = own.error(model)
        out.append((row["month_start"], before.n if before else 0, own.n, rmse, r2))
        before = own if before is None else before + own
    return spark.createDataFrame(out, "month_start date, train_rows long, eval_rows long, rmse_log double, r2_log double")
