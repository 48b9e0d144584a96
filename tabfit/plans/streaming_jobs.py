"""Named streaming jobs: each reads its table folder as a stream, runs to the end of the input
available now, and returns the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.catalog import CatalogStore
from tabfit.operators.model_store import load_model, save_model
from tabfit.plans.catalogue_model import CatalogueModel, scaling
from tabfit.plans.upload_jobs import caller_key, detail_export
from tabfit.session import new_work_dir
from tabfit.sources.tables import INBOX_FILES, LANDINGS, read_table
from tabfit.streaming import exact_lines, jobs


def streaming_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean arriving catalogue rows into the model table, rejected rows into quarantine."""
    work = new_work_dir(spark, "stream_clean")
    jobs.clean_append(jobs.table_stream(spark, data_dir, "landings", LANDINGS), f"{work}/clean", f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/clean")


def streaming_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving rows per UTC hour and service channel, with clean rows and distinct uploads."""
    work = new_work_dir(spark, "stream_hourly")
    jobs.hourly_arrivals(
        jobs.table_stream(spark, data_dir, "landings", LANDINGS), read_table(spark, data_dir, "uploads"),
        f"{work}/state", f"{work}/checkpoint",
    )
    return jobs.hourly_totals(spark.read.parquet(f"{work}/state"))


def streaming_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late rows per upload hour; late rows kept in a side table."""
    work = new_work_dir(spark, "stream_late")
    jobs.late_rows(
        jobs.table_stream(spark, data_dir, "landings", LANDINGS), read_table(spark, data_dir, "uploads"),
        f"{work}/counts", f"{work}/late", f"{work}/checkpoint",
    )
    return spark.read.parquet(f"{work}/counts").select("window_start", "on_time_rows", "late_rows")


def streaming_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's least-squares model, refreshed as its rows stream in."""
    work = new_work_dir(spark, "stream_models")
    jobs.model_updates(jobs.table_stream(spark, data_dir, "landings", LANDINGS), f"{work}/models", f"{work}/checkpoint")
    return jobs.latest_models(spark, f"{work}/models")


def streaming_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving clean rows with the catalogue model stored before the stream starts."""
    work = new_work_dir(spark, "stream_scoring")
    cm = CatalogueModel(read_table(spark, data_dir, "landings"))
    save_model(spark, cm.model, scaling(cm.rows), f"{work}/model")
    model, _ = load_model(spark, f"{work}/model")
    jobs.scoring(jobs.table_stream(spark, data_dir, "landings", LANDINGS), model, f"{work}/scores", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/scores")


def streaming_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving rows into the current catalogue batch by batch."""
    work = new_work_dir(spark, "stream_catalog")
    store = CatalogStore(spark, f"{work}/catalog")
    jobs.catalog_merge(jobs.table_stream(spark, data_dir, "landings", LANDINGS), store, f"{work}/checkpoint")
    return store.view()


def streaming_dedup_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving catalogue rows, each once, however often and however late an ingest retry repeats it."""
    work = new_work_dir(spark, "stream_dedup")
    exact_lines.drop_retries(jobs.table_stream(spark, data_dir, "landings", LANDINGS), f"{work}/store", f"{work}/checkpoint")
    return exact_lines.kept_rows(spark, f"{work}/store")


def streaming_completion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each upload had received all the rows it declared, published as the rows stream in."""
    work = new_work_dir(spark, "stream_notices")
    uploads = read_table(spark, data_dir, "uploads")
    exact_lines.completion_notices(jobs.table_stream(spark, data_dir, "landings", LANDINGS), uploads, f"{work}/store", f"{work}/checkpoint")
    return exact_lines.published_notices(spark, f"{work}/store", uploads)


def process_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-file detail export for each file as it arrives in the landing folder."""
    work = new_work_dir(spark, "on_arrival")
    key = caller_key(spark, data_dir)
    jobs.process_arrivals(
        jobs.table_stream(spark, data_dir, "inbox_files", INBOX_FILES),
        lambda files: detail_export(files, key, f"{work}/store"),
        f"{work}/checkpoint",
    )
    return arrival_results(spark, f"{work}/store")


def arrival_results(spark: SparkSession, store: str) -> DataFrame:
    from tabfit.plans.upload_jobs import read_details

    try:
        df = read_details(spark, store)
    except Exception as err:  # an empty store has no result folder yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "upload_id bigint, line_no int, log_mass double, prediction double, predicted_mass double")
    return df.select("upload_id", "line_no", "log_mass", "prediction", "predicted_mass")


__all__ = [
    "streaming_clean_append",
    "streaming_hourly_arrivals",
    "streaming_late_rows",
    "streaming_model_update",
    "streaming_scoring",
    "streaming_catalog_merge",
    "streaming_dedup_landings",
    "streaming_completion_notices",
    "process_on_arrival",
]
