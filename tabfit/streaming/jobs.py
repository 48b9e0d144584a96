"""Structured Streaming jobs over arriving catalogue rows and arriving upload files.

Every job keeps a checkpoint, so a restart resumes after the last committed micro-batch and
a replayed batch (same batch id, same input files) rewrites the same output:

* append-only outputs use the file sink, whose commit log makes them exactly-once;
* outputs that change (catalogue, models, counts) are written per batch by ``foreachBatch``
  to a location derived from the batch id, or merged idempotently.

``run_available`` drives any of them with ``trigger(availableNow=True)``: it processes all
input present at start, in as many batches as the source's rate limits give, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.model_columns import clip_negative, inverse_log, is_clean, log_target, rejection_reason, split_bucket
from tabfit.operators.catalog import CatalogStore
from tabfit.operators.least_squares import LinearModel, coefficient_schema, moment_columns, solve_moments_batch
from tabfit.sources.tables import INBOX_FILES, LANDINGS, UPLOADS
from tabfit.spec import CATALOGUE

FEATURES = list(CATALOGUE.features)
LABEL = CATALOGUE.label


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table read as a file stream, be it a single Parquet file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark takes a plain path for a folder; a pattern, here for just this name, may also be a file.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(writer) -> None:
    """Start a stream writer with availableNow, wait for it, and surface its error if any."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ----------------------------------------------------------------------------- clean append


def clean_rows(rows: DataFrame) -> DataFrame:
    spec = CATALOGUE
    return rows.where(is_clean(spec)).select(*spec.key, *spec.features, spec.target).withColumn(
        spec.label, log_target(spec.target)
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", rejection_reason(CATALOGUE)).where(F.col("reason").isNotNull())


def clean_append(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Append clean rows to the model table and rejected rows (with reason) to quarantine."""
    run_available(
        clean_rows(stream).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/clean").option("path", clean_path)
    )
    run_available(
        rejected_rows(stream).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine").option("path", quarantine_path)
    )


# ----------------------------------------------------------------------------- hourly arrivals


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    hour = F.lit(3600 * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / hour) * hour)


def hourly_arrivals(stream: DataFrame, uploads: DataFrame, out_path: str, checkpoint: str) -> None:
    """Running per-(hour, channel, upload) counts; no watermark, so no late row is dropped.

    The state is one row per (hour, channel, upload) -- far smaller than the rows -- and each
    batch rewrites the complete table, so a replayed batch is harmless.
    """
    rows = stream.join(uploads.select("upload_id", "channel"), "upload_id", "left")
    agg = rows.groupBy(hour_start("received_at").alias("hour_start"), "channel", "upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(is_clean(), 1).otherwise(0)).cast("bigint").alias("clean_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_available(agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))


def hourly_totals(state: DataFrame) -> DataFrame:
    return state.groupBy("hour_start", "channel").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("clean_rows").cast("bigint").alias("clean_rows"),
        F.count(F.lit(1)).alias("uploads"),
    )


# ----------------------------------------------------------------------------- late rows

ALLOWED_LATENESS_HOURS = 1


def late_rows(stream: DataFrame, uploads: DataFrame, counts_path: str, late_path: str, checkpoint: str) -> None:
    """Per upload hour: rows on time and rows arriving after the hour closed plus one hour.

    Event time is the upload's arrival; lateness is judged per row from that and the row's own
    arrival, so late rows are counted (and kept in a side table) rather than dropped.
    """
    up = uploads.select("upload_id", F.col("received_at").alias("upload_at"))
    rows = stream.join(up, "upload_id").withColumn("window_start", hour_start("upload_at"))
    limit = F.col("window_start") + F.expr(f"INTERVAL {ALLOWED_LATENESS_HOURS + 1} HOURS")
    rows = rows.withColumn("is_late", F.col("received_at") > limit)
    run_available(
        rows.where("is_late").select("upload_id", "line_no", "window_start", "received_at")
        .writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/late").option("path", late_path)
    )
    counts = rows.groupBy("window_start").agg(
        F.sum(F.when(~F.col("is_late"), 1).otherwise(0)).cast("bigint").alias("on_time_rows"),
        F.sum(F.when(F.col("is_late"), 1).otherwise(0)).cast("bigint").alias("late_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    run_available(counts.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint}/counts").foreachBatch(publish))


# ----------------------------------------------------------------------------- per-upload models


def model_updates(stream: DataFrame, models_path: str, checkpoint: str) -> None:
    """Keep each upload's least-squares model current as its training rows stream in.

    The running moments per upload are Spark streaming state (count, means, co-moments merge
    exactly across batches); each batch solves the uploads it changed and writes them under
    its batch id, so the latest model of an upload is its row from the highest batch.
    """
    spec = CATALOGUE
    clean = is_clean(spec)
    rows = stream.withColumn(LABEL, F.when(clean, log_target(spec.target))).withColumn(
        "is_train", clean & (split_bucket(spec) < F.lit(spec.train_buckets))
    )
    moments = rows.groupBy("upload_id").agg(*moment_columns(FEATURES, LABEL, where=F.col("is_train")))
    schema = coefficient_schema([rows.schema["upload_id"]], FEATURES)

    def solve(batches):
        for pdf in batches:
            yield solve_moments_batch(pdf, ["upload_id"], FEATURES)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fits = batch.mapInPandas(solve, schema).withColumn("batch_id", F.lit(batch_id))
        fits.write.mode("overwrite").parquet(f"{models_path}/batch={batch_id}")

    run_available(moments.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish))


def latest_models(spark: SparkSession, models_path: str) -> DataFrame:
    """The newest published model per upload, only those whose fit succeeded."""
    fits = spark.read.parquet(models_path)
    latest = fits.groupBy("upload_id").agg(F.max(F.struct("batch", *[c for c in fits.columns if c not in ("upload_id", "batch")])).alias("m"))
    return latest.select("upload_id", "m.*").where(F.col("status") == "ok").select(
        "upload_id", F.col("n").alias("train_rows"), "intercept", *[F.col(f"coef_{f}") for f in FEATURES]
    )


# ----------------------------------------------------------------------------- scoring


def scoring(stream: DataFrame, model: LinearModel, out_path: str, checkpoint: str) -> None:
    """Score every clean arriving row with a stored model (no refit); exactly-once file sink."""
    p = model.predict()
    scored = stream.where(is_clean()).select("upload_id", "line_no", p.alias("prediction")).withColumn(
        "clipped_prediction", clip_negative(inverse_log("prediction"))
    )
    run_available(scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path))


# ----------------------------------------------------------------------------- catalogue merge


def catalog_merge(stream: DataFrame, store: CatalogStore, checkpoint: str) -> None:
    """Merge each batch into the catalogue; merging is idempotent, so replays change nothing."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


# ----------------------------------------------------------------------------- files on arrival


def process_arrivals(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(files_batch)`` for each micro-batch of arriving files.

    ``process`` fits per file (files in one batch never share a model), overwrites each
    file's result so that a replay adds nothing, and records each file's outcome.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        process(batch)

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run))


__all__ = [
    "INBOX_FILES",
    "LANDINGS",
    "UPLOADS",
    "table_stream",
    "folder_stream",
    "clean_append",
    "hourly_arrivals",
    "hourly_totals",
    "late_rows",
    "model_updates",
    "latest_models",
    "scoring",
    "catalog_merge",
    "process_arrivals",
]
