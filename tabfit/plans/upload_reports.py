"""Jobs about uploads and submitters: names, stored results, row counts, lags, activity, places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.model_columns import is_clean
from tabfit.functions.names import unsafe_name_reason
from tabfit.operators.order_stats import lower_median
from tabfit.session import new_work_dir
from tabfit.sources.tables import read_table


def count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def unsafe_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload's file name with whether it may be used as a storage name, and why not."""
    reason = unsafe_name_reason("file_name")
    return read_table(spark, data_dir, "uploads").select(
        "upload_id", "file_name", reason.isNull().alias("safe"), reason.alias("reason")
    )


def _as_store_rows(uploads: DataFrame) -> DataFrame:
    safe = uploads.where(unsafe_name_reason("file_name").isNull())
    return safe.select(
        "file_name",
        F.struct("received_at", "upload_id").alias("kept"),
        F.array("upload_id").alias("ids"),
    )


def merge_result_store(current: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Merge uploads into a store keyed by file name.

    Per name the kept upload is the latest (received_at, then upload_id); the store also keeps
    the set of ids seen under the name, so merging the same uploads again, or in another order,
    gives the same store. Unsafe names never enter it.
    """
    rows = _as_store_rows(uploads)
    if current is not None:
        rows = current.select("file_name", "kept", "ids").unionByName(rows)
    return rows.groupBy("file_name").agg(
        F.max("kept").alias("kept"),
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"),
    )


def result_store_view(store: DataFrame) -> DataFrame:
    return store.select(
        "file_name",
        F.col("kept.upload_id").alias("upload_id"),
        F.size("ids").cast("bigint").alias("uploads"),
        F.array_sort(F.array_remove("ids", F.col("kept.upload_id"))).alias("replaced"),
    )


def result_store_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One stored result per client file name; a later upload under a name replaces the earlier."""
    path = path or new_work_dir(spark, "result_store")
    merge_result_store(None, read_table(spark, data_dir, "uploads")).write.mode("overwrite").parquet(path)
    return result_store_view(spark.read.parquet(path))


def declared_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared row count of each parsed upload against the rows the catalogue received."""
    rows = read_table(spark, data_dir, "landings").groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("received_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "declared_rows")
    out = rows.join(uploads, "upload_id", "left")
    return out.select(
        "upload_id", "declared_rows", "received_rows", "distinct_lines",
        (F.col("received_rows") - F.col("distinct_lines")).alias("repeated_rows"),
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("distinct_lines"), F.lit("match"))
        .otherwise(F.lit("mismatch")).alias("status"),
    )


LATE_AFTER_SECONDS = 3600


def ingestion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: rows, late rows (over an hour), maximum and lower-median lag, first and last row."""
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", F.col("received_at").alias("upload_at"))
    rows = read_table(spark, data_dir, "landings").select("upload_id", "received_at").join(uploads, "upload_id")
    rows = rows.withColumn("lag", (F.unix_micros("received_at") - F.unix_micros("upload_at")) / F.lit(1e6))
    summary = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
        F.min("received_at").alias("first_row_at"),
        F.max("received_at").alias("last_row_at"),
    )
    med = lower_median(rows, ["upload_id"], "lag", "median_lag_seconds").drop("n")
    return summary.join(med, "upload_id").select(
        "upload_id", "row_count", "late_rows", "max_lag_seconds", "median_lag_seconds", "first_row_at", "last_row_at"
    )


def submitter_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitter (and anonymous uploads): uploads, pending files, rows, clean rows, records, dates."""
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "submitter_id", "received_at")
    inbox = read_table(spark, data_dir, "inbox_files").select("upload_id").withColumn("_pending", F.lit(1))
    per_upload_rows = (
        read_table(spark, data_dir, "landings")
        .select("upload_id", "record_id", "year", "reclat", "reclong", "mass")
        .join(uploads.select("upload_id", "submitter_id"), "upload_id")
        .groupBy("submitter_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            count_if(is_clean()).alias("clean_rows"),
            F.count_distinct("record_id").alias("records"),
        )
    )
    per_upload = (
        uploads.join(inbox, "upload_id", "left")
        .groupBy("submitter_id")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.coalesce(F.sum("_pending"), F.lit(0)).cast("bigint").alias("pending_files"),
            F.min("received_at").alias("first_upload_at"),
            F.max("received_at").alias("last_upload_at"),
        )
    )
    people = read_table(spark, data_dir, "submitters").select(F.col("submitter_id").alias("sid"))
    anonymous = uploads.where(F.col("submitter_id").isNull()).select(F.col("submitter_id").alias("sid")).limit(1)
    everyone = people.unionByName(anonymous)
    a = per_upload.withColumnRenamed("submitter_id", "sid_a")
    b = per_upload_rows.withColumnRenamed("submitter_id", "sid_b")
    out = everyone.join(a, everyone["sid"].eqNullSafe(a["sid_a"]), "left").join(
        b, everyone["sid"].eqNullSafe(b["sid_b"]), "left"
    )
    return out.select(
        F.col("sid").alias("submitter_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["uploads", "pending_files", "row_count", "clean_rows", "records"]],
        "first_upload_at", "last_upload_at",
    )


# Location text as the submitter writes it: '(' number ',' optional spaces number ')'.
GEOLOCATION_PATTERN = r"^\((-?[0-9]+(?:\.[0-9]+)?),\s*(-?[0-9]+(?:\.[0-9]+)?)\)$"
GEOLOCATION_TOLERANCE = 0.0001


def coordinate_issues() -> Column:
    """The place problems of a landings row, in a fixed order (empty array when none)."""
    lat, lon, geo = F.col("reclat"), F.col("reclong"), F.col("geolocation")
    nan = F.isnan(lat) | F.isnan(lon)
    present = lat.isNotNull() & lon.isNotNull() & ~nan
    g_lat = F.regexp_extract(geo, GEOLOCATION_PATTERN, 1)
    g_lon = F.regexp_extract(geo, GEOLOCATION_PATTERN, 2)
    parsed = geo.rlike(GEOLOCATION_PATTERN)
    agrees = (
        parsed
        & (F.abs(g_lat.cast("double") - lat) <= F.lit(GEOLOCATION_TOLERANCE))
        & (F.abs(g_lon.cast("double") - lon) <= F.lit(GEOLOCATION_TOLERANCE))
    )
    checks = [
        (F.coalesce(nan, F.lit(False)), "nan coordinate"),
        (F.coalesce(~F.isnan(lat) & (F.abs(lat) > 90), F.lit(False)), "latitude out of range"),
        (F.coalesce(~F.isnan(lon) & (F.abs(lon) > 180), F.lit(False)), "longitude out of range"),
        (F.coalesce((lat == 0) & (lon == 0), F.lit(False)), "placeholder"),
        (F.coalesce(present & geo.isNotNull() & ~F.coalesce(agrees, F.lit(False)), F.lit(False)), "geolocation mismatch"),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )


def coordinate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings rows whose place is impossible, a placeholder, or disagrees with the location text."""
    rows = read_table(spark, data_dir, "landings").select("upload_id", "line_no", "reclat", "reclong", "geolocation")
    return rows.select("upload_id", "line_no", coordinate_issues().alias("issues")).where(F.size("issues") > 0)
