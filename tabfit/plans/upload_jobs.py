"""Jobs over the files waiting in the landing folder: ingest, validate, fit per file, export, archive.

Each uploaded file gets its own model, as the upload services promise: the per-file fits
are one grouped moments aggregation over the parsed rows of all files (no loop over files,
and a large file is combined map-side like any other group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.fernet import with_fernet_plaintext, with_fernet_token
from tabfit.functions.model_columns import clip_negative, inverse_log, is_clean, log_target, split_bucket
from tabfit.functions.names import check_result_name
from tabfit.operators.least_squares import moment_columns, predict_with
from tabfit.operators.model_store import load_model, save_model
from tabfit.plans.catalogue_model import CatalogueModel, scaling
from tabfit.plans.model_variants import fit_per_group, FEATURES, LABEL
from tabfit.session import few_listing_tasks, new_work_dir, stored
from tabfit.sources.tables import read_table
from tabfit.sources.token_folders import write_tokens
from tabfit.sources.upload_files import infer_column_types, ingest_uploads, parsed_uploads
from tabfit.spec import CATALOGUE

REPORT_COLUMNS = ["upload_id", "line_no", "year", "reclat", "reclong", "mass", "clipped_prediction"]
DETAIL_COLUMNS = [
    "upload_id", "line_no", "year", "reclat", "reclong", "mass", "log_mass",
    "features_unscaled", "features", "prediction", "predicted_mass",
]


def inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")


def caller_key(spark: SparkSession, data_dir: str, rank: int = 1) -> DataFrame:
    """One-row key table: the submitter key with the ``rank``-th smallest key_id (key_id, fernet_key)."""
    keys = read_table(spark, data_dir, "submitter_keys").select("key_id", "fernet_key")
    ids = [r["key_id"] for r in keys.select("key_id").orderBy("key_id").limit(rank).collect()]
    return keys.where(F.col("key_id") == F.lit(ids[rank - 1]))


def with_key(df: DataFrame, key: DataFrame) -> DataFrame:
    """Attach a one-row key table's key column to every row (an equi-join on a constant id)."""
    k = key.select(F.col("key_id").alias("_key_id"), F.col("fernet_key").alias("_key"))
    kid = k.first()["_key_id"]
    return df.withColumn("_key_id", F.lit(kid)).join(F.broadcast(k), "_key_id").drop("_key_id")


# ----------------------------------------------------------------------------- parsing


def upload_ingest(spark: SparkSession, data_dir: str, skipped_path: str | None = None) -> DataFrame:
    """Model rows of every waiting file read by its own header; skipped files are recorded."""
    rows, report = ingest_uploads(inbox(spark, data_dir))
    skipped_path = skipped_path or new_work_dir(spark, "ingest_skipped")
    report.where(F.col("status") != "valid").write.mode("overwrite").parquet(skipped_path)
    return rows


def inbox_file_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Layout report of every waiting file; invalid files are moved to quarantine with it."""
    files = inbox(spark, data_dir)
    _, report = parsed_uploads(files)
    quarantine_path = quarantine_path or new_work_dir(spark, "inbox_quarantine")
    report.where(F.col("status") == "invalid").join(files, "upload_id").write.mode("overwrite").partitionBy(
        "upload_id"
    ).parquet(quarantine_path)
    return report


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of each header column of each waiting file."""
    return infer_column_types(inbox(spark, data_dir))


# ----------------------------------------------------------------------------- per-file models


def labelled_upload_rows(rows: DataFrame) -> DataFrame:
    """Parsed upload rows with the clean flag, label, split bucket and side."""
    spec = CATALOGUE
    clean = is_clean(spec)
    return (
        rows.withColumn("_clean", clean)
        .withColumn(LABEL, F.when(clean, log_target(spec.target)))
        .withColumn("bucket", split_bucket(spec))
        .withColumn("is_test", clean & (F.col("bucket") >= F.lit(spec.train_buckets)))
    )


def file_outcomes(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcome per file, labelled rows of valid files, fits per file).

    Reasons, first that applies: 'empty file', 'missing column', 'non-numeric value',
    'no training rows', 'invalid label', 'singular fit'. Rows and fits are stored, as exports read them
    more than once.
    """
    rows, report = ingest_uploads(files)
    labelled = stored(labelled_upload_rows(rows), "labelled_uploads")

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    fits = fit_per_group(
        labelled, "upload_id",
        [count_if(F.col("_clean")).alias("clean_rows"), count_if(F.col("is_test")).alias("test_rows")],
    )
    fits = stored(fits, "upload_fits")
    early = (
        F.when((F.col("bytes") == 0) | (F.col("data_records") == 0), F.lit("empty file"))
        .when(F.size("missing_columns") > 0, F.lit("missing column"))
        .when(F.col("bad_cells") > 0, F.lit("non-numeric value"))
    )
    out = report.join(fits.select("upload_id", "reason", "clean_rows", "test_rows").withColumnRenamed("reason", "fit_reason"), "upload_id", "left")
    out = out.withColumn("_early", early).select(
        "upload_id",
        F.coalesce(F.col("_early"), F.col("fit_reason")).alias("reason"),
        F.col("data_records").alias("rows_read"),
        F.when(F.col("_early").isNull(), F.col("clean_rows")).alias("clean_rows"),
        F.when(F.col("_early").isNull(), F.col("test_rows")).alias("test_rows"),
    ).select(
        "upload_id",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "reason", "rows_read", "clean_rows", "test_rows",
    )
    return out, labelled, fits


def upload_outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every waiting file: would its own regression run succeed, why not, and its counts."""
    out, _, _ = file_outcomes(inbox(spark, data_dir))
    return out


def scored_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(test rows of successful files with prediction columns, outcome per file, labelled rows)."""
    outcome, labelled, fits = file_outcomes(files)
    ok = fits.where(F.col("status") == "ok").select(
        "upload_id", F.col("intercept").alias("b_intercept"),
        *[F.col(f"coef_{f}").alias(f"b_coef_{f}") for f in FEATURES],
    )
    scored = (
        labelled.where(F.col("is_test"))
        .join(ok, "upload_id")
        .withColumn("prediction", predict_with("b_", FEATURES))
        .withColumn("predicted_mass", inverse_log("prediction"))
        .withColumn("clipped_prediction", clip_negative("predicted_mass"))
    )
    return scored, outcome, labelled


def _channel_files(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    uploads = read_table(spark, data_dir, "uploads").where(F.col("channel") == F.lit(channel)).select("upload_id")
    return inbox(spark, data_dir).join(uploads, "upload_id", "left_semi")


def write_partitioned_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, one folder per upload; rerunning replaces only the uploads written."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("upload_id")
        .csv(path)
    )


def archive_inputs(files: DataFrame, key: DataFrame, path: str) -> DataFrame:
    """Write one Fernet token of each file's exact bytes, one folder per upload.

    Files are dealt out by upload first, so that all tasks encrypt, however few files the inbox table is stored in.
    """
    dealt = files.select("upload_id", "path", "content").repartition("upload_id")
    tokens = with_fernet_token(with_key(dealt, key), "content", "_key").select("upload_id", "path", "token")
    write_tokens(tokens, path)
    return tokens


def report_export(files: DataFrame, key: DataFrame, store: str) -> DataFrame:
    """Per file: own fit, five-column clipped report written as CSV; inputs archived encrypted;
    failed files recorded with their reason. Returns the report rows."""
    scored, outcome, _ = scored_files(files)
    report = scored.select(*REPORT_COLUMNS)
    write_partitioned_csv(report, f"{store}/results")
    outcome.where(F.col("status") == "failed").write.mode("overwrite").parquet(f"{store}/failures")
    archive_inputs(files, key, f"{store}/archive")
    return report


def report_export_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Export the clipped report of every synchronous upload waiting in the landing folder."""
    store = store or new_work_dir(spark, "report_export")
    report_export(_channel_files(spark, data_dir, "sync"), caller_key(spark, data_dir), store)
    return read_reports(spark, store)


REPORT_SCHEMA = "line_no int, year double, reclat double, reclong double, mass double, clipped_prediction double, upload_id bigint"


def read_reports(spark: SparkSession, store: str, upload_id: int | str | None = None) -> DataFrame:
    """Stored reports read back with their schema; one upload's when ``upload_id`` is given.

    A name that is a path or pattern is refused; an upload with no stored result gives no rows.
    """
    base = f"{store}/results"
    if upload_id is not None:
        name = check_result_name(str(upload_id))
        path = f"{base}/upload_id={name}"
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return spark.createDataFrame([], REPORT_SCHEMA).select(*REPORT_COLUMNS)
        return spark.read.schema(REPORT_SCHEMA.replace(", upload_id bigint", "")).option("header", True).csv(path).withColumn(
            "upload_id", F.lit(int(name)).cast("bigint")
        ).select(*REPORT_COLUMNS)
    with few_listing_tasks(spark):
        return spark.read.schema(REPORT_SCHEMA).option("header", True).option("basePath", base).csv(base).select(*REPORT_COLUMNS)


def result_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result store with the report export, then fetch every stored report back."""
    store = new_work_dir(spark, "result_store")
    report_export(_channel_files(spark, data_dir, "sync"), caller_key(spark, data_dir), store)
    return read_reports(spark, store)


def detail_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nine working columns of each successful file's test rows, outcome per file).

    ``features`` are scaled by the mean and sample deviation over all clean rows of the file.
    """
    scored, outcome, labelled = scored_files(files)
    stats = labelled.where("_clean").groupBy("upload_id").agg(
        *[F.avg(f).alias(f"mu_{f}") for f in FEATURES], *[F.stddev_samp(f).alias(f"sd_{f}") for f in FEATURES]
    )
    scored = scored.join(stats, "upload_id")

    def z(f: str) -> Column:
        sd = F.col(f"sd_{f}")
        return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(f) - F.col(f"mu_{f}")) / sd)

    detail = scored.select(
        "upload_id", "line_no", "year", "reclat", "reclong", "mass", "log_mass",
        F.array(*[F.col(f) for f in FEATURES]).alias("features_unscaled"),
        F.array(*[z(f) for f in FEATURES]).alias("features"),
        "prediction", "predicted_mass",
    )
    return detail, outcome


def detail_as_text(detail: DataFrame) -> DataFrame:
    """Detail rows with vectors as JSON arrays, ready for CSV."""
    return detail.withColumn("features_unscaled", F.to_json("features_unscaled")).withColumn("features", F.to_json("features"))


def encrypt_rows(rows: DataFrame, key: DataFrame, columns: list[str]) -> DataFrame:
    """One Fernet token per row whose plaintext is the row as one CSV record."""
    plain = F.encode(F.to_csv(F.struct(*[F.col(c) for c in columns])), "UTF-8")
    return with_fernet_token(with_key(rows.withColumn("_plain", plain), key), "_plain", "_key").drop("_plain", "_key")


def detail_export(files: DataFrame, key: DataFrame, store: str) -> DataFrame:
    detail, outcome = detail_rows(files)
    text = detail_as_text(detail)
    write_partitioned_csv(text, f"{store}/results")
    outcome.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upload_id").parquet(f"{store}/outcomes")
    write_tokens(encrypt_rows(text.repartition("upload_id"), key, [c for c in DETAIL_COLUMNS]), f"{store}/encrypted")
    return detail


def detail_export_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Export nine unclipped working columns for every background upload, plus an encrypted copy."""
    store = store or new_work_dir(spark, "detail_export")
    files = _channel_files(spark, data_dir, "background")
    detail_export(files, caller_key(spark, data_dir), store)
    return read_details(spark, store)


DETAIL_SCHEMA = (
    "line_no int, year double, reclat double, reclong double, mass double, log_mass double, "
    "features_unscaled string, features string, prediction double, predicted_mass double, upload_id bigint"
)


def read_details(spark: SparkSession, store: str) -> DataFrame:
    base = f"{store}/results"
    with few_listing_tasks(spark):
        df = spark.read.schema(DETAIL_SCHEMA).option("header", True).option("basePath", base).csv(base)
    return df.select(
        *DETAIL_COLUMNS[:7],
        F.from_json("features_unscaled", "array<double>").alias("features_unscaled"),
        F.from_json("features", "array<double>").alias("features"),
        "prediction", "predicted_mass",
    )


# ----------------------------------------------------------------------------- scoring with the catalogue model


def score_inbox_rows(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every clean row of the waiting files with the catalogue model, stored once and reused."""
    model_path = model_path or new_work_dir(spark, "catalogue_model")
    cm = CatalogueModel(read_table(spark, data_dir, "landings"))
    save_model(spark, cm.model, scaling(cm.rows), model_path)
    model, _ = load_model(spark, model_path)
    rows, _ = ingest_uploads(inbox(spark, data_dir))
    p = model.predict()
    return rows.where(is_clean()).select(
        "upload_id", "line_no", p.alias("prediction"),
    ).withColumn("clipped_prediction", clip_negative(inverse_log("prediction")))


# ----------------------------------------------------------------------------- encryption jobs


def fernet_encrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Fernet token of every waiting file's bytes under the caller key."""
    files = inbox(spark, data_dir).select("upload_id", "content")
    tokens = with_fernet_token(with_key(files, caller_key(spark, data_dir)), "content", "_key")
    return tokens.select("upload_id", F.length("content").cast("bigint").alias("plain_length"), "token")


def encrypted_input_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive every waiting file byte-exact as one token, one folder per upload.

    Tokens meet their paths in a merge join, which deals them out evenly. Otherwise Spark, once it sees that the paths are
    few, reads the tokens as they were scanned, the longest files first, and one task gets most of them.
    """
    path = path or new_work_dir(spark, "input_archive")
    tokens = archive_inputs(inbox(spark, data_dir), caller_key(spark, data_dir), path)
    return read_archive(spark, path).join(tokens.select("upload_id", "path").hint("merge"), "upload_id").select("upload_id", "path", "token")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    with few_listing_tasks(spark):
        lines = spark.read.schema("value string, upload_id bigint").option("basePath", path).text(path)
    return lines.select("upload_id", F.col("value").alias("token"))


def decrypt_tokens(tokens: DataFrame, key: DataFrame, token: str = "token", out: str = "content") -> DataFrame:
    """Verify and decrypt a token column under a one-row key table."""
    return with_fernet_plaintext(with_key(tokens, key), token, "_key", out=out).drop("_key")


def encrypted_result_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The regression report stored as one Fernet token per row, written as text lines."""
    path = path or new_work_dir(spark, "encrypted_report")
    report = CatalogueModel(read_table(spark, data_dir, "landings")).report()
    enc = encrypt_rows(report, caller_key(spark, data_dir), REPORT_COLUMNS)
    stored = enc.select(F.to_csv(F.struct("upload_id", "line_no", "token")).alias("value"))
    stored.write.mode("overwrite").text(path)
    return read_token_store(spark, path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("upload_id bigint, line_no int, token string").csv(path)


def parse_report_record(plain: Column) -> Column:
    """A decrypted report record (CSV text) as a struct of the report columns."""
    return F.from_csv(
        F.decode(plain, "UTF-8"),
        "upload_id bigint, line_no int, year int, reclat double, reclong double, mass double, clipped_prediction double",
    )


def fetch_encrypted_report(tokens: DataFrame, key: DataFrame) -> DataFrame:
    """Verify and decrypt a stored token report back into rows; invalid tokens give nulls."""
    dec = decrypt_tokens(tokens, key, out="_plain").withColumn("_r", parse_report_record(F.col("_plain")))
    return dec.select(
        "upload_id", "line_no", "valid",
        *[F.when(F.col("valid"), F.col(f"_r.{c}")).alias(c) for c in ["year", "reclat", "reclong", "mass", "clipped_prediction"]],
    )


def report_rejections(fetched: DataFrame) -> int:
    """Count and print the tokens that failed verification in a fetched report."""
    rejected = fetched.where(~F.col("valid")).count()
    print(f"rejected tokens: {rejected}")
    return rejected


def encrypt_with_submitter_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt each waiting file under the key its submitter had in force when it arrived."""
    files = inbox(spark, data_dir).select("upload_id", "content")
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "submitter_id", F.col("received_at").alias("t"))
    keys = read_table(spark, data_dir, "submitter_keys")
    cand = files.join(uploads, "upload_id", "left").join(
        keys,
        (uploads["submitter_id"] == keys["submitter_id"])
        & (keys["valid_from"] <= F.col("t"))
        & (keys["valid_to"].isNull() | (F.col("t") < keys["valid_to"])),
        "left",
    )
    best = cand.groupBy("upload_id").agg(F.max(F.struct("valid_from", "key_id", "fernet_key")).alias("k"))
    chosen = files.join(best, "upload_id").select(
        "upload_id", "content", F.col("k.key_id").alias("key_id"), F.col("k.fernet_key").alias("_key")
    )
    out = with_fernet_token(chosen, "content", "_key")
    return out.select("upload_id", "key_id", F.when(F.col("key_id").isNotNull(), F.col("token")).alias("token"))


def oldest_and_current_keys(keys: DataFrame) -> DataFrame:
    """Per submitter with two or more keys and a current key: oldest and current key."""
    return keys.groupBy("submitter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("valid_from", "key_id", "fernet_key")).alias("old"),
        F.max(F.when(F.col("valid_to").isNull(), F.struct("valid_from", "key_id", "fernet_key"))).alias("cur"),
    ).where((F.col("n") >= 2) & F.col("cur").isNotNull())


def reencrypt(archive: DataFrame, rotation: DataFrame, keys: DataFrame, work: str) -> DataFrame:
    """Move archived tokens (upload_id, key_id, token) to the keys that ``rotation`` names.

    ``rotation`` has upload_id and new_key_id; ``keys`` has key_id and fernet_key. New tokens are
    first written to ``work``/staging. One replaces the archived token in ``work``/archive, the
    archive's next version, only if it verifies and gives back the same bytes; all other tokens stay
    as they are. Keys and decrypted bytes are joined in where needed and never written. Returns
    the next version with ``old_key_id`` (null where the token stayed).
    """
    spark = archive.sparkSession
    secret = keys.select("key_id", F.col("fernet_key").alias("_old"))
    new_secret = keys.select(F.col("key_id").alias("new_key_id"), F.col("fernet_key").alias("_new"))
    todo = archive.join(rotation, "upload_id").join(secret, "key_id").join(new_secret, "new_key_id")
    plain = with_fernet_plaintext(todo, "token", "_old", out="_plain", valid="_old_ok").where("_old_ok")
    fresh = with_fernet_token(plain, "_plain", "_new", out="new_token")
    fresh.select("upload_id", "new_key_id", "new_token").write.parquet(f"{work}/staging")
    staged = todo.join(spark.read.parquet(f"{work}/staging"), ["upload_id", "new_key_id"])
    both = with_fernet_plaintext(staged, "token", "_old", out="_plain", valid="_old_ok")
    both = with_fernet_plaintext(both, "new_token", "_new", out="_check", valid="_new_ok")
    verified = both.where(F.col("_new_ok") & (F.col("_check") == F.col("_plain"))).select("upload_id", "new_key_id", "new_token")
    moved = F.col("new_token").isNotNull()
    archive.join(verified, "upload_id", "left").select(
        "upload_id",
        F.when(moved, F.col("key_id")).alias("old_key_id"),
        F.when(moved, F.col("new_key_id")).otherwise(F.col("key_id")).alias("key_id"),
        F.coalesce("new_token", "token").alias("token"),
    ).write.parquet(f"{work}/archive")
    return spark.read.parquet(f"{work}/archive")


def archive_integrity(files: DataFrame, archive: DataFrame, key: DataFrame) -> DataFrame:
    """Per waiting file: does its archived token verify under ``key`` and give back the same bytes?

    Compared by length and md5 of the original and the decrypted bytes; a file with no
    archived token is not intact.
    """
    dec = decrypt_tokens(archive.select("upload_id", "token"), key, out="_plain")
    dec = dec.select("upload_id", "valid", F.length("_plain").alias("_len"), F.md5("_plain").alias("_md5"))
    orig = files.select("upload_id", F.length("content").cast("bigint").alias("bytes"), F.md5("content").alias("md5"))
    out = orig.join(dec, "upload_id", "left")
    ok = F.coalesce(F.col("valid") & (F.col("_len") == F.col("bytes")) & (F.col("_md5") == F.col("md5")), F.lit(False))
    return out.select("upload_id", "bytes", "md5", ok.alias("archive_ok"))


def stored_uploads(spark: SparkSession, store: str) -> DataFrame:
    """Upload ids that already have a result folder or an outcome record in ``store``."""
    found = []
    for sub in ("results", "outcomes"):
        try:
            found.append(
                spark.read.format("binaryFile").option("basePath", f"{store}/{sub}").load(f"{store}/{sub}")
                .select(F.regexp_extract("path", r"upload_id=(-?[0-9]+)", 1).cast("bigint").alias("upload_id"))
            )
        except Exception as err:  # a store without that folder yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not found:
        return spark.createDataFrame([], "upload_id bigint")
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out.distinct()


def resume_unfinished(files: DataFrame, key: DataFrame, store: str) -> DataFrame:
    """Run the detail export only for files with neither a stored result nor an outcome record.

    Writes touch only those files' folders, so finished results stay as they are and a second
    run finds nothing to do. Returns the detail rows computed in this run.
    """
    spark = files.sparkSession
    done = stored_uploads(spark, store)
    todo = files.join(done, "upload_id", "left_anti")
    return detail_export(todo, key, store)
