"""Reports for CSV files dropped into a folder, stored and fetched under the client's file name.

Files are read as they arrive or all at once, each is fitted on its own, and none is run twice. A report
is written before the pointer that makes it the valid one for its name, so a reader always finds a whole
report. Of several uploads under one name the latest that succeeded counts, whatever order they ran in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.names import check_result_name, unsafe_name_reason
from tabfit.operators.run_store import RunStore
from tabfit.plans.upload_jobs import REPORT_COLUMNS, scored_files
from tabfit.session import few_listing_tasks
from tabfit.sources.files import empty_files, relative_path
from tabfit.streaming.jobs import run_available

FILE = "path string, modificationTime timestamp, length bigint, content binary"
REPORTS = "file_name string, upload_id bigint, line_no int, year double, reclat double, reclong double, mass double, clipped_prediction double"
POINTERS = "file_name string, upload_id bigint, received_at timestamp"
OUTCOMES = "upload_id bigint, path string, status string, reason string"


def _process(store: RunStore, files: DataFrame, uploads: DataFrame, run: int) -> None:
    """Fit each of ``files`` (path below the folder, content) and store the reports of those that succeed."""
    known = files.join(uploads.hint("merge"), "path").persist()
    scored, outcome, _ = scored_files(known.select("upload_id", "content", "path"))
    named = known.select("upload_id", "path", "file_name", "received_at", unsafe_name_reason("file_name").alias("unsafe"))
    done = named.join(outcome.select("upload_id", "status", "reason"), "upload_id")
    refused = F.when(F.col("unsafe").isNotNull(), F.concat(F.lit("unsafe name: "), "unsafe"))
    done = done.withColumn("reason", F.coalesce("reason", refused)).withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("failed"))
    good = done.where("status = 'ok'")
    store.write("reports", run, scored.select(*REPORT_COLUMNS).join(good.select("upload_id", "file_name"), "upload_id").select("file_name", *REPORT_COLUMNS).sortWithinPartitions("file_name"))
    store.write("pointers", run, good.select("file_name", "upload_id", "received_at"))
    store.write("outcomes", run, done.select("upload_id", "path", "status", "reason"))
    known.unpersist()


def process_arriving(spark: SparkSession, folder: str, uploads: DataFrame, path: str, checkpoint: str, files_at_a_time: int = 10_000) -> None:
    """Process the files that came into ``folder`` since the last call, as a stream.

    ``uploads`` has path (below the folder), upload_id, file_name and received_at of each upload.
    """
    store = RunStore(spark, path)
    stream = spark.readStream.format("binaryFile").schema(FILE).option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_at_a_time).load(folder)
    named = stream.select(relative_path(spark, folder).alias("path"), "content")
    with few_listing_tasks(spark):
        run_available(named.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, run: _process(store, batch, uploads, run)))
    _note_empty(store, folder, uploads)


def process_all(spark: SparkSession, folder: str, uploads: DataFrame, path: str) -> None:
    """Process, at once, the files in ``folder`` that have no outcome yet."""
    store = RunStore(spark, path)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(relative_path(spark, folder).alias("path"), "content")
    run = store.next_run("outcomes")
    _process(store, files.join(store.read("outcomes", OUTCOMES, before=run), "path", "left_anti"), uploads, run)
    _note_empty(store, folder, uploads)


def _note_empty(store: RunStore, folder: str, uploads: DataFrame) -> None:
    """Spark's file source passes over files without content; they count as failed."""
    empty = empty_files(store.spark, folder).select(relative_path(store.spark, folder).alias("path")).join(uploads, "path")
    store.write("empty", 0, empty.select("upload_id", "path", F.lit("failed").alias("status"), F.lit("empty file").alias("reason")))


def outcomes(spark: SparkSession, path: str) -> DataFrame:
    """upload_id, path, status and reason of every file dealt with."""
    store = RunStore(spark, path)
    return store.read("outcomes", OUTCOMES).unionByName(store.read("empty", OUTCOMES)).drop("run")


def _valid(store: RunStore) -> DataFrame:
    latest = store.read("pointers", POINTERS).groupBy("file_name").agg(F.max(F.struct("received_at", "upload_id", "run")).alias("p"))
    return latest.select("file_name", "p.upload_id", "p.run")


def fetch_report(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """The valid report under a client's file name (no rows if there is none); paths and patterns are refused."""
    name = F.col("file_name") == check_result_name(file_name)
    store = RunStore(spark, path)
    return store.read("reports", REPORTS).where(name).join(_valid(store).where(name), ["file_name", "upload_id", "run"], "left_semi").drop("run")


def fetch_reports(spark: SparkSession, path: str) -> DataFrame:
    """The valid reports under all names."""
    store = RunStore(spark, path)
    return store.read("reports", REPORTS).join(_valid(store), ["file_name", "upload_id", "run"], "left_semi").drop("run")
