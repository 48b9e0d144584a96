"""Arriving catalogue rows without ingest retries, and notices of complete uploads.

Which lines of an upload have been seen is kept as ranges of line numbers. An upload whose lines have all
arrived needs a single range however long the stream runs, so the state stays small without forgetting
anything: a copy is recognised no matter how late it comes. Every micro-batch writes its output and its
state under its own number and reads only the state of earlier ones; repeating a batch after a restart
therefore writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.operators.order_stats import value_at_rank
from tabfit.operators.run_store import RunStore
from tabfit.sources.tables import LANDINGS
from tabfit.streaming.jobs import run_available

#: Line numbers of an upload whose ranges form one row of state, so that a huge upload has many small ones.
SPAN = 1 << 16
_SEEN = "upload_id bigint, part bigint, ranges array<struct<first:int,last:int>>"
_LINES = "upload_id bigint, line_no int, received_at timestamp"
_PROGRESS = "upload_id bigint, line_count bigint, completed_at timestamp"


def _part() -> Column:
    return F.floor(F.col("line_no") / SPAN)


def _latest(state: DataFrame, key: list[str]) -> DataFrame:
    """The newest entry of each key."""
    values = [c for c in state.columns if c not in (*key, "run")]
    return state.groupBy(*key).agg(F.max_by(F.struct(*values), "run").alias("s")).select(*key, "s.*")


def merged_ranges(known: DataFrame, lines: DataFrame) -> DataFrame:
    """Ranges (upload_id, part, ranges) of the ``known`` ones and further ``lines``; neighbours become one."""
    old = known.select("upload_id", "part", F.explode("ranges").alias("r")).select("upload_id", "part", "r.first", "r.last")
    new = lines.select("upload_id", _part().alias("part"), F.col("line_no").alias("first"), F.col("line_no").alias("last"))
    before = Window.partitionBy("upload_id", "part").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy("upload_id", "part").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    starts = old.unionByName(new).withColumn("apart", F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int"))
    ranges = starts.withColumn("island", F.sum("apart").over(until_now)).groupBy("upload_id", "part", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy("upload_id", "part").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def keep_new_lines(store: RunStore, rows: DataFrame, run: int) -> DataFrame:
    """Write those ``rows`` whose (upload_id, line_no) no earlier run holds, each once, and note them as seen."""
    seen = _latest(store.read("seen", _SEEN, before=run), ["upload_id", "part"])
    once = rows.dropDuplicates(["upload_id", "line_no"]).withColumn("part", _part())
    known = F.exists("ranges", lambda r: F.col("line_no").between(r["first"], r["last"]))
    fresh = once.join(seen, ["upload_id", "part"], "left").where(~F.coalesce(known, F.lit(False)))
    kept = store.write("rows", run, fresh.select(*rows.columns))
    touched = kept.select("upload_id", _part().alias("part")).distinct()
    store.write("seen", run, merged_ranges(seen.join(touched, ["upload_id", "part"], "left_semi"), kept))
    return kept


def drop_retries(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Write each arriving row once under ``path``; rows that share (upload_id, line_no) are copies."""
    store = RunStore(stream.sparkSession, path)
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, run: _cached(batch, lambda b: keep_new_lines(store, b, run))))


def _cached(batch: DataFrame, work) -> None:
    batch.persist()
    try:
        work(batch)
    finally:
        batch.unpersist()


def kept_rows(spark: SparkSession, path: str) -> DataFrame:
    return RunStore(spark, path).read("rows", LANDINGS).drop("run")


def notify_complete(store: RunStore, rows: DataFrame, uploads: DataFrame, run: int) -> None:
    """Write a notice for each upload that ``rows`` complete, or whose completion they move.

    Only counts are kept by upload. The moment itself is looked up in the stored lines once an upload has
    all its declared rows, and again only if a line turns up that was received before that moment.
    """
    lines = keep_new_lines(store, rows.select("upload_id", "line_no", "received_at"), run)
    declared = uploads.where("declared_rows >= 1").select("upload_id", "declared_rows")
    here = lines.groupBy("upload_id").agg(F.count("*").alias("more"), F.min("received_at").alias("earliest")).join(declared, "upload_id")
    before = _latest(store.read("progress", _PROGRESS, before=run), ["upload_id"])
    now = here.join(before, "upload_id", "left").withColumn("line_count", F.coalesce("line_count", F.lit(0)) + F.col("more"))
    due = (F.col("line_count") >= F.col("declared_rows")) & (F.col("completed_at").isNull() | (F.col("earliest") < F.col("completed_at")))
    now = store.write("counted", run, now.select("upload_id", "declared_rows", "line_count", "completed_at", due.alias("due")))

    every = store.read("rows", _LINES, before=run + 1).join(now.where("due").select("upload_id", "declared_rows"), "upload_id")
    moments = value_at_rank(every, ["upload_id", "declared_rows"], "received_at", lambda _: F.col("declared_rows"), "moment")
    notices = store.write("notices", run, moments.select("upload_id", "declared_rows", F.col("moment").alias("completed_at")))
    newest = notices.select("upload_id", F.col("completed_at").alias("moment"))
    progress = now.join(newest, "upload_id", "left").select("upload_id", "line_count", F.coalesce("moment", "completed_at").alias("completed_at"))
    store.write("progress", run, progress)


def completion_notices(stream: DataFrame, uploads: DataFrame, path: str, checkpoint: str) -> None:
    """Publish, batch by batch, when each upload had as many different lines as it declared."""
    store = RunStore(stream.sparkSession, path)
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, run: _cached(batch, lambda b: notify_complete(store, b, uploads, run))))


def published_notices(spark: SparkSession, path: str, uploads: DataFrame) -> DataFrame:
    """The valid notice of each complete upload, with the seconds since the upload arrived."""
    notices = _latest(RunStore(spark, path).read("notices", "upload_id bigint, declared_rows int, completed_at timestamp"), ["upload_id"])
    wait = (F.unix_micros("completed_at") - F.unix_micros("received_at")) / 1e6
    return notices.join(uploads.select("upload_id", "received_at"), "upload_id").select("upload_id", "declared_rows", "completed_at", wait.alias("wait_seconds"))
