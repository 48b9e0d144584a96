"""WARC archives written and read by Spark's text source, with verified record boundaries.

A payload may itself hold text that looks like the start of a record. The reader therefore takes
every ``WARC/1.0`` line as a mere candidate and works out where its successor would have to begin.
Runs of candidates that follow one another directly are joined to stretches; pointer jumping over
the stretches, from the start of each file, retains only records that the chain reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.llm.staging import stored

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n"
#: Payloads of fewer bytes are always stored whole.
LEAST_SHARED = 100


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", payload_col: str = "html", url_col: str = "url", date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write a record per row of ``pages`` to WARC files under ``path``.

    Of rows with equal payloads of LEAST_SHARED bytes or more, the smallest id gets the payload (all
    rows with that id do) and the others refer to it. A null payload is empty; a null url is left
    out; other columns are ignored. ``date`` is the capture time stated in each record.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    long = rows.where(F.col("size") >= LEAST_SHARED).select("id", "digest")
    first = long.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id <> last_id")
    again = stored(long.join(first, "digest").where("id <> first_id").select("id", "digest", "first_id").distinct(), "repeated-payloads")

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))

    def uri(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    repeated = F.col("first_id").isNotNull()
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(repeated, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri("id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Profile", F.when(repeated, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("WARC-Refers-To", uri("first_id")),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(repeated, 0).otherwise(F.col("size")).cast("string")),
        F.lit(BREAK),
        F.when(repeated, "").otherwise(F.col("payload")),
    )
    rows.join(again, ["id", "digest"], "left").select(record.alias("value")).write.option("lineSep", 2 * BREAK).text(path, compression=compression)


def _candidates(spark: SparkSession, path: str, keep: dict[str, Column]) -> DataFrame:
    """Stretches of text between magic lines: file, start (of the text after the magic), size, and ``keep``.

    The text source finds the magic across input splits; lengths add up to offsets, first within
    each split and then over the splits of a file.
    """
    read = spark.read.option("lineSep", MAGIC).text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    own = read.select(F.col("file_path").alias("file"), F.col("file_block_start").alias("block"), F.monotonically_increasing_id().alias("nth"), F.octet_length("value").alias("size"), *(c.alias(k) for k, c in keep.items()))
    before = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    step = F.col("size") + len(MAGIC)
    blocks = own.groupBy("file", "block").agg(F.sum(step).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    placed = own.withColumn("inside", F.coalesce(F.sum(step).over(before), F.lit(0))).join(bases, ["file", "block"])
    return placed.select("file", (F.col("base") + F.col("inside")).alias("start"), "size", *keep)


def _reached(links: DataFrame) -> DataFrame:
    """Rows (file, start) of ``links`` (file, start, next) on the chain from each file's first record."""
    order = Window.partitionBy("file").orderBy("start")
    links = links.select("file", "start", "next", F.lag("next").over(order).alias("told"), F.lead("start").over(order).alias("later"))
    jumps = links.where("next > later").select("file", F.col("next").alias("start")).distinct().withColumn("landed", F.lit(True))
    marked = links.join(jumps, ["file", "start"], "left")
    begins = F.col("landed").isNotNull() | F.col("told").isNull() | (F.col("told") != F.col("start"))
    head = F.last(F.when(begins, F.col("start")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = stored(marked.select("file", "start", "next", head.alias("head")), "archive-stretches")
    hops = rows.groupBy("file", "head").agg(F.max_by("next", "start").alias("next"))
    first = rows.groupBy("file").agg(F.min("head").alias("head")).where(F.col("head") == len(MAGIC))
    reached, count = stored(first, "archive-reached"), -1
    hops = stored(hops.join(hops.select("file", F.col("head").alias("next")), ["file", "next"]).select("file", "head", "next"), "archive-hops")
    while count != (count := reached.count()) and not hops.isEmpty():
        more = reached.join(hops, ["file", "head"]).select("file", F.col("next").alias("head"))
        reached = stored(reached.union(more).distinct(), "archive-reached")
        twice = hops.select("file", F.col("head").alias("next"), F.col("next").alias("after"))
        hops = stored(hops.join(twice, ["file", "next"]).select("file", "head", F.col("after").alias("next")), "archive-hops")
    return rows.join(reached, ["file", "head"]).select("file", "start")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path`` that the chain from the start of their file reaches.

    Returns record_type, record_id, refers_to, target_uri, payload_bytes and payload_digest (hex
    SHA-256). Both are measured on the payload read; a revisit, which has none, gives those it
    states. A record without Content-Length ends its file's chain.
    """
    head = F.substring_index("value", 2 * BREAK, 1)
    content = F.octet_length(head) + 4

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*([0-9]+)", 1).try_cast("bigint")
    payload = F.substring(F.col("value").cast("binary"), (content + 1).cast("int"), length.cast("int"))
    keep = {"head": head, "length": length, "content": content, "digest": F.sha2(payload, 256)}
    rows = stored(_candidates(spark, path, keep), "archive-candidates").where("start > 0")
    links = rows.select("file", "start", (F.col("start") + F.col("content") + F.col("length") + 4 + len(MAGIC)).alias("next"))
    records = stored(rows.join(_reached(links), ["file", "start"]), "archive-records")
    whole = F.col("content") + F.col("length") <= F.col("size")
    cut = records.where(~whole).select("file", "start", "content", "length")
    if not cut.isEmpty():
        records = records.join(_rejoined(spark, path, records, cut), ["file", "start"], "left").withColumn("digest", F.coalesce("full_digest", "digest"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI").alias("target_uri"),
        field("X-Payload-Length").cast("bigint").alias("stated_bytes"), F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "").alias("stated_digest"), "length", "digest",
    ).select(
        "record_type", "record_id", "refers_to", "target_uri",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest")).alias("payload_digest"),
    )


def _rejoined(spark: SparkSession, path: str, records: DataFrame, cut: DataFrame) -> DataFrame:
    """Digests of payloads that the magic inside them had cut: read again, only in their files."""
    pieces = _candidates(spark, path, {"value": F.col("value")}).join(cut.select("file").distinct(), "file", "left_semi")
    known = records.select("file", "start", F.col("start").alias("owner"))
    upto = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owned = pieces.join(known, ["file", "start"], "left").withColumn("owner", F.last("owner", ignorenulls=True).over(upto))
    mine = owned.select("file", F.col("start").alias("at"), "value", F.col("owner").alias("start")).join(cut, ["file", "start"])
    joined = mine.groupBy("file", "start", "content", "length").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC)
    payload = F.substring(text.cast("binary"), (F.col("content") + 1).cast("int"), F.col("length").cast("int"))
    return joined.select("file", "start", F.sha2(payload, 256).alias("full_digest"))
