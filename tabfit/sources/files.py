"""File sources: a landing folder scanned as whole files, and a catalogue CSV read like the script.

``scan_folder`` reads non-empty files with Spark's ``binaryFile`` source (one row per file,
read in parallel) and takes empty files -- which that source skips -- from the folder listing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.session import new_work_dir, ship_package


def _qualified(spark: SparkSession, folder: str):
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(root)


def relative_path(spark: SparkSession, folder: str) -> Column:
    """The column ``path`` of a file below ``folder``, without the folder."""
    prefix = _qualified(spark, folder)[1].toString().rstrip("/") + "/"
    return F.expr(f"substring(path, {len(prefix) + 1})")


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and modified_at of the files under ``folder`` that hold nothing."""
    fs, root = _qualified(spark, folder)
    folders, found = [root], []
    while folders:
        for status in fs.listStatus(folders.pop()):  # listFiles would also ask for each file's owner and rights, slow on a mount
            if status.isDirectory():
                folders.append(status.getPath())
            elif status.getLen() == 0:
                found.append((status.getPath().toString(), status.getModificationTime()))
    return spark.createDataFrame(found, "path string, millis bigint").select("path", F.timestamp_millis("millis").alias("modified_at"))


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder``: full path, path relative to the folder, length, md5, modified time."""
    full = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", F.md5("content").alias("md5"), F.col("modificationTime").alias("modified_at"))
    )
    empty = empty_files(spark, folder).select("path", F.lit(0).cast("bigint").alias("length"), F.md5(F.lit(bytearray())).alias("md5"), "modified_at")
    files = full.unionByName(empty)
    return files.select(F.col("path").alias("full_path"), relative_path(spark, folder).alias("path"), "length", "md5", "modified_at")


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """A catalogue CSV with a header and types inferred from the cells.

    Quoted fields may hold commas, doubled quotes and line breaks; 'NaN' and empty cells read as NaN and
    null. A file is read in blocks by many tasks, however large it is. ``path`` may be a folder of such files.
    The typed rows are stored, so a job that reads them more than once parses them once.
    """
    records = csv_records(spark, path)
    options = {"escape": '"', "multiLine": "true", "mode": "FAILFAST"}
    names = _parsed(records.where("header").select("record").limit(1), options).first()
    data = records.where("NOT header").select("record")
    schema = _parsed(data, options | {"inferSchema": "true"}).schema
    if not schema.fields:
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    schema = T.StructType([T.StructField(name, f.dataType) for name, f in zip(names, schema.fields)])
    typed = new_work_dir(spark, "csv_rows")
    _parsed(data, options, schema).write.parquet(typed)
    return spark.read.schema(schema).parquet(typed)


def _parsed(records: DataFrame, options: dict[str, str], schema: T.StructType | None = None) -> DataFrame:
    """Text records read as CSV; PySpark's own reader takes them only by way of Python."""
    spark = records.sparkSession
    texts = getattr(records._jdf, "as")(spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.schema(schema) if schema else spark.read
    return DataFrame(reader.options(**options)._jreader.csv(texts), spark)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path`` as text, and whether it is its file's header.

    A line break ends a record unless an odd number of quotes came before it in the file. So the quotes of each
    block are counted first; each block then joins its lines to records, and those that cross a border
    between blocks are put together from their pieces. The records are stored, as jobs read them more than once.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    blocks = blocks.select("file", "start", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("quoted"))
    pieces = lines.join(F.broadcast(blocks), ["file", "start"]).select("file", "start", "quoted", "value").mapInArrow(_join_lines, PIECES)
    stored = new_work_dir(spark, "csv_records")
    pieces.write.parquet(stored)
    pieces = spark.read.schema(PIECES).parquet(stored)
    begun = F.count_if(F.col("piece") == 1).over(Window.partitionBy("file").orderBy("start", "piece"))
    crossing = pieces.where("piece IS NOT NULL").withColumn("n", begun).groupBy("file", "n").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece", "record"))).alias("p"), F.bool_or("header").alias("header")
    )
    crossing = crossing.select(F.array_join("p.record", "\n").alias("record"), "header")
    records = pieces.where("piece IS NULL").select("record", "header").unionByName(crossing)
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record"), "header").where("record != ''")


#: ``piece`` is null for a whole record, 0 for what continues a record of an earlier block, 1 for the start of one that goes on.
PIECES = "file string, start bigint, piece int, header boolean, record string"


PIECES_IN_ARROW = pa.schema([("file", pa.string()), ("start", pa.int64()), ("piece", pa.int32()), ("header", pa.bool_()), ("record", pa.string())])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that are records by themselves pass as they are; only the others are joined one by one."""
    block, piece, header, held = None, None, False, []

    def rest() -> list[tuple]:
        return [(*block, 1 if piece is None else piece, header, "\n".join(held))] if held else []

    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts, _, lines = batch.columns
        odd = pc.count_substring(lines, '"').to_numpy() % 2
        at = starts.to_numpy()
        new_block = np.flatnonzero((at[1:] != at[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)) + 1
        for a, b in pairwise([0, *new_block.tolist(), len(at)]):
            out, here, first = [], (files[a].as_py(), int(at[a])), a
            if here != block:
                out += rest()
                starts_quoted = batch.column(2)[a].as_py()
                block, piece, header, held, quoted = here, 0 if starts_quoted else None, here[1] == 0, [], starts_quoted
                first = a + 1
            after = (np.cumsum(odd[a:b]) + quoted) % 2
            alone = (after == 0) & (odd[a:b] == 0)
            alone[: first - a] = False
            for i in (np.flatnonzero(~alone) + a).tolist():
                held.append(lines[i].as_py())
                if not after[i - a]:
                    out.append((*block, piece, header, "\n".join(held)))
                    piece, header, held = None, False, []
            quoted = bool(after[-1])
            whole = lines[a:b].filter(pa.array(alone))
            n = len(whole)
            yield pa.RecordBatch.from_arrays([pa.repeat(block[0], n), pa.repeat(block[1], n), pa.nulls(n, pa.int32()), pa.repeat(False, n), whole], schema=PIECES_IN_ARROW)
            yield _piece_batch(out)
    yield _piece_batch(rest())


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(PIECES_IN_ARROW)], schema=PIECES_IN_ARROW)


def write_catalogue_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header: null as an empty field, NaN as 'NaN', ISO 8601 times."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
