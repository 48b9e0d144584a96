"""Encrypted tokens kept as text lines, in one folder per upload."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.session import ship_package, small_python_batches

#: Stands in folders whose files are written as plain files; readers skip it.
MARK = "_one_file_per_upload"


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (upload_id, token) below ``path``, replacing all earlier tokens of the uploads written.

    The rows of an upload must lie in one partition. On a mount, tasks write one plain file per upload: Spark's
    own writer starts a process for every file and folder to set its rights, which takes far longer than writing a
    small file. It still writes to other stores, and to folders that it has filled before.
    """
    tokens = tokens.select("upload_id", "token")
    folder = _plain_folder(tokens.sparkSession, path)
    if folder is None:
        tokens.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upload_id").text(path)
        return
    ship_package(tokens.sparkSession)
    name = F.coalesce(F.col("upload_id").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    lines = tokens.sortWithinPartitions("upload_id").select(name.alias("upload"), F.coalesce("token", F.lit("")).alias("token"))
    # As an Arrow step it runs in the Python workers that tokenized the files; foreachPartition would start as many again.
    with small_python_batches(tokens.sparkSession):
        lines.mapInArrow(partial(_write_files, folder), "upload string").write.format("noop").mode("overwrite").save()


def _plain_folder(spark: SparkSession, path: str) -> str | None:
    """The folder on a mount that ``path`` names, new or marked; None for any other place."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    if uri.getScheme() != "file":
        return None
    folder = uri.getPath()
    if not os.path.exists(folder):
        os.makedirs(folder)
        open(f"{folder}/{MARK}", "w").close()
    return folder if os.path.exists(f"{folder}/{MARK}") else None


def _write_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the sorted lines of one task; it has nothing to hand on."""
    lines = ((upload.as_py(), token.as_py()) for batch in batches for upload, token in zip(*batch.columns))
    for upload, rows in groupby(lines, itemgetter(0)):
        place = f"{folder}/upload_id={upload}"
        os.makedirs(place, exist_ok=True)
        unfinished = f"{place}/.{uuid.uuid4().hex}"
        with open(unfinished, "w", encoding="ascii") as out:
            out.writelines(f"{token}\n" for _, token in rows)
        os.replace(unfinished, f"{place}/tokens.txt")
    yield from ()
