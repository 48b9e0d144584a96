"""Declared schemas of the catalogue tables and a reader that applies them.

Reading with a declared schema (instead of trusting the file footer) keeps column
types fixed for every job and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDINGS = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("record_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("name_type", T.StringType()),
        T.StructField("rec_class", T.StringType()),
        T.StructField("mass", T.DoubleType()),
        T.StructField("fall", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reclat", T.DoubleType()),
        T.StructField("reclong", T.DoubleType()),
        T.StructField("geolocation", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("submitter_id", T.LongType()),
        T.StructField("channel", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("declared_bytes", T.LongType()),
        T.StructField("declared_rows", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
    ]
)

INBOX_FILES = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)

SUBMITTERS = T.StructType(
    [
        T.StructField("submitter_id", T.LongType(), False),
        T.StructField("handle", T.StringType(), False),
        T.StructField("institution", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("joined_at", T.TimestampType(), False),
    ]
)

SUBMITTER_KEYS = T.StructType(
    [
        T.StructField("key_id", T.LongType(), False),
        T.StructField("submitter_id", T.LongType(), False),
        T.StructField("fernet_key", T.StringType(), False),
        T.StructField("valid_from", T.TimestampType(), False),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

SCHEMAS = {
    "landings": LANDINGS,
    "uploads": UPLOADS,
    "inbox_files": INBOX_FILES,
    "submitters": SUBMITTERS,
    "submitter_keys": SUBMITTER_KEYS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` as Parquet, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
