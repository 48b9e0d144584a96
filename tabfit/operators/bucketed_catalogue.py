"""The newest version of each catalogue record, stored in hash buckets.

A merge writes only the buckets in which a record changes, each as a new folder, and then notes which folder
holds each bucket. All other files stay as they are, and merging the same rows again writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.run_store import RunStore
from tabfit.sources.tables import LANDINGS

VERSION = ["received_at", "upload_id", "line_no"]
COLUMNS = ["record_id", *VERSION, *(f.name for f in LANDINGS if f.name not in ("record_id", *VERSION, "notes", "geolocation"))]
ROWS = ", ".join(f"{c} {LANDINGS[c].dataType.simpleString()}" for c in COLUMNS)


class BucketedTable:
    """Rows with a record_id in hash buckets, each held by the run that wrote it last."""

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int):
        """``buckets`` must stay the same for the life of the table; choose it so that one is rewritten quickly."""
        self.store, self.schema, self.buckets = RunStore(spark, path), schema, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("record_id"), F.lit(self.buckets)).cast("int")

    def rows(self) -> DataFrame:
        """All current rows, with their bucket."""
        held = self.store.read("holders", "bucket int").groupBy("bucket").agg(F.max("run").alias("run")).collect()
        spark = self.store.spark
        if not held:
            return spark.createDataFrame([], f"{self.schema}, bucket int")
        folders = [f"{self.store.path}/rows/run={r['run']}/bucket={r['bucket']}" for r in held]
        return spark.read.schema(self.schema).parquet(*folders).withColumn("bucket", self.bucket())

    def replace(self, run: int, rows: DataFrame) -> list[int]:
        """Write ``rows``, the new content of every bucket that they name in ``bucket``; returns these buckets."""
        folder = f"{self.store.path}/rows/run={run}"
        rows.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = self.store.spark.read.schema(f"{self.schema}, bucket int").parquet(folder).select("bucket").distinct()
        return sorted(r["bucket"] for r in self.store.write("holders", run, written).collect())


class BucketedCatalogue(BucketedTable):
    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, ROWS, buckets)

    def merge(self, rows: DataFrame) -> list[int]:
        """Take over the versions in ``rows`` that are newer than the stored ones; returns the buckets rewritten.

        Versions are ordered by time received, then upload and line. Rows without record_id are passed over.
        """
        values = [c for c in COLUMNS if c != "record_id"]
        newest = rows.where("record_id IS NOT NULL").groupBy("record_id").agg(F.max(F.struct(*values)).alias("v")).select("record_id", "v.*")
        current = self.rows()
        known = current.select("record_id", F.struct(*VERSION).alias("known"))
        run = self.store.next_run("holders")
        newer = newest.join(known, "record_id", "left").where(F.col("known").isNull() | (F.struct(*VERSION) > F.col("known")))
        changed = self.store.write("changes", run, newer.select(*COLUMNS, self.bucket().alias("bucket")))
        touched = sorted(r["bucket"] for r in changed.select("bucket").distinct().collect())
        if touched:
            kept = current.where(F.col("bucket").isin(touched)).join(changed.select("record_id"), "record_id", "left_anti")
            self.replace(run, kept.select(*changed.columns).unionByName(changed).repartition("bucket"))
        return touched
