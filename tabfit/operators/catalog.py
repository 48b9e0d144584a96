"""The catalogue of meteorite records: the latest version of each, and all versions before it.

Versions of a record are ordered by (received_at, upload_id, line_no). The current ones come from one aggregation,
which Spark combines before the shuffle, so a record sent again many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.operators.bucketed_catalogue import BucketedTable
from tabfit.sources.tables import LANDINGS

VALUE_COLUMNS = ["name", "rec_class", "mass", "fall", "year", "reclat", "reclong"]
_KEY = ["record_id", "upload_id", "line_no"]
_VERSIONS = ", ".join(f"{c} {LANDINGS[c].dataType.simpleString()}" for c in [*_KEY, *VALUE_COLUMNS])
HISTORY = f"{_VERSIONS}, version int, valid_from timestamp, valid_to timestamp, is_current boolean"


def current_catalog(landings: DataFrame) -> DataFrame:
    """The latest version of each record among ``landings``, and how many versions it has."""
    latest = F.max(F.struct("received_at", "upload_id", "line_no", *VALUE_COLUMNS)).alias("latest")
    records = landings.where("record_id IS NOT NULL").groupBy("record_id").agg(latest, F.count_distinct("upload_id", "line_no").alias("versions"))
    return records.select("record_id", *(f"latest.{c}" for c in ["upload_id", "line_no", *VALUE_COLUMNS, "received_at"]), "versions")


class CatalogStore(BucketedTable):
    """Every version of each record with the time in which it was current, in hash buckets.

    A merge rewrites only the buckets that get new versions. Merging the same rows again, in other batches or in
    another order, gives the same table and writes nothing new.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, HISTORY, buckets)

    def merge(self, batch: DataFrame) -> list[int]:
        """Add the versions among landings rows ``batch``, closing those they follow; returns the buckets rewritten."""
        arrived = batch.where("record_id IS NOT NULL").select(*_KEY, *VALUE_COLUMNS, "received_at", self.bucket().alias("bucket"))
        run = self.store.next_run("holders")
        if run:
            held = self.rows().withColumnRenamed("valid_from", "received_at")
            arrived = self.store.write("arrivals", run, arrived.join(held.select(*_KEY), _KEY, "left_anti"))
            touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
            if not touched:
                return []
            arrived = arrived.unionByName(held.where(F.col("bucket").isin(touched)).select(*arrived.columns))
        versions = arrived.repartition("bucket").dropDuplicates(["bucket", *_KEY])
        order = Window.partitionBy("bucket", "record_id").orderBy("received_at", "upload_id", "line_no")
        following = F.lead("received_at").over(order)
        number = F.row_number().over(order).alias("version")
        spans = [F.col("received_at").alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current")]
        return self.replace(run, versions.select(*_KEY, *VALUE_COLUMNS, number, *spans, "bucket"))

    def view(self) -> DataFrame:
        """The current catalogue: the latest version of each record, and how many it has."""
        received, versions = F.col("valid_from").alias("received_at"), F.col("version").cast("bigint").alias("versions")
        return self.rows().where("is_current").select(*_KEY, *VALUE_COLUMNS, received, versions)
