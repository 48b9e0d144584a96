"""Tables written run by run, so that a repeated run replaces its own output and nothing else.

Every run has a number and a folder of its own in each table. A run that stopped halfway leaves
folders that no reader looks at until the run is repeated under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RunStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self, table: str) -> list[int]:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.path}/{table}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        names = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("run=")]
        return sorted(int(p.getName()[4:]) for p in names if fs.exists(hadoop.Path(p, "_SUCCESS")))

    def next_run(self, last_table: str) -> int:
        """The number for a new run; ``last_table`` is the one that a run writes last."""
        return max(self._runs(last_table), default=-1) + 1

    def write(self, table: str, run: int, rows: DataFrame) -> DataFrame:
        """Write a run's rows, replacing those of an earlier attempt, and return them as stored."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{table}/run={run}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{table}/run={run}")

    def read(self, table: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
        """Rows of all runs, or of those ``before`` a number, with their ``run``; none written yet give no rows."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        runs = [r for r in self._runs(table) if before is None or r < before]
        if not runs:
            return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("run", T.LongType())]))
        folder = f"{self.path}/{table}"
        rows = self.spark.read.option("basePath", folder).schema(schema).parquet(*(f"{folder}/run={r}" for r in runs))
        return rows.withColumn("run", F.col("run").cast("bigint"))
