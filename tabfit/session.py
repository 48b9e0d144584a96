"""Session helpers: the shared work folder and a local session for scripts and tests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own (a machine-local folder is useless on a cluster,
    so there the setting is required).
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="tabfit-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpoint(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tabfit/{job}-{uuid.uuid4().hex[:12]}"


def stored(df, job: str):
    """``df`` written to a new folder of ``job`` and read back, so that all its readers share one computation."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up the files of many folders in a few tasks; by default Spark starts one for every folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _setting(spark, name, min(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism)):
        yield


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers about 4 MB of rows at a time; by default each holds up to 64 MB, and twice that as the next come in."""
    with _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tabfit`` importable in Python workers by adding it as a zipped py-file.

    Executors need the package for the few pandas-backed steps (e.g. the small solve after a
    least-squares aggregation). On a cluster where tabfit is installed this is harmless.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tabfit-pkg-"), "tabfit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tabfit", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def local_session(cores: int | str = "*", app: str = "tabfit") -> SparkSession:
    """A local session configured like the library expects (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Hide literal key material in plans and logs.
        .config("spark.sql.redaction.string.regex", "(?i)0x[0-9a-f]{32,}|X'[0-9a-f]{32,}'")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    ship_package(spark)
    return spark
