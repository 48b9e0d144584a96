"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabfit.session import new_work_dir, ship_package


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage reliably and gives Spark the true size of the table, so joins with it
    are broadcast only when it is small.
    """
    ship_package(df.sparkSession)
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
