"""Exact order statistics (such as a lower median) per group, without a hot task.

A window ``row_number() over (partition by g order by v)`` puts every row of a group in one
task, so a group holding a third of the table becomes one huge task. Here the rows are
range-partitioned on (group, value) instead, which splits a large group over many tasks.
Each task's share of each group is counted; a running sum of those small counts gives every
partition's starting rank within the group, and the wanted rank is found by position inside
one partition. Ties do not matter: equal rows have equal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_at_rank(
    df: DataFrame,
    by: list[str],
    value: str,
    rank: "callable[[Column], Column]",
    out: str = "value",
) -> DataFrame:
    """For each group of ``by``, the value whose 1-based ascending rank is ``rank(n)``.

    ``n`` counts the group's non-null values; groups without one are absent. ``rank`` maps
    the count column to the wanted rank, e.g. ``lambda n: F.ceil(n / 2)`` for a lower median.
    """
    s = (
        df.select(*by, F.col(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .orderBy(*[F.col(c).asc_nulls_first() for c in by], F.col("_v").asc_nulls_first())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pieces = s.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid")
    pieces = (
        pieces.withColumn("_before", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*by)))
        .withColumn("_rank", rank(F.col("_n")).cast("bigint"))
        .where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_cnt")))
        .select(F.col("_first") + (F.col("_rank") - F.col("_before") - 1), F.col("_n"))
        .toDF("_mid", "n")
    )
    return s.join(pieces, "_mid").select(*by, "n", F.col("_v").alias(out))


def lower_median(df: DataFrame, by: list[str], value: str, out: str = "median") -> DataFrame:
    """The value at rank ceil(n / 2) of each group."""
    return value_at_rank(df, by, value, lambda n: F.ceil(n / F.lit(2)), out)
