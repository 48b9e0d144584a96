"""Planning for garages and part shops: service days for reported faults, and next month's part demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.session import checkpoint


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# ----------------------------------------------------------------------------- service days


def booked_services(faults: DataFrame, per_day: int = 1) -> DataFrame:
    """The first free service of each fault's garage after the day it was reported, in order of reporting.

    ``faults`` holds event_id, garage_id and ts; a fault reported more than once counts from its earliest time. A
    garage serves ``per_day`` faults each calendar day. Numbering its services from one fixed day on, a fault takes
    the later of the first service after its own day and the one after the fault before it. That is a running maximum
    over the garage's days plus the fault's place in the queue, so only one row a day is ordered per garage, and a
    garage with very many faults is spread over its days.
    """
    requests = faults.groupBy("event_id", "garage_id").agg(F.min("ts").alias("ts")).withColumn("request_date", F.to_date("ts"))
    requests = checkpoint(requests)
    earlier = Window.partitionBy("garage_id").orderBy("request_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("garage_id").orderBy("request_date").rowsBetween(Window.unboundedPreceding, 0)
    days = requests.groupBy("garage_id", "request_date").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    next_day = (F.unix_date("request_date").cast("bigint") + 1) * per_day
    days = days.withColumn("start", F.max(next_day - F.col("before")).over(so_far) + F.col("before"))
    place = F.row_number().over(Window.partitionBy("garage_id", "request_date").orderBy("ts", "event_id")) - 1
    service_date = F.date_from_unix_date(F.floor((F.col("start") + F.col("place")) / per_day).cast("int"))
    booked = requests.withColumn("place", place).join(days.select("garage_id", "request_date", "start"), ["garage_id", "request_date"])
    booked = booked.withColumn("service_date", service_date)
    return booked.select("event_id", "garage_id", "request_date", "service_date", F.date_diff("service_date", "request_date").alias("wait_days"))


def maintenance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """A service day for every fault that a garage reported, one fault a day."""
    faults = _table(spark, data_dir, "events").where("event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL")
    return booked_services(faults.select("event_id", F.col("user_id").alias("garage_id"), "ts"))


# ----------------------------------------------------------------------------- part demand

#: Months that are forecast besides the unfinished one, and months that a forecast looks back on.
SHOWN, BACK = 12, 12


def _month(date: Column) -> Column:
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def forecast_demand(monthly: DataFrame, first: int, last: int) -> DataFrame:
    """``demand`` and ``forecast`` of each series in month ``last`` and the SHOWN months before it.

    ``monthly`` holds nation, part_type, month (counted from year 0) and demand; a month without a row had none.
    ``first`` is the first month on record and ``last`` the unfinished one, whose demand is null. The forecast is the
    mean of the BACK months before, or of as many as there are: demand for one part type in one nation is mostly
    noise around a level that moves slowly. Each month's row is sent to the few months it counts in; nothing is joined.
    """
    series, month = ["nation", "part_type"], F.col("month")
    past = monthly.where(month < last)
    own = F.greatest(month, F.lit(last - SHOWN))
    targets = F.when(month + BACK >= last - SHOWN, F.sequence(own, F.least(month + BACK, F.lit(last)))).otherwise(F.array().cast("array<int>"))
    fed = past.select(*series, "month", "demand", F.explode(targets).alias("target"))
    of_month = fed.select(*series, "target", F.when(F.col("target") == month, F.col("demand")).alias("now"), F.when(F.col("target") > month, F.col("demand")).alias("before"))
    blank = past.select(*series).distinct().select(*series, F.explode(F.sequence(F.lit(last - SHOWN), F.lit(last))).alias("target"), F.lit(0.0).alias("now"), F.lit(0.0).alias("before"))
    months_back = F.greatest(F.lit(1), F.least(F.lit(BACK), F.col("target") - first))
    found = of_month.unionByName(blank).groupBy(*series, "target").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    start = F.make_date(F.floor(F.col("target") / 12).cast("int"), F.col("target") % 12 + 1, F.lit(1))
    return found.select(
        *series, start.alias("month_start"), F.when(F.col("target") < last, F.col("now")).alias("demand"),
        F.greatest(F.lit(0.0), F.col("before") / months_back).alias("forecast"),
    )


def part_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's demand for each part type in each nation, and what the forecasts of the past year were.

    Line items are added up per order and part type before they meet the orders.
    """
    orders = _table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", _month(F.col("o_orderdate")).alias("month"))
    first, last = orders.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return spark.createDataFrame([], "nation string, part_type string, month_start date, demand double, forecast double")
    part = _table(spark, data_dir, "part").where("p_type IS NOT NULL").select(F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("part_type"))
    items = _table(spark, data_dir, "lineitem").where(F.abs("l_quantity") < float("inf")).select("l_orderkey", "l_partkey", "l_quantity")
    sold = items.join(part, "l_partkey").groupBy(F.col("l_orderkey").alias("o_orderkey"), "part_type").agg(F.sum("l_quantity").alias("quantity"))
    nations = _table(spark, data_dir, "nation").where("n_name IS NOT NULL").select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    buyers = _table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey").join(nations, "c_nationkey")
    located = sold.join(orders.where("month IS NOT NULL"), "o_orderkey").join(buyers, "o_custkey")
    monthly = checkpoint(located.groupBy("nation", "part_type", "month").agg(F.sum("quantity").alias("demand")))
    return forecast_demand(monthly, first, last)
