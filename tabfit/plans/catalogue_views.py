"""Jobs over the current catalogue: upsert, history, class and place summaries, pairs, clusters.

All of them start from the merge in ``tabfit.operators.catalog`` (latest version per
record_id) or from the raw landings rows, and are built from aggregations, windows with
partial top-k, and equi-joins on grid cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions.geo import EARTH_RADIUS_KM, chord_for_arc_km, haversine_km, unit_vector, valid_place
from tabfit.functions.model_columns import is_clean, trimmed
from tabfit.operators.catalog import CatalogStore, current_catalog
from tabfit.operators.order_stats import lower_median
from tabfit.operators.settled_clusters import nearest_center, settled_centers
from tabfit.session import new_work_dir
from tabfit.sources.tables import read_table


def _landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landings")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_catalog(_landings(spark, data_dir))


def finite(c: str) -> Column:
    x = F.col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & ~x.isin(float("inf"), float("-inf")), F.lit(False))


def catalog_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge all landings rows into the catalogue table and return its current rows."""
    store = CatalogStore(spark, path or new_work_dir(spark, "catalog"))
    store.merge(_landings(spark, data_dir))
    return store.view()


def record_version_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every version of each record with the interval in which it was current."""
    store = CatalogStore(spark, path or new_work_dir(spark, "history"))
    store.merge(_landings(spark, data_dir))
    return store.rows().select("record_id", "version", "upload_id", "line_no", "mass", "year", "reclat", "reclong", "valid_from", "valid_to", "is_current")


def mass_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed classification: records, masses known, total kg, median and max grams, fell share.

    The catalogue feeds two aggregations, so it is checkpointed once rather than merged twice.
    """
    from tabfit.session import checkpoint

    cat = checkpoint(_catalog(spark, data_dir).withColumn("rec_class", trimmed("rec_class")).withColumn("_fm", finite("mass")))
    summary = cat.groupBy("rec_class").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("_fm"), 1).otherwise(0)).cast("bigint").alias("with_mass"),
        F.coalesce(F.sum(F.when(F.col("_fm"), F.col("mass"))) / 1000.0, F.lit(0.0)).alias("total_mass_kg"),
        F.max(F.when(F.col("_fm"), F.col("mass"))).alias("max_mass_g"),
        F.sum(F.when(F.col("fall") == "Fell", 1).otherwise(0)).alias("_fell"),
        F.sum(F.when(F.col("fall").isin("Fell", "Found"), 1).otherwise(0)).alias("_known"),
    )
    med = lower_median(cat.where("_fm"), ["rec_class"], "mass", "median_mass_g").drop("n")
    return summary.join(med, summary["rec_class"].eqNullSafe(med["rec_class"]), "left").select(
        summary["rec_class"], "records", "with_mass", "total_mass_kg", "median_mass_g", "max_mass_g",
        F.when(F.col("_known") > 0, F.col("_fell") / F.col("_known")).alias("fell_share"),
    )


def falls_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records seen falling, found, or unknown, and with a known mass, per decade."""
    cat = _catalog(spark, data_dir).where(F.col("year").isNotNull())
    fall = F.col("fall")
    return cat.groupBy((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.sum(F.when(fall == "Fell", 1).otherwise(0)).cast("bigint").alias("fell"),
        F.sum(F.when(fall == "Found", 1).otherwise(0)).cast("bigint").alias("found"),
        F.sum(F.when(fall.isin("Fell", "Found"), 0).otherwise(1)).cast("bigint").alias("unknown"),
        F.sum(F.when(finite("mass"), 1).otherwise(0)).cast("bigint").alias("with_mass"),
    )


def heaviest_per_class(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k heaviest records of each class (mass descending, then record_id ascending).

    ``row_number() <= k`` lets Spark keep a partial top-k per task before the shuffle, so a
    large class sends at most k rows per task.
    """
    cat = _catalog(spark, data_dir).where(F.col("rec_class").isNotNull() & finite("mass"))
    cat = cat.withColumn("rec_class", trimmed("rec_class"))
    w = Window.partitionBy("rec_class").orderBy(F.desc("mass"), F.asc("record_id"))
    return (
        cat.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("rec_class", F.col("rank").cast("int"), "record_id", "name", "mass")
    )


def spatial_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, total mass and heaviest record per one-degree cell of valid places."""
    cat = _catalog(spark, data_dir).where(valid_place())
    fm = finite("mass")
    return cat.groupBy(
        F.least(F.floor("reclat"), F.lit(89)).cast("int").alias("cell_lat"),
        F.least(F.floor("reclong"), F.lit(179)).cast("int").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.when(fm, F.col("mass"))), F.lit(0.0)).alias("total_mass_g"),
        F.max(F.when(fm, F.struct(F.col("mass").alias("m"), (-F.col("record_id")).alias("neg_id")))).alias("_top"),
    ).select("cell_lat", "cell_lon", "records", "total_mass_g", (-F.col("_top.neg_id")).alias("heaviest_record_id"))


PAIR_DISTANCE_KM = 0.5


def paired_finds(spark: SparkSession, data_dir: str, max_km: float = PAIR_DISTANCE_KM) -> DataFrame:
    """Pairs of same-class catalogue records within ``max_km`` of each other (haversine)."""
    cat = _catalog(spark, data_dir).where(valid_place() & F.col("rec_class").isNotNull())
    return pairs_within(cat, max_km)


def pairs_within(records: DataFrame, max_km: float = PAIR_DISTANCE_KM) -> DataFrame:
    """Pairs of same-class records (record_id, rec_class, reclat, reclong) within ``max_km``.

    Places become points in 3-D (unit vectors times the radius) on a grid of cubes whose side
    is the chord of ``max_km``; each record is matched only against records of the same class
    in its own and the 26 neighbouring cubes, an equi-join on (class, cube). Working in 3-D
    handles the +-180 longitude seam and the poles without special cases.
    """
    side = chord_for_arc_km(max_km) * 1.000001
    cat = records.select("record_id", trimmed("rec_class").alias("rec_class"), "reclat", "reclong", *unit_vector())
    for c in ("x", "y", "z"):
        cat = cat.withColumn(f"c{c}", F.floor(F.col(c) * F.lit(EARTH_RADIUS_KM / side)).cast("bigint"))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probe = (
        cat.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .withColumn("dz", F.explode(offsets))
        .select(
            F.col("record_id").alias("record_id_a"), "rec_class",
            F.col("reclat").alias("lat_a"), F.col("reclong").alias("lon_a"),
            (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    home = cat.select(
        F.col("record_id").alias("record_id_b"), "rec_class",
        F.col("reclat").alias("lat_b"), F.col("reclong").alias("lon_b"), "cx", "cy", "cz",
    )
    pairs = probe.join(home, ["rec_class", "cx", "cy", "cz"]).where(F.col("record_id_a") < F.col("record_id_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (
        pairs.withColumn("distance_km", dist)
        .where(F.col("distance_km") <= F.lit(max_km))
        .select("record_id_a", "record_id_b", "rec_class", "distance_km")
    )


# ----------------------------------------------------------------------------- clustering

CLUSTERS = 8


def location_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = 1) -> DataFrame:
    """k-means of find sites on the unit sphere (3-D vectors), refined to a stable state.

    MLlib's k-means|| picks the starting centres; Lloyd rounds then continue until no record
    changes cluster, so every record sits with its nearest centre (ties to the lower number) and every
    centre is the mean of its members. The points are checkpointed once; a round sends only
    k centres between the driver and the executors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from tabfit.session import checkpoint

    pts = _catalog(spark, data_dir).where(valid_place()).select("record_id", *unit_vector())
    pts = checkpoint(pts)
    distinct_points = pts.select("x", "y", "z").distinct().limit(k).count()
    k = min(k, distinct_points)
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="v").transform(pts)
    km = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50, tol=0.0).fit(vec)
    centers = settled_centers(pts, [tuple(float(a) for a in c) for c in km.clusterCenters()])
    table = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centers)], "cluster int, center_x double, center_y double, center_z double"
    )
    return pts.withColumn("cluster", nearest_center(centers)["cluster"]).join(F.broadcast(table), "cluster").select(
        "record_id", "cluster", "center_x", "center_y", "center_z"
    )


# ----------------------------------------------------------------------------- sketches


def approx_mass_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 20000) -> DataFrame:
    """Median, 90th and 99th percentile of mass per class from a bounded-size quantile sketch.

    ``percentile_approx`` with accuracy A has rank error at most n / A, within the
    0.001 n + 1 the report allows.
    """
    qs = [0.5, 0.9, 0.99]
    rows = _landings(spark, data_dir).where(is_clean()).select(trimmed("rec_class").alias("rec_class"), "mass")
    agg = rows.groupBy("rec_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mass", qs, accuracy).alias("_q"),
    )
    entries = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("mass_q"))
    return agg.select("rec_class", "n", F.inline(entries)).select("rec_class", "q", "n", "mass_q")


def approx_distinct_records(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct record ids per submitter, estimated with an HLL sketch (about 0.8% error).

    Sketches are built per task and merged, so memory per submitter is fixed whatever its
    volume; small sets are counted exactly by the sketch's list mode.
    """
    uploads = read_table(spark, data_dir, "uploads").select("upload_id", "submitter_id")
    rows = _landings(spark, data_dir).where(F.col("record_id").isNotNull()).select("upload_id", "record_id")
    joined = rows.join(uploads, "upload_id")
    return joined.groupBy("submitter_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("record_id", lg_k)).cast("bigint").alias("approx_records"),
    )


def approx_top_classes(spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Classes making up at least ``share`` of clean rows, from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``tracked`` counters per task and merges them, one pass
    with bounded memory; its count error stays far below 0.1% of the rows.
    """
    rows = _landings(spark, data_dir).where(is_clean()).select(trimmed("rec_class").alias("c"))
    k = int(1 / share) * 4
    top = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(c, {k}, {tracked})").alias("top"),
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("rec_class"), F.col("t.count").cast("bigint").alias("approx_rows"), "n")
        .where(F.col("rec_class").isNotNull() & (F.col("approx_rows") >= F.lit(share) * F.col("n")))
        .select("rec_class", "approx_rows")
    )
