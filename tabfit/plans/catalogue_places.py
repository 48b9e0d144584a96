"""Catalogue records that belong together by place: stones of one fall, and rows sent without a record id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.geo import EARTH_RADIUS_KM, chord_for_arc_km, haversine_km, unit_vector, valid_place
from tabfit.functions.model_columns import trimmed
from tabfit.operators.bucketed_catalogue import BucketedCatalogue
from tabfit.operators.catalog import current_catalog
from tabfit.operators.connected import connected_components
from tabfit.plans.catalogue_views import PAIR_DISTANCE_KM, finite
from tabfit.session import checkpoint, new_work_dir
from tabfit.sources.tables import read_table

PLACE = ["reclat", "reclong"]
NAME_DISTANCE_KM = 5.0


def _cube(side_km: float) -> Column:
    """The cube of a grid with this side in which a record's point on the globe lies."""
    return F.struct(*[F.floor(axis * F.lit(EARTH_RADIUS_KM / side_km)).cast("int").alias(name) for name, axis in zip("xyz", unit_vector(), strict=True)])


def _around(cube: str, forward: bool) -> Column:
    """A cube and its 26 neighbours, or only those 13 of them that come after it, so that pairs are met once."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    wanted = [s for s in steps if s >= (0, 0, 0)] if forward else steps
    return F.array(*[F.struct(*[(F.col(f"{cube}.{name}") + d).alias(name) for name, d in zip("xyz", s, strict=True)]) for s in wanted])


def _distance() -> Column:
    return haversine_km(F.col("a.reclat"), F.col("a.reclong"), F.col("b.reclat"), F.col("b.reclong"))


def falls(records: DataFrame, max_km: float = PAIR_DISTANCE_KM) -> DataFrame:
    """Records of one class joined by chains of neighbours within ``max_km``: record_id, fall_id, fall_records, fall_mass_g.

    ``records`` has unique ids, a class and valid places. Records in a cube whose diagonal is below ``max_km`` always
    belong together, so a cube counts as one node, however many records share it, and only different places in
    different cubes are compared. Masses that are null or not finite add nothing.
    """
    chord = chord_for_arc_km(max_km)
    small, large = _cube(chord / 3**0.5 * (1 - 1e-6)), _cube(chord * (1 + 1e-6))
    own = checkpoint(records.select("record_id", trimmed("rec_class").alias("rec_class"), "mass", *PLACE, small.alias("small"), large.alias("large")))
    cubes = own.groupBy("rec_class", "small").agg(F.min("record_id").alias("node"), F.count("*").alias("n"), F.sum(F.when(finite("mass"), F.col("mass"))).alias("mass"))
    cubes = checkpoint(cubes)
    places = own.select("rec_class", "small", "large", *PLACE).distinct().join(cubes.select("rec_class", "small", "node"), ["rec_class", "small"])
    places = checkpoint(places.drop("small"))
    probes = places.withColumn("large", F.explode(_around("large", forward=True)))
    near = (F.col("a.rec_class") == F.col("b.rec_class")) & (F.col("a.large") == F.col("b.large")) & (F.col("a.node") != F.col("b.node"))
    links = probes.alias("a").join(places.alias("b"), near).where(_distance() <= max_km).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    root = F.coalesce("root", "node").alias("fall_id")
    placed = checkpoint(cubes.join(connected_components(links), "node", "left").select("rec_class", "small", "n", "mass", root))
    totals = placed.groupBy("fall_id").agg(F.sum("n").alias("fall_records"), F.coalesce(F.sum("mass"), F.lit(0.0)).alias("fall_mass_g"))
    return own.join(placed.select("rec_class", "small", "fall_id"), ["rec_class", "small"]).join(totals, "fall_id").select("record_id", "fall_id", "fall_records", "fall_mass_g")


def fall_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probable fall of every current catalogue record that has a class and a valid place."""
    catalogue = current_catalog(read_table(spark, data_dir, "landings"))
    return falls(catalogue.where(valid_place() & F.col("rec_class").isNotNull()))


def match_by_name(rows: DataFrame, records: DataFrame, max_km: float = NAME_DISTANCE_KM) -> DataFrame:
    """``rows`` with the nearest of the ``records`` of the same name within ``max_km``.

    Adds candidates (how many such records there are), matched_record_id and distance_km; ties go to the smallest id.
    Letter case and white space around a name don't matter; rows without name or valid place match nothing. Different
    names and places are compared once, however many rows or records share them.
    """
    side = chord_for_arc_km(max_km) * (1 + 1e-6)
    key = F.lower(trimmed("name"))
    usable = valid_place() & (F.length(key) > 0)
    known = records.where(usable).groupBy(key.alias("key"), *PLACE).agg(F.count("*").alias("n"), F.min("record_id").alias("record_id"))
    asked = rows.where(usable).select(key.alias("key"), *PLACE).distinct()
    probes = asked.withColumn("cube", _cube(side)).withColumn("cube", F.explode(_around("cube", forward=False)))
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.cube") == F.col("b.cube"))
    pairs = probes.alias("a").join(known.withColumn("cube", _cube(side)).alias("b"), same).withColumn("km", _distance()).where(F.col("km") <= max_km)
    best = pairs.groupBy("a.key", "a.reclat", "a.reclong").agg(F.sum("b.n").alias("candidates"), F.min(F.struct("km", "b.record_id")).alias("best"))
    found = rows.withColumn("key", F.when(usable, key)).join(best, ["key", *PLACE], "left")
    return found.select(
        *rows.columns, F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("best.record_id").alias("matched_record_id"), F.col("best.km").alias("distance_km"),
    )


def unnumbered_row_matching(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Match rows sent without a record id to the stored catalogue, and merge them into it as versions of their records."""
    landings = read_table(spark, data_dir, "landings")
    catalogue = BucketedCatalogue(spark, path or new_work_dir(spark, "catalogue"))
    catalogue.merge(landings)
    matched = checkpoint(match_by_name(landings.where("record_id IS NULL"), catalogue.rows()))
    catalogue.merge(matched.where("matched_record_id IS NOT NULL").withColumn("record_id", F.col("matched_record_id")))
    return matched.select("upload_id", "line_no", "candidates", "matched_record_id", "distance_km")
