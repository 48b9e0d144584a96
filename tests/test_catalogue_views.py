import math
import random

import numpy as np
import pandas as pd
import pytest
from helpers import assert_frames_match, duck, sql
from pyspark.sql import functions as F

from tabfit.functions.geo import haversine_km
from tabfit.operators import settled_clusters
from tabfit.operators.catalog import CatalogStore, current_catalog
from tabfit.operators.order_stats import lower_median
from tabfit.plans import catalogue_views as cv
from tabfit.plans import upload_reports as ur


@pytest.fixture(scope="module")
def con(odd):
    c = duck(odd)
    c.execute(f"CREATE VIEW catalogue AS {sql('current_catalogue')}")
    return c


def test_catalogue_matches_sql(spark, odd, con):
    got = cv.catalog_upsert(spark, odd).toPandas()
    exp = con.execute("SELECT * FROM catalogue").df()
    assert_frames_match(got, exp, ["record_id"])


def test_merge_in_batches_any_order_or_twice(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/landings.parquet")
    whole = current_catalog(rows).toPandas()
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=5)
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    for p in [parts[2], parts[0], parts[1], parts[0]]:
        store.merge(p)
    assert store.merge(rows) == []
    assert_frames_match(store.view().toPandas(), whole, ["record_id"])
    at_once = cv.record_version_history(spark, odd)
    history = store.rows().select(*at_once.columns)
    assert history.count() == at_once.count() and history.exceptAll(at_once).count() == 0


def test_a_new_version_closes_the_one_before(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/landings.parquet").where("record_id IS NOT NULL")
    store = CatalogStore(spark, str(tmp_path), buckets=16)
    assert len(store.merge(rows)) == 16
    before = store.view().orderBy("record_id").first()
    update = rows.where(F.col("record_id") == before.record_id).limit(1)
    later = F.lit("2027-05-01").cast("timestamp")
    assert len(store.merge(update.withColumn("received_at", later).withColumn("line_no", F.lit(-1)))) == 1
    *_, old, new = store.rows().where(F.col("record_id") == before.record_id).orderBy("version").collect()
    assert (old.upload_id, old.line_no, old.is_current, old.valid_to) == (before.upload_id, before.line_no, False, new.valid_from)
    assert (new.line_no, new.is_current, new.valid_to, new.version) == (-1, True, None, before.versions + 1)


def test_views_match_sql(spark, odd, con):
    assert_frames_match(cv.falls_by_decade(spark, odd).toPandas(), con.execute(sql("decade_counts")).df(), ["decade"])
    assert_frames_match(cv.heaviest_per_class(spark, odd).toPandas(), con.execute(sql("top_three_by_class")).df(), ["rec_class", "rank"])
    assert_frames_match(ur.unsafe_file_names(spark, odd).toPandas(), con.execute(sql("file_name_checks")).df(), ["upload_id"])
    assert_frames_match(
        ur.declared_row_reconciliation(spark, odd).toPandas(), con.execute(sql("declared_rows_check")).df(), ["upload_id"]
    )


def test_version_history_current_rows_equal_catalogue(spark, odd):
    hist = cv.record_version_history(spark, odd).toPandas()
    cur = hist[hist.is_current].set_index("record_id").sort_index()
    cat = cv.catalog_upsert(spark, odd).toPandas().set_index("record_id").sort_index()
    assert list(cur.index) == list(cat.index)
    assert (cur.upload_id == cat.upload_id).all() and (cur.line_no == cat.line_no).all()
    assert (hist.groupby("record_id").version.max() == cat.versions).all()


def test_lower_median_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.random()) for i in range(500)] + [("single", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = lower_median(df, ["g"], "v").toPandas().set_index("g")
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, vals in pdf.groupby("g").v:
        s = np.sort(vals.to_numpy())
        assert got.loc[g, "median"] == s[math.ceil(len(s) / 2) - 1]
    assert "nulls" not in got.index


def test_paired_finds_against_brute_force(spark):
    rng = random.Random(11)
    pts = []
    rid = 1
    for lat, lon in [(10.0, 20.0), (-33.0, 179.9985), (-33.0, -179.999), (89.9, 0.0), (0.001, 0.001)]:
        for _ in range(6):
            pts.append((rid, "L6" if rid % 3 else " L6 ", lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.004, 0.004)))
            rid += 1
    df = spark.createDataFrame(pts, "record_id long, rec_class string, reclat double, reclong double")
    from tabfit.plans.catalogue_views import PAIR_DISTANCE_KM

    got = {(r.record_id_a, r.record_id_b) for r in cv.pairs_within(df, PAIR_DISTANCE_KM).collect()}
    a = df.alias("a").join(df.alias("b"), F.col("a.record_id") < F.col("b.record_id"))
    d = haversine_km(F.col("a.reclat"), F.col("a.reclong"), F.col("b.reclat"), F.col("b.reclong"))
    brute = a.where((F.trim("a.rec_class") == F.trim("b.rec_class")) & (d <= PAIR_DISTANCE_KM))
    want = {(r[0], r[1]) for r in brute.select("a.record_id", "b.record_id").collect()}
    assert got == want and len(want) > 10


def test_location_clusters_are_stable(spark, odd):
    out = cv.location_clusters(spark, odd).toPandas()
    assert out.cluster.nunique() == 8
    assert len(out) == out.record_id.nunique()
    centers = out.groupby("cluster")[["center_x", "center_y", "center_z"]].first().sort_index().to_numpy()
    from tabfit.functions.geo import unit_vector, valid_place
    from tabfit.operators.catalog import current_catalog

    cat = current_catalog(spark.read.parquet(f"{odd}/landings.parquet")).where(valid_place())
    pts = out.merge(cat.select("record_id", *unit_vector()).toPandas(), on="record_id")
    xyz = pts[["x", "y", "z"]].to_numpy()
    dist = ((xyz[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == pts.cluster.to_numpy()).all()
    means = pts.groupby("cluster")[["x", "y", "z"]].mean().sort_index().to_numpy()
    assert np.allclose(means, centers, atol=1e-12)


def test_clusters_settle_after_many_rounds(spark, monkeypatch):
    """Rounds read packed blocks, so the points' own plan runs once however many rounds it takes."""
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda i: read.add(1) or i, "long").asNondeterministic()
    pts = spark.range(20000).select(count("id").alias("id")).selectExpr("cos(id * id % 20011 / 3200D) x", "sin(id * id % 20011 / 3200D) y", "pow(id % 101 / 101D, 3) z")
    rounds, add_up = [], settled_clusters._add_up
    monkeypatch.setattr(settled_clusters, "_add_up", lambda *centers: rounds.append(1) or add_up(*centers))
    centers = np.array(settled_clusters.settled_centers(pts, [(1.0, 0.01 * i, 0.1 * i) for i in range(5)]))
    assert len(rounds) > 15 and read.value == 20000
    xyz = pts.toPandas().to_numpy()
    nearest = ((xyz[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([xyz[nearest == i].mean(axis=0) for i in range(5)], centers, atol=1e-12)


def test_sketches_within_bounds(spark, odd, con):
    top = cv.approx_top_classes(spark, odd).toPandas().set_index("rec_class")
    exact = con.execute(f"SELECT trim(rec_class) AS c, count(*) AS n FROM ({sql('clean_landings')}) WHERE rec_class IS NOT NULL GROUP BY 1").df()
    total = exact.n.sum() + con.execute(f"SELECT count(*) FROM ({sql('clean_landings')}) WHERE rec_class IS NULL").fetchone()[0]
    for r in exact.itertuples():
        if r.n >= 0.011 * total:
            assert r.c in top.index and abs(top.loc[r.c, "approx_rows"] - r.n) <= 0.001 * total
        if r.n < 0.009 * total:
            assert r.c not in top.index
    distinct = cv.approx_distinct_records(spark, odd).toPandas()
    ex = con.execute(
        "SELECT u.submitter_id, count(*) AS row_count, count(DISTINCT record_id) AS d FROM landings l JOIN uploads u USING (upload_id) "
        "WHERE record_id IS NOT NULL GROUP BY 1"
    ).df()
    m = distinct.merge(ex, on=["submitter_id", "row_count"], how="outer")
    assert len(m) == len(ex) == len(distinct)
    assert (np.abs(m.approx_records - m.d) <= np.ceil(0.05 * m.d)).all()


def test_class_summary_matches_sql(spark, odd, con):
    got = cv.mass_summary_by_class(spark, odd).toPandas()
    exp = con.execute(sql("class_mass_summary")).df()
    assert_frames_match(got, exp, ["rec_class"], rtol=1e-9)
