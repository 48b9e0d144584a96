"""Falls and name matches against comparing every pair."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfit.functions.geo import valid_place
from tabfit.operators.bucketed_catalogue import BucketedCatalogue
from tabfit.operators.catalog import current_catalog
from tabfit.operators.connected import connected_components
from tabfit.plans import catalogue_places
from tabfit.sources.tables import read_table
from tests.helpers import duck, sql

RADIUS = 6371.0088


def _km(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    a, b, c, d = map(np.radians, (lat, lon, lats, lons))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.minimum(1, np.sqrt(h)))


def _placed(rows: pd.DataFrame) -> pd.DataFrame:
    ok = rows["reclat"].between(-90, 90) & rows["reclong"].between(-180, 180) & ~((rows["reclat"] == 0) & (rows["reclong"] == 0))
    return rows[ok].reset_index(drop=True)


def _expected_falls(records: pd.DataFrame, km: float) -> dict[int, tuple[int, int, float]]:
    want = {}
    for _, group in records.groupby(records["rec_class"].str.strip()):
        ids, lats, lons = (group[c].to_numpy() for c in ("record_id", "reclat", "reclong"))
        left = set(range(len(ids)))
        while left:
            fall, todo = set(), [left.pop()]
            while todo:
                at = todo.pop()
                fall.add(at)
                near = [i for i in np.flatnonzero(_km(lats[at], lons[at], lats, lons) <= km) if i in left]
                left.difference_update(near)
                todo += near
            members = sorted(fall)
            masses = [m for m in group["mass"].to_numpy()[members] if math.isfinite(m)]
            want |= {int(ids[i]): (int(ids[members].min()), len(members), float(sum(masses))) for i in members}
    return want


@pytest.mark.parametrize("km", [0.5, 150.0])
def test_falls_of_the_odd_catalogue(spark, odd, km):
    """The odd catalogue has few close finds, so a longer distance gives it chains."""
    records = _placed(duck(odd).execute(sql("current_catalogue")).df())
    want = _expected_falls(records[records["rec_class"].notna()], km)
    current = current_catalog(read_table(spark, odd, "landings")).where(valid_place() & F.col("rec_class").isNotNull())
    found = catalogue_places.fall_groups(spark, odd) if km == 0.5 else catalogue_places.falls(current, km)
    got = {r.record_id: r for r in found.collect()}
    assert got.keys() == want.keys()
    assert km == 0.5 or max(n for _, n, _ in want.values()) > 10
    for record, (fall, n, mass) in want.items():
        row = got[record]
        assert (row.fall_id, row.fall_records) == (fall, n)
        assert math.isclose(row.fall_mass_g, mass, rel_tol=1e-9, abs_tol=1e-9)


def test_falls_follow_chains_over_the_date_line(spark):
    """A chain of stones 0.4 km apart that crosses 180 degrees, many stones at one place, and another class between."""
    step = math.degrees(0.4 / RADIUS)
    rows = [(i, "L6", 1.0, 0.5, (180 - 15 * step + i * step + 180) % 360 - 180) for i in range(30)]
    rows += [(100 + i, "H5", None if i else math.inf, 45.0, 7.0) for i in range(50)] + [(200, "L6", 2.0, 45.0, 7.0)]
    got = catalogue_places.falls(spark.createDataFrame(rows, "record_id long, rec_class string, mass double, reclat double, reclong double"))
    assert {(r.fall_id, r.fall_records, r.fall_mass_g) for r in got.collect()} == {(0, 30, 30.0), (100, 50, 0.0), (200, 1, 2.0)}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(1000, 100 + i) for i in range(30)] + [(7, 7), (500, 501), (501, 500)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 130), 1000]} | {501: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_without_id_find_their_record(spark, odd, tmp_path):
    con = duck(odd)
    records = _placed(con.execute(sql("current_catalogue")).df())
    records = records[records["name"].notna()]
    keys = records["name"].str.strip().str.lower().to_numpy()
    rows = con.execute("SELECT upload_id, line_no, name, reclat, reclong FROM landings WHERE record_id IS NULL").df()
    want = []
    for r in rows.itertuples():
        place = len(_placed(pd.DataFrame([{"reclat": r.reclat, "reclong": r.reclong}])))
        name = r.name.strip().lower() if isinstance(r.name, str) else ""
        same = records[keys == name] if name and place else records[:0]
        km = _km(r.reclat, r.reclong, same["reclat"].to_numpy(float), same["reclong"].to_numpy(float))
        near = sorted((round(float(d), 9), int(i)) for d, i in zip(km, same["record_id"], strict=True) if d <= 5)
        want.append((r.upload_id, r.line_no, len(near), near[0][1] if near else -1))
    path = str(tmp_path / "catalogue")
    got = catalogue_places.unnumbered_row_matching(spark, odd, path).collect()
    assert sorted((r.upload_id, r.line_no, r.candidates, -1 if r.matched_record_id is None else r.matched_record_id) for r in got) == sorted(want)
    assert all((r.distance_km is None) == (r.candidates == 0) for r in got)
    # Merged rows are versions of their records now: no stored version of a matched record is older than its row.
    times = spark.read.parquet(f"{odd}/landings.parquet").where("record_id IS NULL").select("upload_id", "line_no", F.col("received_at").alias("sent"))
    matched = spark.createDataFrame([(r.upload_id, r.line_no, r.matched_record_id) for r in got if r.candidates], "upload_id long, line_no int, record_id long")
    stored = BucketedCatalogue(spark, path).rows().select("record_id", "received_at")
    assert matched.join(times, ["upload_id", "line_no"]).join(stored, "record_id").where("received_at < sent").count() == 0


def test_nearest_record_of_the_name_wins(spark):
    records = [(3, "Alpha", 10.0, 20.0), (2, "alpha ", 10.0, 20.0), (1, "ALPHA", 10.03, 20.0), (9, "Alpha", 10.2, 20.0), (4, " ", 10.0, 20.0)]
    rows = [(1, " aLPHA", 10.001, 20.0), (1, " aLPHA", 10.001, 20.0), (2, " ", 10.0, 20.0), (3, None, 10.0, 20.0), (4, "Alpha", None, 20.0), (5, "Beta", 10.0, 20.0)]
    schema = "name string, reclat double, reclong double"
    got = catalogue_places.match_by_name(spark.createDataFrame(rows, f"line_no int, {schema}"), spark.createDataFrame(records, f"record_id long, {schema}"))
    assert sorted((r.line_no, r.candidates, r.matched_record_id or 0) for r in got.collect()) == [(1, 3, 2), (1, 3, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
