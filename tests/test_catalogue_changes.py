"""Catalogue changes over time against direct calculations. Rows made by hand are made up for the test."""

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfit.operators.bucketed_catalogue import BucketedCatalogue
from tabfit.operators.catalog import current_catalog
from tabfit.plans import catalogue_changes as cc
from tabfit.sources.tables import LANDINGS, read_table

ROW = {"upload_id": 1, "line_no": 2, "record_id": 1, "name": "a", "name_type": None, "rec_class": None, "mass": 1.0, "fall": None, "year": 2000, "reclat": 0.0, "reclong": 1.0, "geolocation": None, "notes": None}


def clean_rows(folder):
    rows = pd.read_parquet(f"{folder}/landings.parquet")
    rows = rows[(rows.year > 1900) & rows[["year", "reclat", "reclong", "mass"]].notna().all(axis=1)]
    return rows.assign(y=np.log1p(rows.mass))


def test_merges_rewrite_only_what_changes(spark, odd, tmp_path):
    rows = read_table(spark, odd, "landings")
    store = BucketedCatalogue(spark, str(tmp_path), buckets=16)
    early = rows.where("received_at < '2026-06-01'")
    assert len(store.merge(early)) == 16
    assert store.merge(early) == []
    store.merge(rows)
    want = current_catalog(rows).select("record_id", "upload_id", "line_no", "mass", "year")
    got = store.rows().select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    before = set(glob.glob(f"{tmp_path}/rows/run=*/bucket=*/*.parquet"))
    one = rows.where("record_id IS NOT NULL").limit(1).withColumn("received_at", F.lit("2027-05-01").cast("timestamp")).withColumn("mass", F.lit(12345.0))
    assert len(store.merge(one)) == 1
    new = set(glob.glob(f"{tmp_path}/rows/run=*/bucket=*/*.parquet")) - before
    assert len({f.split("/")[-2] for f in new}) == 1
    assert store.rows().count() == want.count() and store.rows().where("mass = 12345").count() == 1


def test_refresh_twice_changes_nothing(spark, odd, tmp_path):
    first = cc.catalogue_refresh(spark, odd, str(tmp_path)).toPandas().sort_values("record_id").reset_index(drop=True)
    files = set(glob.glob(f"{tmp_path}/catalogue/rows/**/*.parquet", recursive=True))
    second = cc.catalogue_refresh(spark, odd, str(tmp_path)).toPandas().sort_values("record_id").reset_index(drop=True)
    assert set(glob.glob(f"{tmp_path}/catalogue/rows/**/*.parquet", recursive=True)) == files
    pd.testing.assert_frame_equal(first, second, rtol=1e-9)
    assert first.record_id.is_unique
    lacking = first.mass.isna() & (first.year > 1900) & np.isfinite(first.reclat) & np.isfinite(first.reclong)
    assert lacking.any() and (first.estimated_mass.notna() == lacking).all() and (first.estimated_mass[lacking] >= 0).all()


def test_release_changes(spark):
    def version(day, **values):
        return ROW | values | {"received_at": pd.Timestamp(day).to_pydatetime()}

    nan = float("nan")
    rows = [
        version("2026-01-01"), version("2026-08-01", line_no=3, mass=2.0, name=None),
        version("2026-01-01", record_id=2, mass=nan, reclat=0.0), version("2026-08-01", record_id=2, line_no=3, mass=nan, reclat=-0.0),
        version("2026-08-01", record_id=3), version("2027-01-01", record_id=4), version("2026-09-01", record_id=None),
    ]
    frame = spark.createDataFrame([tuple(r[f.name] for f in LANDINGS) for r in rows], LANDINGS)
    got = {r.record_id: (r.change, list(r.changed_columns)) for r in cc.release_changes(frame, "2026-07-01T00:00:00Z", "2027-01-01T00:00:00Z").collect()}
    assert got == {1: ("changed", ["name", "mass"]), 3: ("added", [])}
    assert cc.release_changes(frame, "2026-09-01T00:00:00Z", "2026-09-01T00:00:00Z").count() == 0


def test_random_split(spark, odd):
    sides = cc.weighted_random_split(spark, odd).cache()
    want = clean_rows(odd)
    n, test = sides.count(), sides.where("side = 'test'").count()
    assert n == len(want) and abs(test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    assert sides.exceptAll(cc.weighted_random_split(spark, odd, {"train": 8, "test": 2})).count() == 0
    assert sides.exceptAll(cc.weighted_random_split(spark, odd, seed=43)).count() > 0
    layout = read_table(spark, odd, "landings").repartition(7).where("year > 1900").select("upload_id", "line_no").join(sides.select("upload_id", "line_no").distinct(), ["upload_id", "line_no"], "left_semi")
    assert cc.random_split(layout, {"train": 4, "test": 1}, 42).exceptAll(sides).count() == 0
    copies = spark.range(400).select(F.lit(1).alias("upload_id"), F.lit(2).alias("line_no"))
    assert 40 < cc.random_split(copies, {"train": 4, "test": 1}, 42).where("side = 'test'").count() < 130


def test_backtest_equals_direct_fits(spark, odd):
    rows = clean_rows(odd)
    month = rows.received_at.dt.strftime("%Y-%m-01")
    got = {str(r.month_start): r for r in cc.monthly_model_backtest(spark, odd).collect()}
    assert sorted(got) == sorted(month.unique())
    for m, r in got.items():
        old, own = rows[month < m], rows[month == m]
        assert (r.train_rows, r.eval_rows) == (len(old), len(own))
        x = np.column_stack([np.ones(len(old)), old.year, old.reclat, old.reclong])
        if len(old) < 4 or np.linalg.matrix_rank(x) < 4:
            assert r.rmse_log is None and r.r2_log is None
            continue
        beta = np.linalg.lstsq(x, old.y, rcond=None)[0]
        error = own.y - np.column_stack([np.ones(len(own)), own.year, own.reclat, own.reclong]) @ beta
        assert r.rmse_log == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
        assert r.r2_log == pytest.approx(1 - (error**2).sum() / ((own.y - own.y.mean()) ** 2).sum(), rel=1e-5, abs=1e-8)
