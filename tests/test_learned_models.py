"""The boosted mass model on rows made up for the test."""

import numpy as np
import pandas as pd

from tabfit.plans import learned_models
from tabfit.sources.tables import LANDINGS


def test_boosting_reads_sums_by_bins(spark, tmp_path, monkeypatch):
    """Its trees are trained on a bounded number of rows and still find what a straight line misses."""
    rng = np.random.default_rng(1)
    n = 4000
    year, lat, long = rng.choice(np.arange(1950, 2000, 10), n), rng.choice([-60.0, -20.0, 20.0, 60.0], n), rng.choice([0.0, 50.0, 100.0], n)
    y = 3 + 2.0 * (np.abs(lat) > 40) + rng.normal(0, 0.1, n)
    rows = pd.DataFrame({"upload_id": 1, "line_no": np.arange(n) + 2, "mass": np.expm1(y), "year": year, "reclat": lat, "reclong": long})
    rows["received_at"] = pd.Timestamp("2026-01-01", tz="UTC")
    typed = spark.createDataFrame(rows)
    typed.select(*(typed[f.name].cast(f.dataType) if f.name in rows else learned_models.F.lit(None).cast(f.dataType).alias(f.name) for f in LANDINGS)).write.parquet(f"{tmp_path}/landings.parquet")

    read, fit = [], learned_models.GBTRegressor.fit
    monkeypatch.setattr(learned_models.GBTRegressor, "fit", lambda self, data, *a: read.append(data.count()) or fit(self, data, *a))
    got = learned_models.mass_nonlinear_model(spark, str(tmp_path)).toPandas()
    assert read and max(read) <= 2 * 5 * 4 * 3
    error = got["prediction"].to_numpy() - y[got["line_no"].to_numpy() - 2]
    assert len(got) > n / 10 and np.sqrt(np.mean(error**2)) < 0.2
