"""Cross-validation, per-upload and resampled fits against direct least squares on the rows."""

import numpy as np
import pandas as pd
import pytest

from tabfit.plans import model_variants
from tests.helpers import duck, model_views

X = ["year", "reclat", "reclong"]


@pytest.fixture(scope="module")
def clean(sf001):
    return duck(sf001, model_views()).execute("SELECT *, bucket >= 8000 AS is_test FROM clean").df()


def _design(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[X].to_numpy(float)])


def _direct(rows: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(_design(rows), rows["log_mass"].to_numpy(float), rcond=None)[0]


def _errors(rows: pd.DataFrame, b: np.ndarray) -> tuple[float, float]:
    y = rows["log_mass"].to_numpy(float)
    sse = ((y - _design(rows) @ b) ** 2).sum()
    sst = ((y - y.mean()) ** 2).sum()
    return np.sqrt(sse / len(y)), 1 - sse / sst if sst > 0 else np.nan


def test_cross_validation_equals_direct_fits(spark, sf001, clean):
    got = model_variants.kfold_cross_validation(spark, sf001).toPandas().set_index("fold").sort_index()
    assert list(got.index) == list(range(5))
    fold = clean["bucket"] % 5
    for k, row in got.iterrows():
        own, others = clean[fold == k], clean[fold != k]
        assert (row.train_rows, row.eval_rows) == (len(others), len(own))
        assert np.allclose([row.rmse_log, row.r2_log], _errors(own, _direct(others)), rtol=1e-8)


def test_held_out_errors_of_each_upload(spark, sf001, clean):
    got = model_variants.per_upload_holdout_metrics(spark, sf001).toPandas().set_index("upload_id")
    fitted = model_variants.per_upload_metrics(spark, sf001).where("status = 'ok'").toPandas()
    assert sorted(got.index) == sorted(fitted["upload_id"])
    finite = np.isfinite(clean[["log_mass", *X]].astype(float)).all(axis=1)
    shared = _direct(clean[~clean["is_test"]])
    for upload, row in got.iterrows():
        mine = clean[clean["upload_id"] == upload]
        held = mine[mine["is_test"] & finite[mine.index]]
        assert row.test_rows == len(held)
        figures = row[["rmse_log", "r2_log", "catalogue_rmse_log", "catalogue_r2_log"]].to_numpy(float)
        if len(held):
            want = [*_errors(held, _direct(mine[~mine["is_test"]])), *_errors(held, shared)]
            assert np.allclose(figures, want, rtol=1e-6, equal_nan=True), upload
        else:
            assert np.isnan(figures).all()


def test_bootstrap_spreads_like_the_theory_says(spark, sf001, clean):
    got = model_variants.bootstrap_coefficient_intervals(spark, sf001).toPandas().set_index("term")
    train = clean[~clean["is_test"]]
    b, design = _direct(train), _design(train)
    bread = np.linalg.inv(design.T @ design)
    residuals = train["log_mass"].to_numpy(float) - design @ b
    # Copies of a row are always drawn together.
    scores = pd.DataFrame(design * residuals[:, None]).groupby([train["upload_id"].to_numpy(), train["line_no"].to_numpy()]).sum().to_numpy()
    errors = np.sqrt(np.diag(bread @ scores.T @ scores @ bread))
    for i, term in enumerate(["intercept", *X]):
        row = got.loc[term]
        assert row.estimate == pytest.approx(b[i], rel=1e-6)
        assert row.std_error == pytest.approx(errors[i], rel=0.25)
        assert row.lower_95 < row.estimate < row.upper_95
