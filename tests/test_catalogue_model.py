import math

import numpy as np
import pandas as pd
import pytest
from helpers import assert_frames_match, duck, model_views, sql
from pyspark.sql import functions as F

from tabfit.functions.model_columns import clip_negative, inverse_log, log_target, split_bucket
from tabfit.operators.least_squares import fit_linear_model
from tabfit.plans import catalogue_model as cm


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001, model_views())


def test_report_matches_closed_form(spark, sf001, con):
    got = cm.regression_report(spark, sf001).toPandas()
    exp = con.execute(sql("held_out_mass_predictions")).df()
    assert_frames_match(got, exp, ["upload_id", "line_no", "mass"], rtol=1e-7, atol=1e-7)
    assert (got.clipped_prediction >= 0).all()


def test_metrics_match_closed_form(spark, sf001, con):
    got = cm.regression_metrics(spark, sf001).toPandas()
    exp = con.execute(sql("cleaning_and_fit_metrics")).df()
    assert_frames_match(got, exp, ["rows_read"], rtol=1e-9)


def test_cleaning_outputs_match_sql(spark, sf001, con):
    assert_frames_match(
        cm.cleaning_funnel(spark, sf001).toPandas(), con.execute(sql("cleaning_funnel_per_upload")).df(), ["upload_id"]
    )
    assert_frames_match(
        cm.train_test_assignment(spark, sf001).toPandas(), con.execute(sql("split_assignment")).df(), ["upload_id", "line_no", "bucket"]
    )
    assert_frames_match(
        cm.feature_statistics_job(spark, sf001).toPandas(), con.execute(sql("feature_moments")).df(), ["feature"], rtol=1e-9
    )
    assert_frames_match(
        cm.quarantine_rejected_rows(spark, sf001).toPandas(), con.execute(sql("rejected_rows")).df(), ["upload_id", "line_no", "reason"]
    )
    assert_frames_match(
        cm.clean_observations(spark, sf001).toPandas(), con.execute(sql("labelled_clean_rows")).df(), ["upload_id", "line_no", "mass"]
    )


def test_clean_and_rejected_cover_every_row_once(spark, odd):
    clean = cm.clean_observations(spark, odd).count()
    rejected = cm.quarantine_rejected_rows(spark, odd).count()
    total = spark.read.parquet(f"{odd}/landings.parquet").count()
    assert clean + rejected == total


def test_cube_known_answer(spark):
    """Eight rows at the corners of a cube with an orthogonal residual term: exact coefficients."""
    rows = []
    for a in (-1, 1):
        for b in (-1, 1):
            for c in (-1, 1):
                mass = math.exp(1 + 1.5 * a + 0.5 * b - 0.25 * c + 0.1 * a * b * c) - 1
                rows.append((1960 + 10 * a, 20.0 * b, 50.0 * c, mass))
    df = spark.createDataFrame(rows, "year int, reclat double, reclong double, mass double").withColumn(
        "log_mass", log_target("mass")
    )
    m = fit_linear_model(df, ["year", "reclat", "reclong"], "log_mass", "mass")
    assert m.coefficients == pytest.approx((0.15, 0.025, -0.005), rel=1e-9)
    assert m.intercept + sum(b * x for b, x in zip(m.coefficients, (1960, 0, 0))) == pytest.approx(1.0, rel=1e-9)
    stats = cm.scaling(df.withColumn("upload_id", F.lit(1)).withColumn("line_no", F.lit(1)))
    scaled = [b * stats[f][1] for f, b in zip(["year", "reclat", "reclong"], m.coefficients)]
    assert scaled == pytest.approx([1.5 * math.sqrt(8 / 7), 0.5 * math.sqrt(8 / 7), -0.25 * math.sqrt(8 / 7)], rel=1e-9)


def test_invalid_label_names_the_column(spark):
    df = spark.createDataFrame(
        [(1950, 1.0, 2.0, 5.0), (1960, 3.0, 1.0, -2.0), (1970, 2.0, 5.0, 1.0), (1980, 7.0, 3.0, 9.0), (1990, 1.0, 8.0, 2.0)],
        "year int, reclat double, reclong double, mass double",
    ).withColumn("log_mass", log_target("mass"))
    with pytest.raises(ValueError, match="mass"):
        fit_linear_model(df, ["year", "reclat", "reclong"], "log_mass", "mass")


def test_singular_fit_is_refused(spark):
    df = spark.createDataFrame(
        [(1950, 1.0, 2.0, 5.0), (1950, 3.0, 1.0, 2.0), (1950, 2.0, 5.0, 1.0), (1950, 7.0, 3.0, 9.0), (1950, 1.0, 8.0, 2.0)],
        "year int, reclat double, reclong double, mass double",
    ).withColumn("log_mass", log_target("mass"))
    with pytest.raises(ValueError, match="singular"):
        fit_linear_model(df, ["year", "reclat", "reclong"], "log_mass", "mass")


def test_scalar_edge_cases(spark):
    df = spark.createDataFrame(
        [(0.0,), (-0.5,), (-1.0,), (-2.0,), (float("inf"),), (None,)], "mass double"
    ).select(log_target("mass").alias("y"), clip_negative(F.col("mass")).alias("c"), inverse_log(F.col("mass")).alias("e"))
    got = df.toPandas()
    assert got.y[0] == 0.0
    assert got.y[1] == pytest.approx(math.log(0.5))
    assert got.y[2] == float("-inf")
    assert pd.isna(got.y[3])
    assert got.y[4] == float("inf")
    assert list(got.c[:2]) == [0.0, 0.0] and pd.isna(got.c[5])


def test_split_is_repeatable_and_partition_free(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/landings.parquet").select("upload_id", "line_no")
    a = rows.withColumn("b", split_bucket()).toPandas().sort_values(["upload_id", "line_no"]).reset_index(drop=True)
    b = rows.repartition(13).withColumn("b", split_bucket()).toPandas().sort_values(["upload_id", "line_no"]).reset_index(drop=True)
    assert (a.b.to_numpy() == b.b.to_numpy()).all()
    share = (a.b >= 8000).mean()
    assert 0.17 < share < 0.23


def test_standardized_features_have_unit_scale(spark, sf001):
    z = cm.standardized_features(spark, sf001).toPandas()
    for c in ["z_year", "z_reclat", "z_reclong"]:
        assert abs(z[c].mean()) < 1e-9
        assert z[c].std(ddof=1) == pytest.approx(1.0, rel=1e-9)


def test_coefficients_scaled_and_holdout(spark, sf001, con):
    coef = cm.model_coefficients(spark, sf001).toPandas().set_index("term")
    fit = con.execute("SELECT * FROM fit").df().iloc[0]
    assert coef.loc["year", "raw_coefficient"] == pytest.approx(fit.b1, rel=1e-8)
    assert coef.loc["intercept", "raw_coefficient"] == pytest.approx(fit.b0, rel=1e-8)
    h = cm.holdout_metrics(spark, sf001).toPandas().iloc[0]
    test = con.execute(
        "SELECT log_mass - (b0 + b1*year + b2*reclat + b3*reclong) AS r, mass, "
        "greatest(exp(b0 + b1*year + b2*reclat + b3*reclong) - 1, 0) AS p FROM clean, fit WHERE bucket >= 8000"
    ).df()
    assert h.test_rows == len(test)
    assert h.rmse_log == pytest.approx(np.sqrt((test.r ** 2).mean()), rel=1e-8)
    err = np.sort(np.abs(test.mass - test.p).to_numpy())
    assert h.median_abs_error_grams == pytest.approx(err[math.ceil(len(err) / 2) - 1], rel=1e-9)


def test_preview_rows_are_report_rows(spark, sf001):
    preview = cm.preview_rows(spark, sf001).toPandas()
    report = cm.regression_report(spark, sf001).toPandas()
    assert len(preview) == 20
    merged = preview.merge(report, on=list(report.columns), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def test_dependent_features_still_predict(spark):
    """Latitude repeats longitude and the year is constant: fitted values are those of one feature."""
    import numpy as np

    from tabfit.operators.least_squares import fit_linear_model

    rng = np.random.default_rng(4)
    x = rng.normal(size=60) * 30
    y = 2 + 0.05 * x + rng.normal(size=60)
    frame = spark.createDataFrame([(1950.1, float(a), float(a), float(b)) for a, b in zip(x, y)], "year double, reclat double, reclong double, log_mass double").repartition(5)
    features = ["year", "reclat", "reclong"]
    slope, constant = np.polyfit(x, y, 1)
    model = fit_linear_model(frame, features, "log_mass", "mass", unique=False)
    got = np.array([r for r in frame.select("reclat", model.predict()).collect()])
    assert np.allclose(got[:, 1], constant + slope * got[:, 0], atol=1e-8)

    # With a penalty the coefficients are unique again: both copies share the weight.
    ridge = fit_linear_model(frame, features, "log_mass", "mass", ridge=0.5)
    variance, covariance = x.var(), ((x - x.mean()) * y).mean()
    assert np.allclose(ridge.coefficients, [0, *[covariance / (2 * variance + 0.5)] * 2], atol=1e-8)
