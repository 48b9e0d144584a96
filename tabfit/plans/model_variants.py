"""Variants of the log-mass model: per group, cross-validated, penalised, iterative, resampled.

All of them reuse the clean rows, label and md5 split of the catalogue model, and the
moments-then-solve least squares: a fit costs one aggregation over the rows, however many
groups, folds, penalties or resamples it covers.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.model_columns import clip_negative, inverse_log, is_clean, log_target, split_bucket, trimmed
from tabfit.operators.least_squares import coefficient_schema, moment_columns, predict_with, solve_moments_batch, squared_error
from tabfit.operators.moments import Moments
from tabfit.plans.catalogue_model import CatalogueModel, model_rows, scaling, standardize
from tabfit.session import checkpoint, ship_package
from tabfit.sources.tables import read_table
from tabfit.spec import CATALOGUE

FEATURES = list(CATALOGUE.features)
LABEL = CATALOGUE.label


def _rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return model_rows(read_table(spark, data_dir, "landings"), CATALOGUE, keep)


def _coef_cols(prefix: str = "") -> list[Column]:
    return [F.col("intercept").alias(prefix + "intercept")] + [
        F.col(f"coef_{f}").alias(f"{prefix}coef_{f}") for f in FEATURES
    ]


def trimmed_class(c: str = "rec_class") -> Column:
    """Classification with surrounding white space removed; case and inner text kept."""
    return trimmed(c)


# ----------------------------------------------------------------------------- per group fits


def fit_per_group(rows: DataFrame, by: str, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Least squares per value of ``by`` on that group's training rows.

    The aggregation runs over all of the group's rows, so groups without training rows still
    appear (status 'failed', reason 'no training rows'); ``extra_aggs`` add counts to it.
    """
    ship_package(rows.sparkSession)
    train = ~F.col("is_test") & F.col("_clean")
    aggs = moment_columns(FEATURES, LABEL, where=train) + list(extra_aggs or [])
    moments = rows.groupBy(by).agg(*aggs)
    extra_names = [c for c in moments.columns if c not in {by} and not _is_moment(c)]
    schema = coefficient_schema([rows.schema[by]], FEATURES)
    for name in extra_names:
        schema = schema.add(moments.schema[name])

    def solve(batches):
        for pdf in batches:
            out = solve_moments_batch(pdf, [by], FEATURES)
            for name in extra_names:
                out[name] = pdf[name].to_numpy()
            yield out

    return moments.mapInPandas(solve, schema)


def _is_moment(name: str) -> bool:
    return name in {"n", "bad_labels", "m_y", "v_y"} or name.startswith(("m_", "c_", "cy_"))


def _flagged_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landings rows with the clean flag; label, bucket and side on the clean ones."""
    spec = CATALOGUE
    df = read_table(spark, data_dir, "landings").select(*spec.key, "rec_class", *spec.features, spec.target)
    clean = is_clean(spec)
    return (
        df.withColumn("_clean", clean)
        .withColumn(spec.label, F.when(clean, log_target(spec.target)))
        .withColumn("bucket", split_bucket(spec))
        .withColumn("is_test", clean & (F.col("bucket") >= F.lit(spec.train_buckets)))
    )


def _per_upload_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _flagged_landings(spark, data_dir)

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    extra = [
        F.count(F.lit(1)).alias("rows_read"),
        count_if(F.col("_clean")).alias("clean_rows"),
        count_if(F.col("is_test")).alias("test_rows"),
    ]
    # One row per upload: written once so the fits are not recomputed by each consumer.
    return checkpoint(fit_per_group(rows, "upload_id", extra)), rows


def per_upload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: counts, fit status and reason, training RMSE and R^2 of its own model."""
    fits, rows = _per_upload_fits(spark, data_dir)
    ok = fits.where(F.col("status") == "ok").select("upload_id", *_coef_cols("b_"), F.col("label_mean").alias("b_my"))
    train = rows.where(F.col("_clean") & ~F.col("is_test")).join(ok, "upload_id")
    resid = F.col(LABEL) - predict_with("b_", FEATURES)
    dev = F.col(LABEL) - F.col("b_my")
    sse = train.groupBy("upload_id").agg(
        F.sum(resid * resid).alias("_sse"), F.sum(dev * dev).alias("_sst"), F.count(F.lit(1)).alias("_n")
    )
    return fits.join(sse, "upload_id", "left").select(
        "upload_id",
        "rows_read",
        "clean_rows",
        F.col("n").alias("train_rows"),
        "test_rows",
        "status",
        "reason",
        F.when(F.col("status") == "ok", F.sqrt(F.col("_sse") / F.col("_n"))).alias("training_rmse"),
        F.when((F.col("status") == "ok") & (F.col("_sst") > 0), 1 - F.col("_sse") / F.col("_sst")).alias("training_r2"),
    )


def per_upload_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's own model and the catalogue-wide model, measured on the upload's held-out rows.

    Only rows with a finite label and finite features count. Uploads without a model of their own have no row. Both
    errors follow from the moments of the held-out rows, which the aggregation that fits the models also gathers: rows
    aren't joined with models, so an upload that holds a third of all rows is no burden.
    """
    catalogue = CatalogueModel(read_table(spark, data_dir, "landings")).model
    finite = [F.abs(F.col(c).cast("double")) < float("inf") for c in (LABEL, *FEATURES)]
    held_out = F.coalesce(reduce(lambda a, b: a & b, finite, F.col("is_test")), F.lit(False))
    fits = fit_per_group(_flagged_landings(spark, data_dir), "upload_id", moment_columns(FEATURES, LABEL, where=held_out, prefix="held_"))
    own = squared_error(F.col("intercept"), [F.col(f"coef_{f}") for f in FEATURES], "held_")
    shared = squared_error(F.lit(catalogue.intercept), [F.lit(b) for b in catalogue.coefficients], "held_")

    def r2(error: Column) -> Column:
        return F.when(F.col("held_v_y") > 0, 1 - error / F.col("held_v_y"))

    return fits.where(F.col("status") == "ok").select(
        "upload_id", F.col("held_n").alias("test_rows"), F.sqrt(own).alias("rmse_log"), r2(own).alias("r2_log"),
        F.sqrt(shared).alias("catalogue_rmse_log"), r2(shared).alias("catalogue_r2_log"),
    )


def per_upload_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per upload from its own training rows; predictions for its held-out rows."""
    fits, rows = _per_upload_fits(spark, data_dir)
    ok = fits.where(F.col("status") == "ok").select("upload_id", *_coef_cols("b_"))
    p = predict_with("b_", FEATURES)
    return (
        rows.where(F.col("is_test"))
        .join(ok, "upload_id")
        .select("upload_id", "line_no", p.alias("prediction"))
        .withColumn("clipped_prediction", clip_negative(inverse_log("prediction")))
    )


def per_class_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per classification (trimmed, case kept) with training and test RMSE."""
    rows = (
        _flagged_landings(spark, data_dir)
        .where(F.col("_clean"))
        .withColumn("rec_class", trimmed_class())
        .where(F.col("rec_class").isNotNull())
    )
    fits = fit_per_group(rows, "rec_class")
    ok = fits.where(F.col("status") == "ok").select("rec_class", F.col("n").alias("train_rows"), *_coef_cols("b_"))
    resid = F.col(LABEL) - predict_with("b_", FEATURES)
    err = (
        rows.join(ok.select("rec_class", *_coef_cols_prefixed()), "rec_class")
        .groupBy("rec_class")
        .agg(
            F.avg(F.when(~F.col("is_test"), resid * resid)).alias("_mse_train"),
            F.avg(F.when(F.col("is_test"), resid * resid)).alias("_mse_test"),
        )
    )
    return ok.join(err, "rec_class").select(
        "rec_class",
        "train_rows",
        F.col("b_intercept").alias("intercept"),
        *[F.col(f"b_coef_{f}").alias(f"coef_{f}") for f in FEATURES],
        F.sqrt("_mse_train").alias("training_rmse"),
        F.sqrt("_mse_test").alias("test_rmse"),
    )


def _coef_cols_prefixed() -> list[str]:
    return ["b_intercept"] + [f"b_coef_{f}" for f in FEATURES]


# ----------------------------------------------------------------------------- cross-validation

FOLDS = 5


def kfold_cross_validation(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Five-fold cross-validation over all clean rows, folds = split bucket mod 5.

    One aggregation gives the moments of every fold. A fold's model is fitted on the sum of the others' moments and
    measured on its own, so each row is read once and never copied; one row a fold reaches the driver.
    """
    fold = (F.col("bucket") % folds).cast("int").alias("fold")
    found = _rows(spark, data_dir).groupBy(fold).agg(*moment_columns(FEATURES, LABEL)).toPandas()
    if found["bad_labels"].sum():
        raise ValueError(f"column '{CATALOGUE.target}': a training label ln({CATALOGUE.target} + 1) is null or infinite")
    parts = {int(row["fold"]): Moments.of(row, FEATURES) for _, row in found.iterrows()}
    out = []
    for k, own in parts.items():
        others = [part for other, part in parts.items() if other != k]
        if not others:
            raise ValueError(f"fold {k} can't be measured: all rows are in it")
        train = reduce(add, others)
        model = train.fit()
        if model["status"] != "ok":
            raise ValueError(f"column '{CATALOGUE.target}': fit for fold {k} failed ({model['reason']})")
        out.append((k, train.n, own.n, *own.error(model)))
    return spark.createDataFrame(out, "fold int, train_rows long, eval_rows long, rmse_log double, r2_log double")


# ----------------------------------------------------------------------------- ridge path

PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)


def ridge_regularization_path(spark: SparkSession, data_dir: str, penalties=PENALTIES) -> DataFrame:
    """Ridge fits on standardized features for each penalty, with train and test RMSE.

    The training moments are the same for every penalty, so they are aggregated once and the
    small (C + lambda I) b = c systems are solved per penalty.
    """
    rows = _rows(spark, data_dir)
    z = standardize(rows, scaling(rows))
    zf = [f"z_{f}" for f in FEATURES]
    moments = z.agg(*moment_columns(zf, LABEL, where=~F.col("is_test")))
    moments = moments.withColumn("penalty", F.explode(F.array(*[F.lit(float(p)) for p in penalties])))
    schema = coefficient_schema([moments.schema["penalty"]], zf)

    def solve(batches):
        import pandas as pd

        for pdf in batches:
            parts = [solve_moments_batch(pdf[pdf.penalty == p], ["penalty"], zf, ridge=float(p)) for p in pdf.penalty.unique()]
            yield pd.concat(parts) if parts else solve_moments_batch(pdf, ["penalty"], zf)

    fits = moments.mapInPandas(solve, schema).collect()
    out = []
    aggs = []
    for i, r in enumerate(fits):
        p = F.lit(r["intercept"])
        for c in zf:
            p = p + F.lit(r[f"coef_{c}"]) * F.col(c)
        sq = (F.col(LABEL) - p) * (F.col(LABEL) - p)
        aggs += [F.avg(F.when(~F.col("is_test"), sq)).alias(f"tr{i}"), F.avg(F.when(F.col("is_test"), sq)).alias(f"te{i}")]
        out.append((r["penalty"], r["intercept"], *[r[f"coef_{c}"] for c in zf]))
    errors = z.agg(*aggs).first()
    result = [(*o, _sqrt(errors[f"tr{i}"]), _sqrt(errors[f"te{i}"])) for i, o in enumerate(out)]
    schema_out = "penalty double, intercept double, " + ", ".join(f"coef_{f} double" for f in FEATURES)
    return spark.createDataFrame(result, schema_out + ", train_rmse double, test_rmse double")


def _sqrt(v):
    return None if v is None else float(v) ** 0.5


# ----------------------------------------------------------------------------- iterative solver

MAX_PASSES = 100
OBJECTIVE_TOLERANCE = 1e-12


def iterative_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue fit by MLlib's L-BFGS solver: each iteration is a pass over the rows.

    It stops when the relative change of the objective falls below 1e-12, and fails rather
    than return an unconverged answer after 100 passes.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = _rows(spark, data_dir).where(~F.col("is_test"))
    bad = rows.where(F.col(LABEL).isNull() | F.col(LABEL).isin(float("inf"), float("-inf"))).limit(1).count()
    if bad:
        raise ValueError(f"column '{CATALOGUE.target}': a training label is null or infinite")
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    lr = LinearRegression(
        featuresCol="features", labelCol=LABEL, solver="l-bfgs", maxIter=MAX_PASSES,
        tol=OBJECTIVE_TOLERANCE, regParam=0.0, elasticNetParam=0.0, standardization=True,
    )
    model = lr.fit(data)
    passes = model.summary.totalIterations
    history = model.summary.objectiveHistory
    converged = len(history) >= 2 and abs(history[-1] - history[-2]) <= OBJECTIVE_TOLERANCE * max(abs(history[-1]), 1e-300)
    if passes >= MAX_PASSES and not converged:
        raise RuntimeError(f"least squares did not converge in {MAX_PASSES} passes")
    terms = [("intercept", float(model.intercept), passes)]
    terms += [(f, float(b), passes) for f, b in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double, passes int")


# ----------------------------------------------------------------------------- bootstrap

REPLICATES = 200
#: Rows are resampled in this many random blocks.
BLOCKS = 4096


def _poisson1(u: Column) -> Column:
    """Poisson(1) draw from a uniform u in [0, 1) by the inverse CDF (cumulative e^-1 sum k^-1!)."""
    cdf = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
           0.9963401531726563, 0.9994058151824183, 0.9999167588507935, 0.9999897508033253]
    expr = F.when(u < cdf[0], F.lit(0))
    for k, c in enumerate(cdf[1:], start=1):
        expr = expr.when(u < c, F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))


def bootstrap_coefficient_intervals(spark: SparkSession, data_dir: str, replicates: int = REPLICATES, seed: int = 7) -> DataFrame:
    """95% percentile intervals of the raw coefficients from a Poisson bootstrap of training rows.

    A hash of its key puts each training row in one of BLOCKS blocks, and one aggregation adds up every block.
    Each replicate then draws a Poisson(1) weight for every block. The blocks are random sets of rows, so the
    estimates spread as they do when single rows are drawn, but what is copied per replicate has a fixed size.
    Features are centred by their training means first so that the sums stay accurate.
    """
    cm = CatalogueModel(read_table(spark, data_dir, "landings"))
    base = cm.model
    k = len(FEATURES)
    centred = {f"x{i}": F.col(f) - F.lit(m) for i, (f, m) in enumerate(zip(FEATURES, base.means))}
    centred["y"] = F.col(LABEL) - F.lit(base.label_mean)
    terms = {"sw": F.lit(1.0), "sy": F.col("y"), "syy": F.col("y") * F.col("y")}
    terms |= {f"sx{i}": F.col(f"x{i}") for i in range(k)} | {f"sxy{i}": F.col(f"x{i}") * F.col("y") for i in range(k)}
    terms |= {f"sxx{i}_{j}": F.col(f"x{i}") * F.col(f"x{j}") for i in range(k) for j in range(i, k)}
    block = F.pmod(F.xxhash64(F.lit(seed), *CATALOGUE.key), F.lit(BLOCKS)).alias("block")
    train = cm.rows.where(~F.col("is_test")).withColumns(centred)
    blocks = train.groupBy(block).agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    draws = blocks.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "block", "rep"), 11) / F.lit(float(1 << 53))
    weighted = draws.withColumn("w", _poisson1(u)).where(F.col("w") > 0)
    sums = weighted.groupBy("rep").agg(*[F.sum(F.col("w") * F.col(name)).alias(name) for name in terms])

    def mean(name: str) -> Column:
        return F.col(name) / F.col("sw")

    moments = sums.select(
        "rep",
        F.col("sw").cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("bad_labels"),
        (mean("sy") + F.lit(base.label_mean)).alias("m_y"),
        (mean("syy") - mean("sy") * mean("sy")).alias("v_y"),
        *[(mean(f"sx{i}") + F.lit(base.means[i])).alias(f"m_{i}") for i in range(k)],
        *[(mean(f"sxx{i}_{j}") - mean(f"sx{i}") * mean(f"sx{j}")).alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)],
        *[(mean(f"sxy{i}") - mean(f"sx{i}") * mean("sy")).alias(f"cy_{i}") for i in range(k)],
    )
    schema = coefficient_schema([moments.schema["rep"]], FEATURES)

    def solve(batches):
        for pdf in batches:
            yield solve_moments_batch(pdf, ["rep"], FEATURES)

    fits = moments.mapInPandas(solve, schema).where(F.col("status") == "ok")
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value")),
        *[F.struct(F.lit(f).alias("term"), F.col(f"coef_{f}").alias("value")) for f in FEATURES],
    )
    long = fits.select(F.inline(terms))
    estimates = spark.createDataFrame(
        [("intercept", base.intercept)] + list(zip(FEATURES, base.coefficients)), "term string, estimate double"
    )
    return long.groupBy("term").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.stddev_samp("value").alias("std_error"),
        F.percentile("value", 0.025).alias("lower_95"),
        F.percentile("value", 0.975).alias("upper_95"),
    ).join(estimates, "term").select("term", "estimate", "std_error", "lower_95", "upper_95", "replicates")
