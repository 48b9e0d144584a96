"""Models beyond the linear fit, trained with MLlib on the same clean rows and split.

* ``fall_classifier``: was a meteorite seen falling or found? Gradient-boosted trees on year,
  place and log mass, scored on held-out rows.
* ``mass_nonlinear_model``: log mass from year and place with the linear fit as a base and
  gradient-boosted trees on its residuals; the boosting depth and rounds are chosen on a
  validation slice of the training rows, and the plain linear fit is kept if trees do not help.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.model_columns import clip_negative, inverse_log
from tabfit.plans.catalogue_model import CatalogueModel, model_rows
from tabfit.session import stored
from tabfit.sources.tables import read_table
from tabfit.spec import CATALOGUE

FEATURES = list(CATALOGUE.features)
LABEL = CATALOGUE.label
BINS = 32


def _finite(cols: list[str]) -> F.Column:
    out = F.lit(True)
    for c in cols:
        out = out & ~F.col(c).cast("double").isin(float("inf"), float("-inf"))
    return out


def fall_classifier(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Probability that each held-out record was seen falling ('Fell') rather than found."""
    rows = model_rows(read_table(spark, data_dir, "landings"), keep=["fall"])
    cols = [*FEATURES, LABEL]
    rows = rows.where(F.col("fall").isin("Fell", "Found") & _finite(cols)).withColumn(
        "label", (F.col("fall") == "Fell").cast("int")
    )
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(rows)
    model = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40, stepSize=0.1, seed=seed).fit(
        data.where(~F.col("is_test"))
    )
    scored = model.transform(data.where("is_test"))
    return scored.select(
        "upload_id", "line_no", F.col("label").cast("int"),
        vector_to_array("probability")[1].alias("p_fell"),
    )


def _bins(train: DataFrame) -> Bucketizer:
    """Puts each feature into at most ``BINS`` bins with about as many training rows in each."""
    shares = [i / BINS for i in range(1, BINS)]
    edges = train.approxQuantile(FEATURES, shares, 0.001)
    splits = [[-float("inf"), *sorted({e for e in column if abs(e) < float("inf")}), float("inf")] for column in edges]
    return Bucketizer(splitsArray=splits, inputCols=FEATURES, outputCols=[f"bin_{f}" for f in FEATURES])


def mass_nonlinear_model(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Log-mass predictions for held-out rows from the linear fit plus boosted residual trees.

    Trees of this kind only see which bin a feature falls in, and for squared errors rows with equal bins count like one
    row with their mean and weight. So the rows are summed up by bins once, and every boosting
    round reads at most ``BINS`` ** 3 sums of each part, however long the catalogue is.
    """
    cm = CatalogueModel(read_table(spark, data_dir, "landings"))
    rows = cm.rows.withColumn("base", cm.model.predict())
    train = rows.where(~F.col("is_test"))
    bins = _bins(train)
    places = VectorAssembler(inputCols=bins.getOutputCols(), outputCol="features")
    # Validation slice of the training rows, from the same md5 bucket (never test rows).
    sums = bins.transform(train.withColumn("valid", F.col("bucket") >= 7000)).groupBy("valid", *bins.getOutputCols()).agg(
        F.count(F.lit(1)).cast("double").alias("weight"), F.avg(F.col(LABEL) - F.col("base")).alias("resid")
    )
    sums = places.transform(stored(sums, "binned_residuals"))
    fit_part, valid_part = sums.where("NOT valid"), sums.where("valid")

    def boosted(part: DataFrame, depth: int, rounds: int) -> GBTRegressionModel:
        return GBTRegressor(
            featuresCol="features", labelCol="resid", weightCol="weight", maxBins=BINS, maxDepth=depth, maxIter=rounds, stepSize=0.1, seed=seed
        ).fit(part)

    # The spread within the bins adds the same to all errors, so it is left out.
    base_err = valid_part.select(F.sum(F.col("weight") * F.pow("resid", F.lit(2)))).first()[0]
    best = None
    for depth, rounds in [(3, 30), (5, 40)]:
        miss = F.pow(F.col("resid") - F.col("prediction"), 2)
        err = boosted(fit_part, depth, rounds).transform(valid_part).select(F.sum(F.col("weight") * miss)).first()[0]
        if err is not None and base_err is not None and err < base_err and (best is None or err < best[0]):
            best = (err, depth, rounds)
    test = rows.where("is_test")
    if best is None:
        pred = test.withColumn("prediction", F.col("base"))
    else:
        pred = boosted(sums, *best[1:]).transform(places.transform(bins.transform(test)))
        pred = pred.withColumn("prediction", F.col("base") + F.col("prediction"))
    return pred.select("upload_id", "line_no", "prediction").withColumn(
        "clipped_prediction", clip_negative(inverse_log("prediction"))
    )
