"""Labelled hotel reviews: declared-schema scan and a sentiment classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

REVIEW_SCHEMA = "label int, review string"


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled reviews from CSV text with a header line, using the declared schema."""
    return spark.read.csv(path, header=True, schema=REVIEW_SCHEMA)


def labelled_text_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled reviews with the declared two-column schema, rows unchanged."""
    r = read_table(spark, tables, "reviews")
    return r.select(F.col("label").cast("int").alias("label"), F.col("review").cast("string").alias("review"))


LABELLED_TEXT_SCAN_SQL = "SELECT label, review FROM reviews"


def sentiment_pipeline(num_features: int = 1 << 18, reg: float = 0.5):
    """Tokens of letters or digits, hashed term frequencies, IDF weights, logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", gaps=False, pattern=r"[\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg, maxIter=50),
    ])


def tuned_sentiment_model(train: DataFrame, regs=(0.05, 0.5, 2.0), folds: int = 3):
    """Fit the pipeline, choosing the regularisation by k-fold cross-validation on ``train`` only."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    pipeline = sentiment_pipeline()
    lr = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, numFolds=folds, seed=7, parallelism=len(regs),
                        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"))
    return cv.fit(train).bestModel


def review_sentiment(spark: SparkSession, tables: str, test_fraction_pct: int = 20) -> DataFrame:
    """Train a sentiment classifier on most reviews and score every review.

    Rows are split deterministically by a hash of the review text, so copies of one review fall
    on the same side and the held-out part is never seen in training. Returns ``label, review,
    split, prediction, p_positive``.
    """
    r = labelled_text_scan(spark, tables).withColumn("_text", F.coalesce("review", F.lit("")))
    r = r.withColumn("split", F.when(F.pmod(F.xxhash64("_text"), F.lit(100)) < test_fraction_pct, F.lit("test"))
                     .otherwise(F.lit("train")))
    model = tuned_sentiment_model(r.where(F.col("split") == "train"))
    scored = model.transform(r)
    from pyspark.ml.functions import vector_to_array

    return scored.select("label", "review", "split", F.col("prediction").cast("int").alias("prediction"),
                         F.get(vector_to_array("probability"), 1).alias("p_positive"))
