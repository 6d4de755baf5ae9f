"""Regression model that predicts a summary's human rating from its text, the reference summary and the system name."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    greatest,
    least,
    lit,
    log1p,
    size,
    sqrt,
    try_divide,
    zeroifnull,
)

from gistmill.functions.scores import tokens_or_empty
from gistmill.functions.text import Analyzer
from gistmill.operators.evaluation import (
    HIGHEST_RATING,
    LOWEST_RATING,
    with_pair_similarity,
)

FEATURES = (
    "cosine",
    "root_cosine",
    "comparable",
    "precision",
    "recall",
    "variety",
    "log_words",
    "length_gap",
)


def with_features(pairs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add the ``FEATURES`` columns to summary pairs. Feature values are never null."""
    n_predicted = size("predicted_words")
    n_true = size("true_words")
    n_distinct = size(array_distinct("predicted_words"))
    n_shared = col("n_shared")
    features = {
        "cosine": col("similarity"),
        "root_cosine": sqrt("similarity"),
        "comparable": col("similarity").isNotNull(),
        "precision": try_divide(n_shared, n_distinct),
        "recall": try_divide(n_shared, size(array_distinct("true_words"))),
        "variety": try_divide(n_distinct, n_predicted),
        "log_words": log1p(n_predicted),
        "length_gap": F.abs(log1p(n_predicted) - log1p(n_true)),
    }
    return (
        with_pair_similarity(pairs, analyzer)
        .withColumn("predicted_words", tokens_or_empty("predicted_summary"))
        .withColumn("true_words", tokens_or_empty("true_summary"))
        .withColumn("n_shared", size(array_intersect("predicted_words", "true_words")))
        .select(
            *pairs.columns,
            *[
                zeroifnull(features[name].cast("double")).alias(name)
                for name in FEATURES
            ]
        )
    )


def train(training_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression. Requires at least one row with ``FEATURES``, ``system_name`` and ``rating``.

    System names are feature-hashed, so the model has a fixed size and handles unseen systems.
    """
    stages = [
        FeatureHasher(inputCols=["system_name"], outputCol="system", numFeatures=256),
        VectorAssembler(inputCols=[*FEATURES, "system"], outputCol="features"),
        LinearRegression(labelCol="rating", regParam=0.02, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(training_df)


def with_predictions(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_rating``, clipped to the rating scale, to rows with ``FEATURES`` and ``system_name``."""
    clipped_rating = greatest(
        lit(float(LOWEST_RATING)), least(lit(float(HIGHEST_RATING)), "prediction")
    )
    return model.transform(pairs).select(
        *pairs.columns, clipped_rating.alias("predicted_rating")
    )
