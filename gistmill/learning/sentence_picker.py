"""Classifier trained on editors' selections to predict whether a sentence belongs in its document's summary."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, size, try_divide

from gistmill.functions.text import tokens

FEATURES = (
    "log_rank",
    "rank_share",
    "has_terms",
    "position_share",
    "earliness",
    "log_words",
    "has_name",
    "has_number",
)


def with_features(ranked_sentences: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to the output of ``sentence_tables.rank_sentences``. No feature uses the label."""
    features = {
        "log_rank": log1p(coalesce("rank", lit(0.0))),
        "rank_share": coalesce(try_divide(col("rank_pos") - 0.5, "n_nodes"), lit(1.0)),
        "has_terms": col("rank").isNotNull(),
        "position_share": col("text_pos") / col("n_sentences"),
        "earliness": 1 / (col("text_pos") + 1),
        "log_words": log1p(size(tokens("sentence"))),
        "has_name": col("sentence").rlike(r"\S\s+\p{Lu}\p{Ll}"),
        "has_number": col("sentence").rlike(r"\d"),
    }
    return ranked_sentences.withColumns(
        {name: features[name].cast("double") for name in FEATURES}
    )


def train(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Requires at least one row with ``FEATURES`` and the label ``picked``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(
        labelCol="target", family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[assembler, lr]).fit(
        training_df.withColumn("target", col("picked").cast("double"))
    )


def with_scores(sentences: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of being selected, to rows with ``FEATURES``."""
    return model.transform(sentences).select(
        *sentences.columns, vector_to_array("probability")[1].alias("score")
    )
