"""Queries that train a model on the corpus and apply it."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, size

from gistmill.functions.boundaries import news_sentences, plain_sentences
from gistmill.functions.grammar import grammar_sentences
from gistmill.functions.ranking import round_score
from gistmill.learning import rating_predictor, sentence_picker
from gistmill.learning.boundaries import (
    learn_boundaries,
    learned_sentences,
    split_with_model,
)
from gistmill.learning.topics import assign_topics, compute_topic_similarity
from gistmill.learning.word_vectors import learn_word_vectors, summarize_with_embeddings
from gistmill.operators.evaluation import (
    HIGHEST_RATING,
    LOWEST_RATING,
    distinct_pairs,
    aggregate_editor_labels,
    mean_ratings,
)
from gistmill.operators.sentence_tables import rank_feed
from gistmill.operators.skew import colocate, top_n_per_group, repartition_small_input
from gistmill.operators.splitter_scores import score_splitters
from gistmill.operators.textrank import summarize
from gistmill.operators.tfidf import compute_document_weights
from gistmill.sources.corpus import Corpus
from gistmill.workspace import materialize, new_scratch_path

# IDs divisible by this value are held out of training for evaluation.
HOLDOUT_DIVISOR = 5


def learn_sentence_picker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on editor labels, save the model to ``output``, and score every live sentence with the saved model.

    If the training set is empty, every score defaults to 0.5.
    """
    corpus = Corpus(spark, data_dir)
    sentences = materialize(
        sentence_picker.with_features(
            rank_feed(corpus.table("live_sentences"), corpus.analyzer)
        )
        .select("sent_id", "doc_id", _is_held_out("doc_id"), *sentence_picker.FEATURES)
        .join(
            aggregate_editor_labels(corpus.table("sentence_picks")), "sent_id", "left"
        )
    )
    training = sentences.filter(~col("held_out") & col("picked").isNotNull())
    if training.isEmpty():
        predictions = sentences.withColumn("score", lit(0.5))
    else:
        predictions = sentence_picker.with_scores(
            sentences,
            _save_and_reload_model(spark, sentence_picker.train(training), output),
        )
    return predictions.select(
        "sent_id", "doc_id", "held_out", col("picked").alias("label"), "score"
    )


def learn_rating_predictor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on human ratings, save the model to ``output``, and score every summary pair with the saved model.

    If the training set is empty, every prediction defaults to the midpoint of the rating scale.
    """
    corpus = Corpus(spark, data_dir)
    pairs = materialize(
        rating_predictor.with_features(
            repartition_small_input(corpus.table("summary_pairs")), corpus.analyzer
        )
        .select(
            "pair_id",
            "system_name",
            _is_held_out("pair_id"),
            *rating_predictor.FEATURES
        )
        .transform(distinct_pairs)
        .join(mean_ratings(corpus.table("summary_ratings")), "pair_id", "left")
    )
    training = pairs.filter(~col("held_out") & col("rating").isNotNull())
    if training.isEmpty():
        predictions = pairs.withColumn(
            "predicted_rating", lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    else:
        predictions = rating_predictor.with_predictions(
            pairs,
            _save_and_reload_model(spark, rating_predictor.train(training), output),
        )
    return predictions.select("pair_id", "held_out", "rating", "predicted_rating")


def learn_topic_digests(
    spark: SparkSession, data_dir: str, n_topics: int = 12
) -> DataFrame:
    """Return each article's topic and its similarity to that topic.

    The most similar article in each topic also has its summary in the ``digest`` column.
    """
    corpus = Corpus(spark, data_dir)
    articles = corpus.articles()
    weights = materialize(compute_document_weights(articles, corpus.analyzer))
    similarities = compute_topic_similarity(
        weights, assign_topics(articles, corpus.analyzer, n_topics, weights=weights)
    )
    representatives = top_n_per_group(
        similarities, ["topic"], [round_score("closeness").desc(), "doc_id"], 1
    )
    # Safe to broadcast: there is only one ID per topic.
    digests = summarize(
        articles.join(broadcast(representatives.select("doc_id")), "doc_id"),
        corpus.analyzer,
    )
    return similarities.join(
        digests.select("doc_id", col("summary").alias("digest")), "doc_id", "left"
    )


def summarize_by_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by ranking sentences on semantic similarity, using word embeddings trained on the same articles."""
    corpus = Corpus(spark, data_dir)
    vectors = learn_word_vectors(corpus.articles(), corpus.analyzer)
    summaries = summarize_with_embeddings(corpus.articles(), vectors, corpus.analyzer)
    return summaries.select(
        "doc_id", "n_nodes", size("chosen").alias("n_chosen"), "summary"
    )


def learn_sentence_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles into sentences using abbreviations and sentence starters learned from the same articles."""
    articles = Corpus(spark, data_dir).articles()
    return split_with_model(articles, learn_boundaries(articles))


def score_sentence_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the four splitters against proofreader labels, by punctuation mark type.

    Covers both archive and feature articles.
    """
    corpus = Corpus(spark, data_dir)
    archive = corpus.articles()
    labels = corpus.table("boundary_marks")
    articles = archive.union(
        corpus.table("feature_articles", "doc_id", "text").join(
            archive, "doc_id", "left_anti"
        )
    )
    labeled = colocate(
        articles.join(labels.select("doc_id").distinct(), "doc_id"), ["doc_id"]
    )
    splits = {
        "basic": plain_sentences("text"),
        "news": news_sentences("text", corpus.abbreviations),
        "grammar": grammar_sentences("text"),
        "learned": col("sentences"),
    }
    predicted = learned_sentences(labeled, learn_boundaries(articles))
    return score_splitters(
        labeled.join(predicted.hint("merge"), "doc_id").withColumns(splits),
        list(splits),
        labels,
    )


def _is_held_out(id_column: str) -> Column:
    return (col(id_column) % HOLDOUT_DIVISOR == 0).alias("held_out")


def _save_and_reload_model(
    spark: SparkSession, model: PipelineModel, model_dir: str | None
) -> PipelineModel:
    model_dir = model_dir or new_scratch_path(spark, "model")
    model.save(model_dir)
    return PipelineModel.load(model_dir)
