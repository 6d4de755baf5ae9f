"""Word embeddings learned from the corpus, and summarization that links sentences by semantic similarity.

A word's vector covers all its context words, weighted by positive pointwise mutual information (PPMI; Levy and
Goldberg, 2014), so words used in similar contexts get similar vectors. The vectors are built from counts and joins
alone, so unlike with a trained embedding, the vocabulary never has to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
)

from gistmill.functions import sentence_graph
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import explode_sentences, split_documents
from gistmill.operators.graphs import add_reverse_edges
from gistmill.operators.skew import (
    repartition_by_keys,
    join_lookup,
    join_lookup_in_parts,
    estimate_task_count,
    with_running_count,
)
from gistmill.operators.textrank import with_graphs, with_summaries
from gistmill.operators.tfidf import compute_sentence_weights, explode_terms
from gistmill.settings import DEFAULT_SETTINGS, RankSettings
from gistmill.workspace import materialize, materialize_as_parquet


def learn_word_vectors(
    documents: DataFrame, analyzer: Analyzer, n_dims: int = 64, window_size: int = 2
) -> DataFrame:
    """Return the positive entries of unit-norm word vectors as ``word, dimension, strength`` rows.

    Contexts are the terms at most ``window_size`` terms away in a sentence. They are assigned round-robin to the
    ``n_dims`` dimensions in frequency order, so the dimensions are roughly balanced and no context is dropped.
    """
    counts = add_reverse_edges(
        materialize_as_parquet(_count_cooccurrences(documents, analyzer, window_size))
    )
    totals = materialize(counts.groupBy("src").agg(F.sum("together").alias("total")))
    n_pairs = float(totals.agg(F.sum("total")).first()[0] or 0)
    contexts = with_running_count(
        totals.toDF("dst", "dst_total"),
        [],
        [desc("dst_total"), "dst"],
        "place",
        "n_words",
    )

    pairs = join_lookup(
        join_lookup(counts, totals, ["src"], ["dst"]), contexts, ["dst"], ["src"]
    )
    pmi = log(col("together") * n_pairs / col("total") / col("dst_total"))
    # PMI alone favours chance co-occurrences of rare words, which together would outweigh the informative contexts.
    sum_of_squares = F.sum((pmi * col("together")) ** 2)
    bucketed = (
        pairs.filter(pmi > 0).groupBy("src", col("place") % n_dims).agg(sum_of_squares)
    )
    normalized_strength = col("strength") / F.sum("strength").over(
        Window.partitionBy("word")
    )
    return bucketed.toDF("word", "dimension", "strength").withColumn(
        "strength", sqrt(normalized_strength)
    )


def summarize_with_embeddings(
    documents: DataFrame,
    vectors: DataFrame,
    analyzer: Analyzer,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize like ``textrank.summarize``, but extend each term with its embedding to also link paraphrases."""
    vectors = materialize_as_parquet(vectors)
    n_dims = (vectors.agg(F.max("dimension")).first()[0] or 0) + 1
    split_docs = split_documents(documents)
    term_counts = (
        explode_terms(split_docs.select("text"), analyzer, "text")
        .groupBy("word")
        .agg(count("*").alias("n_uses"))
    )
    entries = map_from_entries(collect_list(struct("dimension", "strength")))
    sparse_vectors = (
        vectors.groupBy("word")
        .agg(entries.alias("entries"))
        .join(term_counts.hint("merge"), "word")
    )
    dense = transform(
        sequence(lit(0), lit(n_dims - 1)),
        lambda i: coalesce(col("entries")[i], lit(0.0)),
    )
    embeddings = materialize_as_parquet(
        sparse_vectors.select("word", "n_uses", dense.alias("meaning"))
    )

    weights = compute_sentence_weights(split_docs, analyzer)
    common_terms, *rare_terms = join_lookup_in_parts(
        weights, embeddings, ["word"], ["doc_id"], "n_uses"
    )
    parts = {"common_meanings": common_terms}
    if rare_terms:
        rare_embeddings = rare_terms[0].select(
            "doc_id", "sent_pos", "tf_idf", "meaning"
        )
        parts["rare_meanings"] = repartition_by_keys(
            rare_embeddings, ["doc_id"], estimate_task_count(documents)
        )
    graphs = with_graphs(split_docs, weights)
    for name, terms in parts.items():
        graphs = graphs.join(
            _build_sentence_embeddings(terms, n_dims)
            .toDF("doc_id", name)
            .hint("merge"),
            "doc_id",
            "left",
        )
    return with_summaries(
        graphs, sentence_graph.extended_ranks("graph", list(parts), n_dims, settings)
    ).drop(*parts)


def _build_sentence_embeddings(terms: DataFrame, n_dims: int) -> DataFrame:
    """Return an array of ``(sent_pos, vector)`` per document, summing each sentence's TF-IDF-weighted embeddings."""
    vector = array(*[F.sum(col("tf_idf") * col("meaning")[i]) for i in range(n_dims)])
    sentences = terms.groupBy("doc_id", "sent_pos").agg(vector.alias("vector"))
    return sentences.groupBy("doc_id").agg(collect_list(struct("sent_pos", "vector")))


def _count_cooccurrences(
    documents: DataFrame, analyzer: Analyzer, window_size: int
) -> DataFrame:
    """Count co-occurrences of distinct terms within ``window_size``, as ``src, dst, together`` with ``src < dst``."""
    sentences = explode_sentences(split_documents(documents.select("doc_id", "text")))
    shifted_terms = [
        F.slice("src", offset + 1, size("src")).alias("dst")
        for offset in range(1, window_size + 1)
    ]
    return (
        sentences.select(analyzer.terms("sentence").alias("src"))
        .select(
            inline(concat(*[arrays_zip("src", shifted) for shifted in shifted_terms]))
        )
        .filter(col("src") != col("dst"))
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(count("*").alias("together"))
    )
