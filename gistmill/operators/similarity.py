"""Cosine similarities between the sentences of a document, for jobs that need explicit pairs.

Ranking does not use this module. Sentences are joined only on shared terms, and a long document's similarity matrix
is split into tiles, so that no task gets more than a tile's worth of any one document. A term is replicated only to
tiles where both blocks contain it, so shuffle size scales with the number of pairs rather than document length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gistmill.functions.arrays import sparse_dot
from gistmill.functions.ranking import round_score
from gistmill.functions.text import Analyzer
from gistmill.operators.documents import explode_sentences
from gistmill.operators.skew import repartition_by_keys, estimate_task_count
from gistmill.operators.tfidf import (
    build_word_window,
    compute_term_frequencies,
    with_tfidf,
    with_normalized_weights,
)
from gistmill.settings import DOC_KEY
from gistmill.workspace import materialize_as_parquet

TILE_SIDE = 256

# Pruning bounds are relaxed by this much, so that rounding errors never drop a valid pair.
_TOLERANCE = 1e-6


def compute_cosine_pairs(
    normalized_weights: DataFrame,
    keys: Sequence[str] = DOC_KEY,
    node: str = "sent_pos",
    with_zeros: bool = False,
) -> DataFrame:
    """Return ``keys, src, dst, similarity`` once for each sentence pair that shares a term, with ``src < dst``.

    The input has ``keys``, ``node``, ``n_sentences``, ``word``, ``df`` and ``weight``. ``with_zeros`` adds the pairs
    that share no term, which gives the upper triangle of each document's full matrix.
    """
    entries = normalized_weights.filter(col("df") > 1)
    if with_zeros:
        # Add an empty term with weight 0 to every sentence, so all pairs join without affecting the dot products.
        is_first = col("word") == F.min("word").over(Window.partitionBy(*keys, node))
        words = array_compact(
            array(when(col("df") > 1, col("word")), when(is_first, ""))
        )
        entries = normalized_weights.withColumn("words", words).withColumn(
            "word", explode("words")
        )
        entries = entries.withColumn(
            "weight", when(col("word") == "", 0.0).otherwise(col("weight"))
        )
    dot_product = F.sum(col("a.weight") * col("b.weight"))
    pairs = _join_on_shared_terms(
        entries, keys, node, "weight", everywhere=with_zeros
    ).groupBy(*keys, "tile", "src", "dst")
    return pairs.agg(least(dot_product, lit(1.0)).alias("similarity")).drop("tile")


def deduplicate_sentences(
    documents: DataFrame, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Deduplicate each split document's sentences, adding their ``positions`` and a ``node(first, copies)`` struct."""
    return (
        explode_sentences(documents, keys)
        .groupBy(*keys, "n_sentences", "sentence")
        .agg(collect_list("sent_pos").alias("positions"))
        .withColumn(
            "node",
            struct(
                array_min("positions").alias("first"), size("positions").alias("copies")
            ),
        )
    )


def compute_distinct_cosine_pairs(
    sentences: DataFrame,
    analyzer: Analyzer,
    keys: Sequence[str] = DOC_KEY,
    min_similarity: float = 0.0,
) -> DataFrame:
    """Return the pairs of nodes from ``deduplicate_sentences`` with a cosine similarity of at least ``min_similarity``.

    Duplicates are never paired with each other. Instead, each node with a term gets one self-pair of similarity 1.
    """
    frequencies = compute_term_frequencies(sentences.drop("positions"), analyzer)
    with_counts = frequencies.withColumn(
        "df", F.sum("node.copies").over(build_word_window(keys))
    )
    # The norm of a sentence's shared-term weights is an upper bound on its similarity to any other sentence.
    shared_squares = when(col("df") > col("node.copies"), col("weight") * col("weight"))
    shared_norm = sqrt(F.sum(shared_squares).over(Window.partitionBy(*keys, "first")))
    weights = with_normalized_weights(
        with_tfidf(with_counts).withColumn("first", col("node.first")), [*keys, "first"]
    )
    candidate_weights = weights.withColumn("reach", shared_norm).filter(
        col("reach") >= min_similarity - _TOLERANCE
    )
    pairs = compute_cosine_pairs(candidate_weights, keys, "node").filter(
        round_score("similarity") >= min_similarity
    )
    nodes = sentences.filter(size(analyzer.terms("sentence")) > 0)
    return pairs.union(nodes.select(*keys, "node", "node", lit(1.0)))


def find_pairs_above_threshold(
    weights: DataFrame, threshold: float, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Find all pairs with a cosine similarity of at least ``threshold`` by prefix filtering (Bayardo et al., 2007).

    With each sentence's terms ordered from rare to common, a term's suffix norm (``reach``) is the norm of the unit
    vector from that term onwards. The similarity of two sentences is bounded by the product of their suffix norms at
    the first shared term. Common terms, which generate most candidate pairs, have small suffix norms and are pruned.

    The input comes from ``compute_sentence_weights``, and the output schema matches ``compute_cosine_pairs``.
    """
    node, cutoff = "sent_pos", threshold - _TOLERANCE
    suffix_window = Window.partitionBy(*keys, node).orderBy(desc("df"), "word")
    sentence_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    squared_weight = col("tf_idf") * col("tf_idf")
    is_shared = col("df") > 1
    norm = sqrt(F.sum(squared_weight).over(sentence_window))
    normalized_cols = {
        "weight": col("tf_idf") / norm,
        "reach": sqrt(F.sum(squared_weight).over(suffix_window)) / norm,
        "shared_reach": sqrt(
            F.sum(when(is_shared, squared_weight)).over(sentence_window)
        )
        / norm,
    }
    vectors = materialize_as_parquet(
        weights.withColumns(normalized_cols)
        .filter(is_shared & (col("shared_reach") >= cutoff))
        .groupBy(*keys, node)
        .agg(
            F.max("n_sentences").alias("n_sentences"),
            map_from_arrays(collect_list("word"), collect_list("weight")).alias(
                "vector"
            ),
            collect_list(when(col("reach") >= cutoff, struct("word", "reach"))).alias(
                "rare"
            ),
        )
    )
    candidates = (
        _join_on_shared_terms(
            vectors.select(*keys, node, "n_sentences", inline("rare")),
            keys,
            node,
            "reach",
        )
        .filter(col("a.reach") * col("b.reach") >= cutoff)
        .select(*keys, "tile", "src", "dst")
        .distinct()
    )
    # The join's hash table cannot spill, so scale the number of tasks with the size of the vectors.
    n_tasks = estimate_task_count(vectors)
    for side in ("src", "dst"):
        side_vectors = vectors.select(
            *keys, col(node).alias(side), col("vector").alias(f"{side}_vector")
        )
        join_keys = [*keys, side]
        candidates = repartition_by_keys(candidates, join_keys, n_tasks).join(
            repartition_by_keys(side_vectors, join_keys, n_tasks).hint("shuffle_hash"),
            join_keys,
        )
    similarity = least(sparse_dot(col("src_vector"), col("dst_vector")), lit(1.0))
    # Filtering inside the array computes the dot product once; a plain filter on the column would compute it twice.
    filtered_similarity = F.filter(
        array(similarity), lambda value: round_score(value) >= threshold
    )
    return candidates.select(
        *keys, "src", "dst", explode(filtered_similarity).alias("similarity")
    )


def with_tiles(
    entries: DataFrame, keys: Sequence[str], node: str, everywhere: bool = False
) -> DataFrame:
    """Hash sentences into blocks and replicate each row to one ``tile`` per ``partner`` block containing its word.

    With ``everywhere``, every block is a partner, which avoids shuffling the rows by word.
    """
    n_blocks = ceil(col("n_sentences") / TILE_SIDE)
    partner_blocks = sequence(lit(0), n_blocks - 1)
    if not everywhere:
        partner_blocks = collect_set("block").over(Window.partitionBy(*keys, "word"))
    return (
        entries.withColumn("block", pmod(xxhash64(node), n_blocks))
        .withColumn("partners", partner_blocks)
        .withColumn("partner", explode("partners"))
        .withColumn(
            "tile", least("block", "partner") * n_blocks + greatest("block", "partner")
        )
    )


def _join_on_shared_terms(
    entries: DataFrame,
    keys: Sequence[str],
    node: str,
    value_col: str,
    everywhere: bool = False,
) -> DataFrame:
    """Return one row per sentence pair and shared term: ``keys, tile, src, dst`` and structs ``a, b`` with ``value_col``.

    All rows for a sentence pair are in the same tile, so they can be aggregated without another shuffle.
    """
    # Adaptive execution sizes tasks by their input, and would leave too few partitions for the far larger output.
    n_tasks = max(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        estimate_task_count(entries),
    )
    tiled = (
        with_tiles(entries, keys, node, everywhere)
        .select(
            *keys,
            "tile",
            "word",
            struct(col(node).alias("node"), "block", "partner", value_col).alias(
                "holder"
            ),
        )
        .repartition(n_tasks, *keys, "tile")
    )
    postings = tiled.groupBy(*keys, "tile", "word").agg(
        collect_list("holder").alias("holders")
    )
    return (
        postings.withColumn("a", explode("holders"))
        .withColumn("b", explode("holders"))
        .filter((col("a.node") < col("b.node")) & (col("a.partner") == col("b.block")))
        .select(
            *keys,
            "tile",
            col("a.node").alias("src"),
            col("b.node").alias("dst"),
            "a",
            "b",
        )
    )
