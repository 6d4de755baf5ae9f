"""Keyword extraction: TextRank on the co-occurrence graph of adjacent terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, concat, greatest, inline, least, size

from gistmill.functions.text import Analyzer
from gistmill.operators.documents import explode_sentences, split_documents
from gistmill.operators.graphs import pack_edges, rank_packed
from gistmill.settings import DEFAULT_SETTINGS, DOC_KEY, RankSettings


def extract_keywords(
    documents: DataFrame,
    analyzer: Analyzer,
    count: int,
    settings: RankSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Return the top ``count`` terms per document as ``keys, rank_pos, word, rank``.

    Two terms share an edge if they are adjacent in a sentence after stop word removal. A document has at most one
    edge per word, so its graph is bounded by the document's size and can be packed into one row.
    """
    sentences = explode_sentences(
        split_documents(documents.select(*keys, "text"), keys), keys
    )
    bigrams = (
        sentences.select(*keys, analyzer.terms("sentence").alias("term"))
        .withColumn("following", F.slice("term", 2, size("term")))
        .select(*keys, inline(arrays_zip("term", "following")))
    )
    # A sentence's last term has no successor and gets a self-loop, so an isolated term still becomes a node.
    edges = (
        bigrams.select(
            *keys,
            least("term", "following").alias("a"),
            greatest("term", "following").alias("b"),
        )
        .distinct()
        .withColumn("weight", (col("a") != col("b")).cast("double"))
    )
    graphs = pack_edges(edges, keys).select(
        *keys,
        concat("a", "b").alias("src"),
        concat("b", "a").alias("dst"),
        concat("weight", "weight").alias("weight"),
    )
    top_terms = rank_packed(graphs, settings).filter(col("rank_pos") <= count)
    return top_terms.select(
        *keys, col("rank_pos").cast("int"), col("node").alias("word"), "rank"
    )
