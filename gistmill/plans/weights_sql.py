"""DuckDB SQL equivalents of the queries in ``weights``."""

from gistmill.plans.common_sql import (
    GRAPH,
    LIVE_SENTENCES,
    build_sentences_cte,
    build_query,
)
from gistmill.plans.weights import WATCHED_WORDS

_GRAPH = f"{build_sentences_cte('articles')}, {GRAPH}"
_WORD_COLUMNS = ", ".join(
    f"sum(if(word = '{word}', tf_idf, 0)) AS {word}" for word in WATCHED_WORDS
)

TERM_FREQUENCY = build_query(_GRAPH, "SELECT * FROM terms")

SENTENCE_FREQUENCY = build_query(
    _GRAPH, "SELECT DISTINCT doc_id, word, df FROM weights"
)

TERM_RARITY = build_query(
    _GRAPH, "SELECT DISTINCT doc_id, word, n_sentences, df, idf FROM weights"
)

SENTENCE_TFIDF = build_query(
    _GRAPH,
    "SELECT doc_id, sent_pos, word, tf, df, idf, tf_idf, tf_idf * tf_idf AS squared_tfidf FROM weights",
)

GIVEN_SENTENCE_TFIDF = build_query(
    LIVE_SENTENCES,
    GRAPH,
    """
    SELECT doc_id, sent_id, word, tf, df, idf, tf_idf, tf_idf * tf_idf AS squared_tfidf
    FROM weights JOIN sentences USING (doc_id, sent_pos)""",
)

TFIDF_VECTORS = build_query(
    _GRAPH,
    """
    SELECT doc_id, sent_pos, list(word ORDER BY word) AS words, list(tf_idf ORDER BY word) AS weights,
           sqrt(sum(tf_idf * tf_idf)) AS norm
    FROM weights GROUP BY ALL""",
)

TFIDF_WIDE_MATRIX = build_query(
    _GRAPH, f"SELECT doc_id, sent_pos, {_WORD_COLUMNS} FROM weights GROUP BY ALL"
)

CORPUS_VOCABULARY = build_query(
    _GRAPH,
    """
    SELECT word, sum(tf)::BIGINT AS n_occurrences, count(*) AS n_sentences, count(DISTINCT doc_id) AS n_articles,
           count(DISTINCT doc_id) / (SELECT count(*) FROM articles) AS article_share
    FROM terms GROUP BY word""",
)

SENTENCE_SIMILARITY = build_query(
    _GRAPH, "SELECT doc_id, src, dst, weight AS similarity FROM edges"
)
