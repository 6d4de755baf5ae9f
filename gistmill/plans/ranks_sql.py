"""DuckDB SQL equivalents of the queries in ``ranks``."""

from gistmill.plans.common_sql import (
    GRAPH,
    LIVE_SENTENCES,
    ranks,
    build_sentences_cte,
    round_score,
    build_query,
)
from gistmill.plans.sentences_sql import SENTENCE_TERMS

_GRAPH = f"{build_sentences_cte('articles')}, {GRAPH}"

SENTENCE_RANKS = build_query(
    _GRAPH,
    ranks(),
    """
    SELECT s.doc_id, sent_pos, sentence, rank, rank_pos, chosen
    FROM ranked r JOIN sentences s ON s.doc_id = r.doc_id AND sent_pos = node""",
)

TOP_SENTENCES = (
    f"SELECT doc_id, sent_pos, rank, rank_pos FROM ({SENTENCE_RANKS}) WHERE chosen"
)

SELECTED_SENTENCES = f"""
    SELECT doc_id, doc_id || ':' || sent_pos AS sent_id, sentence FROM ({SENTENCE_RANKS}) WHERE chosen"""

CHOOSE_GIVEN_SENTENCES = build_query(
    LIVE_SENTENCES,
    GRAPH,
    ranks(),
    """
    SELECT s.doc_id, n_nodes::INT AS n_nodes, list(sent_id ORDER BY rank_pos) AS predicted_sent_ids
    FROM ranked r JOIN sentences s ON s.doc_id = r.doc_id AND sent_pos = node WHERE chosen GROUP BY ALL""",
)

THRESHOLD_RANKS = build_query(
    _GRAPH,
    f"links AS (SELECT doc_id, src, dst, 1::DOUBLE AS weight FROM edges WHERE {round_score('edges.weight')} >= 0.1)",
    ranks(edges="links"),
    """
    SELECT doc_id, node AS sent_pos, coalesce(degree, 0)::INT AS degree, rank
    FROM ranked
    LEFT JOIN (SELECT doc_id, src AS node, count(*) AS degree FROM links GROUP BY ALL) USING (doc_id, node)""",
)

KEYWORD_RANKS = build_query(
    f"""
    terms AS (SELECT * FROM ({SENTENCE_TERMS})),
    nodes AS (
        SELECT doc_id, word AS node, count(*) OVER (PARTITION BY doc_id) AS n_nodes FROM terms GROUP BY doc_id, word
    ),
    followers AS (SELECT *, lead(word) OVER (PARTITION BY doc_id, sent_pos ORDER BY term_pos) AS follower FROM terms),
    edges AS (
        SELECT DISTINCT doc_id, unnest([word, follower]) AS src, unnest([follower, word]) AS dst, 1::DOUBLE AS weight
        FROM followers WHERE word <> follower
    )""",
    ranks(),
    "SELECT doc_id, rank_pos, node AS word, rank FROM ranked WHERE rank_pos <= 5",
)

RANK_CONVERGENCE_TRACE = build_query(
    _GRAPH,
    ranks(updates=30),
    """
    SELECT step AS update_no, max(change) AS max_change, avg(change) AS mean_change,
           count(DISTINCT doc_id) FILTER (switched) AS n_changed_articles
    FROM (
        SELECT step, doc_id, abs(rank - lag(rank) OVER steps) AS change, chosen <> lag(chosen) OVER steps AS switched
        FROM placed WINDOW steps AS (PARTITION BY doc_id, node ORDER BY step)
    )
    WHERE step > 0 GROUP BY step""",
)
