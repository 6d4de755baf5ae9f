"""DuckDB SQL equivalents of the queries in ``files``."""

from gistmill.plans.common_sql import (
    SCORED_ARTICLES,
    GRAPH,
    LIVE_SENTENCES,
    build_query,
)

WRITE_SUMMARY_LINES = build_query(
    SCORED_ARTICLES,
    r"""
    SELECT unnest(regexp_split_to_array(record, '\r\n|\r|\n')) AS line
    FROM (SELECT format('({},({},{}))', doc_id, summary, coalesce(headline, 'null')) AS record FROM scored)""",
)

WRITE_SCORE_LINES = build_query(SCORED_ARTICLES, "SELECT doc_id, recall FROM scored")

EXPORT_SIMILARITY_MATRICES = build_query(
    LIVE_SENTENCES,
    GRAPH,
    "named AS (SELECT doc_id, sent_pos AS node, sent_id FROM sentences SEMI JOIN terms USING (doc_id, sent_pos))",
    """
    SELECT a.doc_id, a.sent_id AS sent_id_1, b.sent_id AS sent_id_2, coalesce(weight, 0) AS similarity
    FROM named a JOIN named b ON a.doc_id = b.doc_id AND a.node <> b.node
    LEFT JOIN edges e ON e.doc_id = a.doc_id AND src = a.node AND dst = b.node""",
)
