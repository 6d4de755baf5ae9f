"""DuckDB SQL equivalents of the queries in ``quality``."""

from gistmill.plans.common_sql import (
    SCORED_ARTICLES,
    LIVE_SENTENCES,
    SUMMARIES,
    recall,
    shared_tokens,
    build_similarity_ctes,
    build_query,
    build_summaries_cte,
)

_BASELINE_COMPARISON = f"""
    compared AS (
        SELECT doc_id, recall, rival.summary AS rival_summary, {recall("rival.summary")} AS rival_recall,
               len(scored.positions) AS n_chosen,
               len(list_intersect(scored.positions, rival.positions))::INT AS n_common
        FROM scored JOIN rival USING (doc_id)
    )"""

HEADLINE_RECALL = build_query(
    SCORED_ARTICLES,
    f"""
    SELECT doc_id, n_headline_tokens, n_shared, recall,
           len(list_filter({shared_tokens("summary")}, lambda token: length(token) > 3))
               / nullif(n_headline_tokens, 0) AS long_recall
    FROM scored""",
)

SCORE_AGAINST_REFERENCES = build_query(
    SCORED_ARTICLES,
    """
    matched AS (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY true_summary) AS choice
        FROM (SELECT DISTINCT doc_id, true_summary FROM summary_pairs WHERE true_summary IS NOT NULL)
        JOIN summaries USING (doc_id)
    )""",
    build_similarity_ctes(
        "matched", "doc_id, choice", "summary", "true_summary", "cosines"
    ),
    """
    SELECT doc_id, count(*) AS n_references, avg(similarity) AS mean_similarity, max(similarity) AS best_similarity
    FROM matched LEFT JOIN cosines USING (doc_id, choice) GROUP BY doc_id""",
)

LEAD_BASELINE_COMPARISON = build_query(
    SCORED_ARTICLES,
    build_summaries_cte(
        "nodes QUALIFY rank() OVER (PARTITION BY doc_id ORDER BY node) <= ceil(n_nodes / 2) + 1",
        "rival",
    ),
    _BASELINE_COMPARISON,
    """
    SELECT doc_id, recall, rival_recall AS lead_recall, n_common,
           CASE sign(recall - rival_recall) WHEN 1 THEN 'ranked' WHEN -1 THEN 'lead' WHEN 0 THEN 'tie' END AS winner
    FROM compared""",
)

ONE_UPDATE_COMPARISON = build_query(
    SCORED_ARTICLES,
    build_summaries_cte("placed WHERE step = 1 AND chosen", "rival"),
    _BASELINE_COMPARISON,
    """
    SELECT doc_id, rival_summary AS quick_summary, (n_chosen - n_common)::INT AS n_swapped,
           rival_recall AS quick_recall, recall
    FROM compared""",
)

EDITOR_AGREEMENT = build_query(
    LIVE_SENTENCES,
    SUMMARIES,
    """
    judged AS (
        SELECT doc_id, picked, list_contains(positions, sent_pos) AS chosen
        FROM (SELECT sent_id, bool_or(picked) AS picked FROM sentence_picks WHERE picked IS NOT NULL GROUP BY sent_id)
        JOIN sentences USING (sent_id) JOIN summaries USING (doc_id)
    )""",
    """
    SELECT doc_id, count(*) AS n_judged, count(*) FILTER (picked) AS n_picked, count(*) FILTER (chosen) AS n_chosen,
           count(*) FILTER (picked AND chosen) AS n_both,
           n_both / nullif(n_chosen, 0) AS pick_precision, n_both / nullif(n_picked, 0) AS pick_recall
    FROM judged GROUP BY doc_id""",
)

WORST_SUMMARIES_PER_OUTLET = build_query(
    SCORED_ARTICLES,
    """
    SELECT outlet, row_number() OVER (PARTITION BY outlet ORDER BY recall, doc_id)::INT AS place,
           doc_id, recall, headline, summary
    FROM scored WHERE recall IS NOT NULL QUALIFY place <= 5""",
)
