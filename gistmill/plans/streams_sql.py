"""DuckDB SQL that reproduces the final results of the queries in ``streams``."""

from gistmill.plans.common_sql import (
    SCORED_ARTICLES,
    LATEST_CHANGES,
    PAIR_SCORES,
    SUMMARIES,
    recall,
    build_sentences_cte,
    build_similarity_ctes,
    build_query,
)
from gistmill.plans.summaries_sql import SUMMARIZE_STORIES

STREAM_CURRENT_SUMMARIES = build_query(
    LATEST_CHANGES,
    build_sentences_cte("latest WHERE change_type <> 'delete'"),
    SUMMARIES,
    f"SELECT doc_id, change_id, summary, {recall('summary')} AS recall FROM summaries JOIN latest USING (doc_id)",
)

STREAM_DAILY_RECALL = build_query(
    """
    versions AS (
        SELECT DISTINCT change_id AS doc_id, outlet, changed_at::DATE AS day, headline, text,
               received_at > changed_at + INTERVAL 24 HOURS AS is_late
        FROM article_changes WHERE change_type <> 'delete'
    )""",
    build_sentences_cte("versions WHERE NOT is_late"),
    SUMMARIES,
    f"scored AS (SELECT doc_id, {recall('summary')} AS recall FROM summaries JOIN versions USING (doc_id))",
    """
    SELECT outlet, day, count(*) FILTER (NOT is_late) AS n_versions, count(*) FILTER (is_late) AS n_late,
           count(recall) AS n_scored, avg(recall) AS mean_recall
    FROM versions LEFT JOIN scored USING (doc_id) GROUP BY ALL""",
)

STREAM_SYSTEM_SCORES = build_query(
    PAIR_SCORES,
    """
    SELECT system_name, window_start, count(*) AS n_pairs, count(similarity) AS n_scored,
           avg(similarity) AS mean_similarity
    FROM (SELECT *, submitted_at::DATE - unnest(range(7))::INT AS window_start FROM system_scores) GROUP BY ALL""",
)

STREAM_REFERENCE_JOIN = build_query(
    SCORED_ARTICLES,
    PAIR_SCORES,
    """
    matched AS (
        SELECT pair_id, doc_id, summary, true_summary, similarity AS submitted_similarity
        FROM pair_scores JOIN scored USING (doc_id)
        WHERE submitted_at BETWEEN published_at AND published_at + INTERVAL 72 HOURS
    )""",
    build_similarity_ctes("matched", "pair_id", "summary", "true_summary", "own"),
    """
    SELECT pair_id, doc_id, similarity AS own_similarity, submitted_similarity
    FROM matched LEFT JOIN own USING (pair_id)""",
)

STREAM_LIVE_SESSION_SUMMARIES = build_query(
    """
    pauses AS (
        SELECT *,
               posted_at > lag(posted_at) OVER (PARTITION BY doc_id ORDER BY posted_at) + INTERVAL 30 MINUTES AS opens
        FROM (SELECT DISTINCT * FROM live_sentences WHERE sentence IS NOT NULL)
    ),
    bursts AS (
        SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY doc_id ORDER BY posted_at) AS session_no FROM pauses
    ),
    sentences AS (
        SELECT b.doc_id || '/' || session_no AS doc_id, b.doc_id AS report_id, session_no, lower(sentence) AS sentence,
               row_number() OVER (PARTITION BY b.doc_id, session_no ORDER BY b.sent_pos, sent_id) AS sent_pos
        FROM bursts b
    )""",
    SUMMARIES,
    """
    SELECT report_id AS doc_id, session_no::INT AS session_no, count(*)::INT AS n_sentences, max(summary) AS summary
    FROM sentences LEFT JOIN summaries USING (doc_id) GROUP BY report_id, session_no""",
)

STREAM_STORY_SUMMARIES = (
    f"SELECT story_id, n_articles, summary FROM ({SUMMARIZE_STORIES})"
)
