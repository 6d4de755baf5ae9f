"""DuckDB SQL equivalents of the queries in ``reports``."""

from gistmill.plans.common_sql import (
    SCORED_ARTICLES,
    GRAPH,
    SUMMARIES,
    ranks,
    recall,
    build_sentences_cte,
    build_query,
    build_terms_cte,
)

RECALL_ROLLUP = build_query(
    SCORED_ARTICLES,
    """
    SELECT CASE grouping(outlet, month) WHEN 0 THEN 'month' WHEN 1 THEN 'outlet' ELSE 'total' END AS level,
           outlet, month, count(*) AS n_articles, count(n_shared) AS n_summarized, count(recall) AS n_scored,
           avg(recall) AS mean_recall, sum(n_shared) / nullif(sum(n_headline_tokens), 0) AS pooled_recall
    FROM (SELECT doc_id, outlet, strftime(published_at, '%Y-%m') AS month FROM articles)
    LEFT JOIN (SELECT doc_id, recall, n_shared, n_headline_tokens FROM scored) USING (doc_id)
    GROUP BY ROLLUP (outlet, month)""",
)

HOLDOUT_RECALL_BY_SOURCE = build_query(
    build_sentences_cte("documents", "all_sentences"),
    "sentences AS (SELECT * FROM all_sentences WHERE sent_pos > 0)",
    SUMMARIES,
    f"""
    scored AS (
        SELECT doc_id, summary, {recall("summary")} AS recall
        FROM summaries JOIN (SELECT doc_id, sentence AS headline FROM all_sentences WHERE sent_pos = 0) USING (doc_id)
    )""",
    """
    SELECT source, lang, count(*) AS n_documents, count(summary) AS n_summarized, count(recall) AS n_scored,
           avg(recall) AS mean_recall
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY ALL""",
)

QUALITY_BY_LENGTH = build_query(
    SCORED_ARTICLES,
    """
    repetition AS (
        SELECT e.doc_id, sum(weight) AS total FROM edges e
        JOIN ranked a ON a.doc_id = e.doc_id AND a.node = src JOIN ranked b ON b.doc_id = e.doc_id AND b.node = dst
        WHERE a.chosen AND b.chosen GROUP BY ALL
    )""",
    """
    SELECT pow(2, floor(log2(n_sentences)))::INT AS length_band, count(*) AS n_articles,
           sum(length(summary)) / sum(length(text)) AS kept_share,
           avg(coalesce(total, 0) / len(positions) / (len(positions) - 1)) AS mean_redundancy,
           avg(recall) AS mean_recall
    FROM scored JOIN (SELECT DISTINCT doc_id, n_sentences FROM weights) USING (doc_id)
    LEFT JOIN repetition USING (doc_id) GROUP BY ALL""",
)

SELECTION_BY_POSITION = build_query(
    SCORED_ARTICLES,
    """
    tenths AS (
        SELECT doc_id, sent_pos AS node, (10 * sent_pos // count(*) OVER (PARTITION BY doc_id))::INT AS tenth
        FROM sentences SEMI JOIN summaries USING (doc_id)
    )""",
    """
    SELECT tenth, count(*) AS n_sentences, count(rank) AS n_nodes, count(rank) - count(linked) AS n_isolated,
           count(*) FILTER (chosen) AS n_chosen, n_chosen / count(*) AS chosen_share, avg(rank) AS mean_rank
    FROM tenths LEFT JOIN ranked USING (doc_id, node)
    LEFT JOIN (SELECT DISTINCT doc_id, src AS node, true AS linked FROM edges) USING (doc_id, node) GROUP BY tenth""",
)

MISSED_HEADLINE_TERMS = build_query(
    SCORED_ARTICLES,
    *(
        build_terms_cte("scored", "doc_id", column, f"{column}_terms")
        for column in ("headline", "summary", "text")
    ),
    """
    SELECT word, count(*) AS n_headlines, count(s.tf) AS n_kept, count(t.tf) - count(s.tf) AS n_dropped,
           count(*) - count(t.tf) AS n_absent
    FROM headline_terms LEFT JOIN summary_terms s USING (doc_id, word) LEFT JOIN text_terms t USING (doc_id, word)
    GROUP BY word""",
)

PARAMETER_SWEEP = build_query(
    build_sentences_cte("articles"),
    GRAPH,
    ranks(resets="0.05, 0.15, 0.5"),
    f"""
    tried AS (
        SELECT step - 1 AS iterations, round(100 * reset)::INT AS reset_percent, s.doc_id,
               list(sent_pos ORDER BY sent_pos) AS positions, string_agg(sentence, '. ' ORDER BY sent_pos) AS summary
        FROM placed p JOIN sentences s ON s.doc_id = p.doc_id AND sent_pos = node
        WHERE step IN (1, 4, 11) AND chosen GROUP BY ALL
    ),
    outcomes AS (
        SELECT iterations, reset_percent, {recall("summary")} AS recall, positions <> usual AS changed
        FROM tried JOIN articles USING (doc_id)
        JOIN (SELECT doc_id, positions AS usual FROM tried WHERE iterations = 10 AND reset_percent = 15) USING (doc_id)
    )""",
    """
    SELECT iterations, reset_percent, count(recall) AS n_scored, avg(recall) AS mean_recall,
           count(*) FILTER (changed) AS n_changed
    FROM (SELECT * FROM (SELECT unnest([0, 3, 10]) AS iterations), (SELECT unnest([5, 15, 50]) AS reset_percent))
    LEFT JOIN outcomes USING (iterations, reset_percent) GROUP BY ALL""",
)
