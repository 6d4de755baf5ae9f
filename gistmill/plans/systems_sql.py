"""DuckDB SQL equivalents of the queries in ``systems``."""

from gistmill.plans.common_sql import (
    PAIR_SCORES,
    PAIRS,
    build_sentences_cte,
    round_score,
    build_similarity_ctes,
    build_query,
    tokens,
)

SCORE_SUMMARY_PAIRS = build_query(
    PAIR_SCORES, "SELECT pair_id, doc_id, similarity FROM pair_scores"
)

NGRAM_OVERLAP_SCORES = build_query(
    PAIRS,
    f"""
    words AS (
        SELECT pair_id, is_true, generate_subscripts(found, 1) AS place, unnest(found) AS word
        FROM (
            SELECT pair_id, unnest([false, true]) AS is_true,
                   unnest([{tokens("predicted_summary")}, {tokens("true_summary")}]) AS found
            FROM pairs
        )
    ),
    grams AS (
        SELECT pair_id, is_true, 1 AS n, word AS gram FROM words
        UNION ALL
        SELECT pair_id, is_true, 2, word || ' ' || lead(word) OVER (PARTITION BY pair_id, is_true ORDER BY place)
        FROM words
    ),
    totals AS (
        SELECT pair_id, n, sum(least(p, t))::BIGINT AS n_shared, sum(p) AS n_predicted, sum(t) AS n_true
        FROM (
            SELECT pair_id, n, count(gram) FILTER (NOT is_true) AS p, count(gram) FILTER (is_true) AS t
            FROM (SELECT pair_id, unnest([1, 2]) AS n FROM pairs) LEFT JOIN grams USING (pair_id, n)
            GROUP BY pair_id, n, gram
        )
        GROUP BY ALL
    )""",
    """
    SELECT pair_id, n, n_shared, n_shared / nullif(n_predicted, 0) AS overlap_precision,
           n_shared / nullif(n_true, 0) AS overlap_recall, 2 * n_shared / nullif(n_predicted + n_true, 0) AS f1
    FROM totals""",
)

ALIGN_REFERENCE_SENTENCES = build_query(
    PAIRS,
    build_sentences_cte("articles"),
    build_sentences_cte(
        "(SELECT pair_id AS doc_id, true_summary AS text FROM pairs)", "true_sentences"
    ),
    """
    wanted AS (
        SELECT pair_id, p.doc_id, sent_pos AS ref_pos, sentence AS true_sentence
        FROM true_sentences t JOIN pairs p ON pair_id = t.doc_id WHERE p.doc_id IN (SELECT doc_id FROM articles)
    ),
    candidates AS (SELECT * FROM wanted JOIN sentences USING (doc_id))""",
    build_similarity_ctes(
        "candidates",
        "pair_id, ref_pos, sent_pos",
        "true_sentence",
        "sentence",
        "cosines",
    ),
    f"""
    SELECT pair_id, ref_pos, sent_pos, similarity
    FROM wanted LEFT JOIN (SELECT * FROM cosines WHERE similarity > 0) USING (pair_id, ref_pos)
    QUALIFY row_number() OVER (PARTITION BY pair_id, ref_pos ORDER BY {round_score("similarity")} DESC, sent_pos) = 1""",
)

SYSTEM_LEADERBOARD = build_query(
    PAIR_SCORES,
    f"""
    SELECT *, if(n_scored > 0, rank() OVER (ORDER BY {round_score("mean_similarity")} DESC NULLS LAST), NULL)::INT AS place
    FROM (
        SELECT system_name, count(*) AS n_pairs, count(similarity) AS n_scored, avg(similarity) AS mean_similarity,
               median(similarity) AS median_similarity
        FROM system_scores GROUP BY ALL
    )""",
)

SYSTEM_HEAD_TO_HEAD = build_query(
    PAIR_SCORES,
    f"""
    latest AS (
        SELECT *, {round_score("similarity")} AS score FROM system_scores WHERE similarity IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc_id, system_name ORDER BY submitted_at DESC, pair_id DESC) = 1
    )""",
    """
    SELECT a.system_name AS system_a, b.system_name AS system_b, count(*) AS n_documents,
           count(*) FILTER (a.score > b.score) AS wins_a, count(*) FILTER (a.score < b.score) AS wins_b,
           count(*) FILTER (a.score = b.score) AS n_ties, avg(a.similarity) AS mean_a, avg(b.similarity) AS mean_b
    FROM latest a JOIN latest b ON a.doc_id = b.doc_id AND a.system_name < b.system_name GROUP BY ALL""",
)

SCORE_RATING_CORRELATION = build_query(
    PAIR_SCORES,
    f"""
    rated AS (
        SELECT system_name, {round_score("similarity")} AS x, {round_score("avg(score)")} AS y
        FROM system_scores JOIN summary_ratings USING (pair_id)
        WHERE similarity IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY system_name, pair_id, similarity
    ),
    placed AS (
        SELECT *, rank() OVER by_x + count(*) OVER by_x AS rx, rank() OVER by_y + count(*) OVER by_y AS ry
        FROM rated WINDOW by_x AS (PARTITION BY system_name ORDER BY x), by_y AS (PARTITION BY system_name ORDER BY y)
    )""",
    """
    SELECT system_name, count(*) AS n_pairs,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
           if(min(x) < max(x) AND min(y) < max(y), corr(rx, ry), NULL) AS spearman
    FROM placed GROUP BY ALL""",
)
