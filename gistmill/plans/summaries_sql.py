"""DuckDB SQL equivalents of the queries in ``summaries``."""

from gistmill.functions.text import UNICODE_WORD
from gistmill.plans.common_sql import (
    SCORED_ARTICLES,
    EDGES,
    GRAPH,
    LATEST_CHANGES,
    LIVE_SENTENCES,
    NODES,
    SUMMARIES,
    TERMS,
    WEIGHTS,
    ranks,
    build_sentences_cte,
    round_score,
    build_query,
    build_summaries_cte,
    build_terms_cte,
    tokens,
)

SUMMARIZE_ARTICLES = build_query(
    SCORED_ARTICLES, "SELECT doc_id, summary, headline FROM scored"
)

SUMMARIZE_DOCUMENTS = build_query(
    build_sentences_cte("documents"),
    SUMMARIES,
    """
    SELECT doc_id, n_sentences, n_nodes, len(positions)::INT AS n_chosen, summary
    FROM summaries JOIN (SELECT DISTINCT doc_id, n_sentences FROM weights) USING (doc_id)""",
)

SUMMARIZE_LIVE_REPORTS = build_query(
    LIVE_SENTENCES, SUMMARIES, "SELECT doc_id, summary FROM summaries"
)

SUMMARIZE_WITH_RESTART = build_query(
    SCORED_ARTICLES,
    "SELECT doc_id, coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS month, summary, recall FROM scored",
)

MERGE_ARTICLE_CHANGES = build_query(
    LATEST_CHANGES,
    """
    versions AS (
        SELECT doc_id, headline, text, change_id FROM latest WHERE change_type <> 'delete'
        UNION ALL SELECT doc_id, headline, text, NULL FROM articles ANTI JOIN latest USING (doc_id)
    )""",
    build_sentences_cte("versions"),
    SUMMARIES,
    "SELECT doc_id, summary, headline, change_id FROM summaries JOIN versions USING (doc_id)",
)

SUMMARIZE_MULTILINGUAL = build_query(
    build_sentences_cte("articles"),
    f"""
    languages AS (SELECT doc_id, coalesce(lang, 'en') AS lang FROM articles),
    terms AS (
        SELECT doc_id, sent_pos, word, count(*) AS tf
        FROM (SELECT *, unnest({tokens("sentence", UNICODE_WORD)}) AS word FROM sentences JOIN languages USING (doc_id))
        ANTI JOIN stop_words USING (word, lang) GROUP BY ALL
    )""",
    *(WEIGHTS, EDGES, NODES, ranks(), build_summaries_cte()),
    "SELECT doc_id, lang, summary FROM summaries JOIN languages USING (doc_id)",
)

SUMMARIZE_TOWARD_TITLE = build_query(
    build_sentences_cte("articles"),
    GRAPH,
    build_terms_cte("articles", "doc_id", "title", "title_terms"),
    """
    matches AS (
        SELECT doc_id, sent_pos AS node, count(*) AS n_matches
        FROM terms JOIN title_terms USING (doc_id, word) GROUP BY ALL
    ),
    biased AS (
        SELECT *, coalesce(n_nodes * coalesce(n_matches, 0) / sum(n_matches) OVER (PARTITION BY doc_id), 1) AS bias
        FROM nodes LEFT JOIN matches USING (doc_id, node)
    )""",
    ranks(nodes="biased", reset_weight="bias"),
    build_summaries_cte(),
    "SELECT doc_id, doc_id IN (SELECT doc_id FROM matches) AS focused, summary FROM summaries",
)

SUMMARIZE_CORPUS_IDF = build_query(
    build_sentences_cte("articles"),
    TERMS,
    """
    weights AS (
        SELECT *, tf * ln(((SELECT count(*) FROM articles) + 2) / (df + 1)) AS tf_idf
        FROM terms JOIN (SELECT word, count(DISTINCT doc_id) AS df FROM terms GROUP BY word) USING (word)
    )""",
    *(EDGES, NODES, ranks(), build_summaries_cte()),
    "SELECT doc_id, summary FROM summaries",
)

SUMMARIZE_BY_CENTROID = build_query(
    build_sentences_cte("documents"),
    GRAPH,
    f"""
    centroids AS (
        SELECT *, sqrt(sum(total * total) OVER (PARTITION BY doc_id)) AS norm
        FROM (SELECT doc_id, word, sum(tf_idf) AS total FROM weights GROUP BY ALL)
    ),
    closeness AS (
        SELECT doc_id, sent_pos AS node, sum(tf_idf * total) / sqrt(sum(tf_idf * tf_idf)) / max(norm) AS score
        FROM weights JOIN centroids USING (doc_id, word) GROUP BY ALL
    ),
    closest AS (
        SELECT * FROM closeness JOIN nodes USING (doc_id, node)
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY {round_score("score")} DESC, node) <= ceil(n_nodes / 2) + 1
    )""",
    build_summaries_cte("closest"),
    """
    SELECT doc_id, best_score, summary
    FROM summaries JOIN (SELECT doc_id, max(score) AS best_score FROM closest GROUP BY ALL) USING (doc_id)""",
)

SUMMARIZE_STORIES = build_query(
    build_sentences_cte("articles", "article_sentences"),
    """
    pooled AS (
        SELECT story_id, sentence,
               row_number() OVER (PARTITION BY story_id ORDER BY published_at NULLS LAST, doc_id, sent_pos) AS place
        FROM article_sentences JOIN articles USING (doc_id) WHERE story_id IS NOT NULL
    ),
    sentences AS (SELECT story_id AS doc_id, sentence, min(place) AS sent_pos FROM pooled GROUP BY ALL)""",
    GRAPH,
    ranks(),
    build_summaries_cte("ranked WHERE rank_pos <= 5"),
    """
    SELECT story_id, n_articles, n_nodes, summary
    FROM summaries JOIN (SELECT story_id, count(*) AS n_articles FROM articles GROUP BY ALL) ON story_id = doc_id""",
)
