"""DuckDB SQL equivalents of the queries in ``sentences``."""

from gistmill.plans.common_sql import (
    TERMS,
    build_sentences_cte,
    split,
    build_query,
    tokens,
)

_SENTENCES = build_sentences_cte("articles")

_TOKENS = f"""{_SENTENCES},
    tokenized AS (
        SELECT doc_id, sent_pos, words, list_filter(words, lambda word: NOT list_contains(stop, word)) AS filtered
        FROM (SELECT *, {tokens("sentence")} AS words FROM sentences),
             (SELECT coalesce(list(word), []) AS stop FROM stop_words WHERE lang = 'en')
    )"""

LOWERCASE_TEXT = "SELECT doc_id, headline, title, lower(text) AS text FROM articles"

LIMIT_DOCUMENTS = f"{LOWERCASE_TEXT} ORDER BY doc_id LIMIT 200"

SPLIT_SENTENCES = build_query(
    _SENTENCES,
    "SELECT doc_id, sent_pos, doc_id || ':' || sent_pos AS sent_id, sentence FROM sentences",
)

COLLECT_SENTENCES = """
    SELECT doc_id, list(sentence ORDER BY sent_pos, sent_id) AS sentences,
           list(sent_id ORDER BY sent_pos, sent_id) AS sent_ids
    FROM (SELECT DISTINCT * FROM live_sentences WHERE sentence IS NOT NULL) GROUP BY doc_id"""

SENTENCE_COUNT = f"SELECT doc_id, coalesce(len({split('text')}), 0)::INT AS n_sentences FROM articles"

TOKENIZE = build_query(_TOKENS, "SELECT doc_id, sent_pos, words FROM tokenized")

SENTENCE_TOKENS = build_query(_TOKENS, "SELECT * FROM tokenized")

SENTENCE_TERMS = build_query(
    _TOKENS,
    """
    SELECT doc_id, sent_pos, (generate_subscripts(filtered, 1) - 1)::INT AS term_pos, unnest(filtered) AS word
    FROM tokenized""",
)

ARTICLE_COVERAGE = build_query(
    _SENTENCES,
    TERMS,
    """
    SELECT a.doc_id, count(DISTINCT s.sent_pos)::INT AS n_sentences, count(DISTINCT t.sent_pos)::INT AS n_nodes,
           coalesce(sum(tf), 0)::BIGINT AS n_terms, if(n_nodes >= 2, ceil(n_nodes / 2) + 1, 0)::INT AS n_chosen,
           CASE WHEN n_sentences = 0 THEN 'no_text' WHEN n_nodes = 0 THEN 'no_terms'
                WHEN n_nodes = 1 THEN 'one_node' ELSE 'ok' END AS status
    FROM articles a LEFT JOIN sentences s ON s.doc_id = a.doc_id
    LEFT JOIN terms t ON t.doc_id = s.doc_id AND t.sent_pos = s.sent_pos GROUP BY a.doc_id""",
)
