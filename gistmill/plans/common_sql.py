"""Shared CTEs for building the DuckDB reference queries.

They implement the definitions directly, enumerating every sentence pair, and so validate the optimizations in the
Spark operators.
"""

ENGLISH_STOP_WORDS = "(SELECT word FROM stop_words WHERE lang = 'en')"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def round_score(score: str) -> str:
    return f"round({score} + 1e-12, 9)"


def tokens(text: str, pattern: str = "[a-z0-9_]+") -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '{pattern}')"


def split(text: str) -> str:
    segments = rf"regexp_split_to_array(regexp_replace(lower({text}), '([.!?])[ \t]+', '\1' || chr(10), 'g'), '[\r\n]')"
    return f"list_filter(list_transform({segments}, lambda piece: trim(piece, ' ' || chr(9))), lambda piece: piece <> '')"


def recall_tokens_sql(text: str) -> str:
    has_empty_token = (
        f"{text} = '' OR regexp_matches(lower({text}), '^[^a-z0-9_]+[a-z0-9_]')"
    )
    return f"(CASE WHEN {has_empty_token} THEN [''] ELSE [] END || {tokens(text)})"


def shared_tokens(summary: str) -> str:
    return (
        f"list_intersect({recall_tokens_sql(summary)}, {recall_tokens_sql('headline')})"
    )


def recall(summary: str) -> str:
    return f"len({shared_tokens(summary)}) / nullif(len({recall_tokens_sql('headline')}), 0)"


def build_sentences_cte(table: str, name: str = "sentences") -> str:
    return f"""
    {name} AS (
        SELECT doc_id, (generate_subscripts(pieces, 1) - 1)::INT AS sent_pos, unnest(pieces) AS sentence
        FROM (SELECT doc_id, {split("text")} AS pieces FROM {table})
    )"""


def build_terms_cte(table: str, keys: str, text: str, name: str) -> str:
    return f"""
    {name} AS (
        SELECT {keys}, word, count(*) AS tf
        FROM (SELECT {keys}, unnest({tokens(text)}) AS word FROM {table})
        WHERE word NOT IN {ENGLISH_STOP_WORDS} GROUP BY ALL
    )"""


TERMS = build_terms_cte("sentences", "doc_id, sent_pos", "sentence", "terms")

WEIGHTS = """
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id, word) AS df
        FROM terms JOIN (SELECT doc_id, count(*)::INT AS n_sentences FROM sentences GROUP BY ALL) USING (doc_id)
    ),
    weights AS (SELECT *, ln((n_sentences + 2) / (df + 1)) AS idf, tf * idf AS tf_idf FROM counted)"""

EDGES = """
    units AS (
        SELECT doc_id, sent_pos, word, tf_idf / sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY doc_id, sent_pos)) AS x
        FROM weights
    ),
    edges AS (
        SELECT doc_id, a.sent_pos AS src, b.sent_pos AS dst, least(sum(a.x * b.x), 1) AS weight
        FROM units a JOIN units b USING (doc_id, word) WHERE a.sent_pos <> b.sent_pos GROUP BY ALL
    )"""

NODES = """
    nodes AS (
        SELECT doc_id, sent_pos AS node, count(*) OVER (PARTITION BY doc_id) AS n_nodes
        FROM (SELECT DISTINCT doc_id, sent_pos FROM terms) QUALIFY n_nodes >= 2
    )"""

GRAPH = ",".join([TERMS, WEIGHTS, EDGES, NODES])


def ranks(
    nodes: str = "nodes",
    edges: str = "edges",
    updates: int = 11,
    resets: str = "0.15",
    reset_weight: str = "1",
) -> str:
    """Build the PageRank CTEs.

    ``placed`` holds every node's rank and rank position per ``step`` and ``reset``; ``ranked`` holds the final step.
    """
    return f"""
    shares AS (
        SELECT doc_id, src, dst, weight / sum(weight) OVER (PARTITION BY doc_id, src) AS share
        FROM {edges} WHERE weight > 0
        UNION ALL SELECT doc_id, node, node, 0 FROM {nodes}
    ),
    history AS (
        SELECT 0 AS step, unnest([{resets}])::DOUBLE AS reset, doc_id, node, n_nodes, 1 / n_nodes AS rank FROM {nodes}
        UNION ALL
        SELECT step + 1, reset, n.doc_id, n.node, n.n_nodes,
               reset * max({reset_weight}) + (1 - reset) * sum(rank * share)
        FROM history h
        JOIN shares s ON s.doc_id = h.doc_id AND s.src = h.node
        JOIN {nodes} n ON n.doc_id = s.doc_id AND n.node = s.dst
        WHERE step < {updates} GROUP BY step, reset, n.doc_id, n.node, n.n_nodes
    ),
    placed AS NOT MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY step, reset, doc_id ORDER BY {round_score("rank")} DESC, node)::INT
               AS rank_pos, rank_pos <= ceil(n_nodes / 2) + 1 AS chosen
        FROM history
    ),
    ranked AS (SELECT * FROM placed WHERE step = {updates})"""


def build_summaries_cte(
    from_clause: str = "ranked WHERE chosen",
    name: str = "summaries",
    separator: str = ". ",
) -> str:
    return f"""
    {name} AS (
        SELECT doc_id, n_nodes::INT AS n_nodes, list(sent_pos ORDER BY sent_pos) AS positions,
               string_agg(sentence, '{separator}' ORDER BY sent_pos) AS summary
        FROM (SELECT doc_id, node AS sent_pos, n_nodes FROM {from_clause}) JOIN sentences USING (doc_id, sent_pos)
        GROUP BY doc_id, n_nodes
    )"""


SUMMARIES = ",".join([GRAPH, ranks(), build_summaries_cte()])

SCORED_ARTICLES = f"""{build_sentences_cte("articles")}, {SUMMARIES},
    scored AS (
        SELECT *, len({recall_tokens_sql("headline")})::INT AS n_headline_tokens,
               len({shared_tokens("summary")})::INT AS n_shared, n_shared / nullif(n_headline_tokens, 0) AS recall
        FROM summaries JOIN articles USING (doc_id)
    )"""

LIVE_SENTENCES = """
    sentences AS (
        SELECT doc_id, sent_id, lower(sentence) AS sentence,
               row_number() OVER (PARTITION BY doc_id ORDER BY feed.sent_pos, sent_id) AS sent_pos
        FROM (SELECT DISTINCT * FROM live_sentences WHERE sentence IS NOT NULL) feed
    )"""

LATEST_CHANGES = """
    latest AS (
        SELECT * FROM article_changes
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
    )"""


def build_similarity_ctes(
    table: str, keys: str, left: str, right: str, name: str
) -> str:
    """Build cosine similarity CTEs yielding ``keys, similarity`` for rows of ``table`` where both texts have terms."""
    return f"""{build_terms_cte(table, keys, left, f"{name}_left")}, {build_terms_cte(table, keys, right, f"{name}_right")},
    {name} AS (
        SELECT {keys}, least(sum(x * y) / sqrt(sum(x * x) * sum(y * y)), 1) AS similarity
        FROM (
            SELECT {keys}, CASE WHEN a.tf + b.tf IS NULL THEN ln(2) ELSE ln(4 / 3) END AS idf,
                   coalesce(a.tf, 0) * idf AS x, coalesce(b.tf, 0) * idf AS y
            FROM {name}_left a FULL JOIN {name}_right b USING ({keys}, word)
        )
        GROUP BY ALL HAVING sum(x) > 0 AND sum(y) > 0
    )"""


PAIRS = "\n    pairs AS (SELECT DISTINCT * FROM summary_pairs)"

PAIR_SCORES = f"""{PAIRS}, {build_similarity_ctes("pairs", "pair_id", "predicted_summary", "true_summary", "cosines")},
    pair_scores AS (SELECT * FROM pairs LEFT JOIN cosines USING (pair_id)),
    system_scores AS (SELECT * FROM pair_scores WHERE system_name IS NOT NULL)"""
