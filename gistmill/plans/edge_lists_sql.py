"""DuckDB reference SQL for the queries in ``edge_lists``."""

from gistmill.plans.common_sql import ranks, build_query

_GRAPH = """
    edges AS (
        SELECT doc_id, sent_id_1 AS src, sent_id_2 AS dst, similarity,
               if(isfinite(similarity) AND similarity > 0, similarity, 0) AS weight
        FROM sentence_edges WHERE sent_id_1 IS NOT NULL AND sent_id_2 IS NOT NULL
    ),
    nodes AS (
        SELECT doc_id, node, count(*) OVER (PARTITION BY doc_id) AS n_nodes, sum(weight) AS out_weight
        FROM (SELECT doc_id, src AS node, weight FROM edges UNION ALL SELECT doc_id, dst, 0 FROM edges)
        GROUP BY doc_id, node
    )"""

EDGE_LIST_RANKS = build_query(
    _GRAPH,
    ranks(),
    "SELECT doc_id, node AS sent_id, n_nodes, rank_pos, rank FROM ranked",
)

CHOOSE_FROM_EDGE_LISTS = build_query(
    _GRAPH,
    ranks(),
    "SELECT doc_id, node AS sent_id, rank_pos, rank FROM ranked WHERE chosen",
)

OUT_WEIGHTS = build_query(
    _GRAPH, "SELECT doc_id, node AS sent_id, out_weight FROM nodes"
)

GRAPH_NODES = build_query(
    _GRAPH,
    "SELECT doc_id, node AS sent_id, n_nodes, 1 / n_nodes AS start_rank, out_weight FROM nodes",
)

TRANSITION_WEIGHTS = build_query(
    _GRAPH,
    """
    SELECT doc_id, src AS sent_id_1, dst AS sent_id_2,
           coalesce(total / nullif(sum(total) OVER (PARTITION BY doc_id, src), 0), 0) AS weight
    FROM (SELECT doc_id, src, dst, sum(weight) AS total FROM edges GROUP BY ALL)""",
)

SENTENCE_GROUPS = build_query(
    _GRAPH,
    """
    links AS (
        SELECT doc_id, src, dst FROM edges WHERE weight >= 0.3
        UNION SELECT doc_id, dst, src FROM edges WHERE weight >= 0.3
    ),
    reached AS (
        SELECT doc_id, node, node AS origin FROM nodes
        UNION
        SELECT r.doc_id, dst, origin FROM reached r JOIN links l ON l.doc_id = r.doc_id AND src = node
        WHERE origin < dst
    )""",
    """
    SELECT *, count(*) OVER (PARTITION BY doc_id, group_id) AS group_size
    FROM (SELECT doc_id, node AS sent_id, min(origin) AS group_id FROM reached GROUP BY ALL)""",
)

AUDIT_EDGE_LISTS = build_query(
    _GRAPH,
    "directed AS (SELECT DISTINCT doc_id, src, dst FROM edges)",
    "one_way AS (SELECT * FROM (SELECT * FROM directed EXCEPT SELECT doc_id, dst, src FROM directed))",
    """
    counts AS (
        SELECT doc_id, count(*) AS n_rows, count(*) FILTER (sent_id_1 IS NULL OR sent_id_2 IS NULL) AS n_null_ends,
               (SELECT count(*) FROM nodes WHERE doc_id = g.doc_id) AS n_nodes,
               (SELECT count(*) FROM edges WHERE doc_id = g.doc_id AND src = dst) AS n_self_pairs,
               (SELECT count(*) - count(DISTINCT (src, dst)) FROM edges WHERE doc_id = g.doc_id) AS n_repeats,
               (SELECT count(*) FROM edges WHERE doc_id = g.doc_id AND similarity IS DISTINCT FROM weight) AS n_invalid,
               (SELECT count(*) FROM edges WHERE doc_id = g.doc_id AND weight > 1) AS n_above_one,
               (SELECT count(*) FROM one_way WHERE doc_id = g.doc_id) AS n_one_way,
               (SELECT count(*) FROM directed WHERE doc_id = g.doc_id AND src <> dst) AS n_present
        FROM sentence_edges g GROUP BY doc_id
    )""",
    "SELECT * EXCLUDE (n_present), n_present = n_nodes * (n_nodes - 1) AS is_complete FROM counts",
)
