"""Near-duplicate document detection using bottom-k sketches of word shingles.

1. Sketch each text once. Texts with identical shingle sets are collapsed to a single representative.
2. Build an inverted index of the sketch values. A match requires many shared values, so each document is indexed only
   under its rarest ones (prefix filtering). This excludes boilerplate from the search without losing any candidates.
3. Compare documents that share a posting list in tiles of bounded size. Pairs are filtered using the sketch of their
   union and verified against the full sets. Each task emits only a spanning forest of the resulting edges.

A large cluster of near duplicates would make step 3 quadratic. To avoid this, posting lists larger than a block are
first merged within random blocks in linear time, and documents already known to be connected are not compared again.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gistmill.llm.rows import make_text_udf
from gistmill.llm.salting import join_salted
from gistmill.llm.shingles import NearDuplicateRule, merge_linked
from gistmill.operators.components import component_ids
from gistmill.operators.skew import broadcast_if_small, join_lookup
from gistmill.workspace import materialize_as_parquet

DEFAULT_RULE = NearDuplicateRule()
BLOCK_BYTES = 1 << 20

# Minimum weight of a text in bytes, so that a block is bounded in document count as well as in size.
_MIN_WEIGHT = 2048


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: NearDuplicateRule = DEFAULT_RULE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. A text that is
    null or has no words never matches. A row with a null id never matches either, and is kept with a null component.
    Rows that share an id form one graph node. ``block_bytes`` controls the tile size and does not affect the result.
    """
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sketch_udf = make_text_udf(
        rule.describe, "n_shingles long, fingerprint binary, sketch array<long>"
    )
    weight = greatest(octet_length("text"), lit(_MIN_WEIGHT)).alias("weight")
    sketches = materialize_as_parquet(
        texts.select("doc_id", weight, sketch_udf("text").alias("set")).select(
            "doc_id", "weight", "set.*"
        )
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representative_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.max("weight").alias("weight"),
        first("sketch").alias("sketch"),
    ]
    by_fingerprint = sketches.filter(is_matchable).groupBy("fingerprint", "n_shingles")
    representatives = materialize_as_parquet(
        by_fingerprint.agg(*representative_aggs, count("*").alias("count"))
    )
    components = component_ids(
        _links(texts, _build_prefix_index(representatives, rule), rule, block_bytes)
    )
    labelled = representatives.join(
        components, col("doc_id") == col("node"), "left"
    ).select(
        "fingerprint", "count", coalesce("component_id", "doc_id").alias("component_id")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    result_columns = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    rows = sketches.withColumn("fingerprint", when(is_matchable, col("fingerprint")))
    rows = join_salted(rows, labelled, ["fingerprint"], ["doc_id"], "left")
    return rows.select(
        "doc_id",
        "n_shingles",
        *[column.alias(name) for name, column in result_columns.items()]
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows whose ids ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    keep_flags = (
        find_near_duplicate_groups(documents, rule)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    duplicate_ids = materialize_as_parquet(
        keep_flags.filter(~col("kept")).select("doc_id")
    )
    return documents.join(
        broadcast_if_small(duplicate_ids),
        documents["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _build_prefix_index(
    representatives: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return ``doc_id, weight, lists`` for documents that share enough sketch values to be match candidates.

    Two sketches with ``min_overlap`` common values still share one after each drops its ``min_overlap - 1`` most frequent.
    """
    min_overlap = least(
        lit(rule.min_shared()), ceil(col("n_shingles") * rule.min_percent / 100)
    )
    postings = representatives.select("doc_id", explode("sketch").alias("value"))
    value_counts = postings.groupBy("value").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_set(struct("count", "value")))["value"]
    shared_values = join_lookup(
        postings, value_counts, ["value"], ["doc_id"], demand="count"
    )
    shared_values = shared_values.groupBy("doc_id").agg(rarest_first.alias("shared"))
    doc_stats = representatives.groupBy("doc_id").agg(
        F.min(min_overlap).cast("int").alias("needed"), F.sum("weight").alias("weight")
    )
    excess_overlap = size("shared") - col("needed")
    indexed = shared_values.join(doc_stats, "doc_id").filter(excess_overlap >= 0)
    return materialize_as_parquet(
        indexed.select(
            "doc_id", "weight", F.slice("shared", 1, excess_overlap + 1).alias("lists")
        )
    )


def _links(
    texts: DataFrame, indexed: DataFrame, rule: NearDuplicateRule, block_bytes: int
) -> DataFrame:
    texts = texts.join(
        broadcast_if_small(indexed.select("doc_id")), "doc_id", "left_semi"
    )
    texts = materialize_as_parquet(
        texts.withColumn("text", make_valid_utf8("text"))
        .filter(col("text").rlike(r"\S"))
        .distinct()
    )
    indexed = indexed.withColumns({"label": col("doc_id"), "in_crowd": lit(False)})
    first_pass_edges = _compare(
        _assign_random_blocks(indexed, block_bytes), texts, rule
    )
    if not first_pass_edges.isEmpty():
        indexed = _with_component_labels(
            indexed, component_ids(first_pass_edges), block_bytes
        )
    return first_pass_edges.union(
        _compare(
            _assign_tiles(_assign_primary_groups(indexed), block_bytes), texts, rule
        )
    )


def _explode_postings(indexed: DataFrame) -> DataFrame:
    return indexed.withColumn("value", explode("lists")).drop("lists")


def _block_count(weight: Column, block_bytes: int) -> Column:
    return least(ceil(F.sum(weight) / block_bytes), count(weight))


def _assign_random_blocks(indexed: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document to random blocks of its two largest oversized posting lists. Shared documents link blocks."""
    postings = _explode_postings(indexed)
    block_counts = postings.groupBy("value").agg(
        _block_count(col("weight"), block_bytes).alias("blocks")
    )
    largest_lists = F.slice(
        sort_array(collect_list(struct("blocks", "value")), asc=False), 1, 2
    )
    oversized = join_lookup(
        postings, block_counts.filter(col("blocks") > 1), ["value"], ["doc_id"]
    )
    oversized = oversized.groupBy("doc_id", "label").agg(largest_lists.alias("top"))
    assignments = oversized.select(
        "doc_id",
        "label",
        posexplode(array(element_at("top", 1), element_at("top", -1))),
    )
    block = pmod(xxhash64("doc_id", "pos"), "col.blocks").alias("block")
    return assignments.withColumns(
        {"tile": struct("col.value", block), "left": lit(True), "right": lit(True)}
    )


def _with_component_labels(
    indexed: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Set ``label`` to each document's current component, and ``in_crowd`` if it fills at least half a block."""
    joined = indexed.join(components, col("doc_id") == col("node"), "left")
    labelled = materialize_as_parquet(
        joined.select(
            "doc_id",
            "weight",
            "lists",
            coalesce("component_id", "doc_id").alias("label"),
        )
    )
    large_component_flags = labelled.groupBy("label").agg(
        (2 * F.sum("weight") >= block_bytes).alias("in_crowd")
    )
    return materialize_as_parquet(
        join_lookup(labelled, large_component_flags, ["label"], ["doc_id"])
    )


def _assign_primary_groups(indexed: DataFrame) -> DataFrame:
    """Keep the posting ``lists`` that span multiple labels, and assign each document a primary group (``home``).

    The primary group is the document's component if that is large, and otherwise its longest posting list. A list's
    members are therefore assigned to large components or to lists at least as long, so a long list spans few groups.
    """
    postings = _explode_postings(indexed)
    list_stats = postings.groupBy("value").agg(
        count("*").alias("length"), (F.min("label") < F.max("label")).alias("open")
    )
    postings = join_lookup(
        postings, list_stats.filter("open"), ["value"], ["doc_id"], demand="length"
    )
    by_document = postings.groupBy("doc_id", "weight", "label", "in_crowd")
    doc_lists = by_document.agg(
        collect_list("value").alias("lists"),
        F.max(struct("length", "value")).alias("longest"),
    )
    group_id = (
        when(col("in_crowd"), col("label")).otherwise(col("longest.value")).alias("id")
    )
    return materialize_as_parquet(
        doc_lists.select(
            "doc_id",
            "weight",
            "label",
            "lists",
            struct("in_crowd", group_id).alias("home"),
        )
    )


def _assign_tiles(primary_groups: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document one tile per block of a candidate group's members that share a posting list with its group."""
    postings = _explode_postings(primary_groups)
    groups_per_list = postings.groupBy("value").agg(collect_set("home").alias("homes"))
    by_document = join_lookup(postings, groups_per_list, ["value"], ["doc_id"]).groupBy(
        "doc_id", "weight", "label", "home"
    )
    candidate_groups = by_document.agg(
        explode(array_distinct(flatten(collect_set("homes")))).alias("host")
    )
    candidate_groups = candidate_groups.filter(
        ~col("home.in_crowd") | (col("host") != col("home"))
    )
    candidate_groups = materialize_as_parquet(
        candidate_groups.withColumn(
            "meeting", struct(least("home", "host"), greatest("home", "host"))
        )
    )

    is_low = col("home") <= col("host")
    is_high = col("home") >= col("host")
    block_counts = candidate_groups.groupBy("meeting").agg(
        _block_count(when(is_low, col("weight")), block_bytes).alias("low_blocks"),
        _block_count(when(is_high, col("weight")), block_bytes).alias("high_blocks"),
    )
    n_own_blocks = when(is_low, col("low_blocks")).otherwise(col("high_blocks"))
    n_other_blocks = col("low_blocks") + col("high_blocks") - n_own_blocks
    assignments = join_lookup(candidate_groups, block_counts, ["meeting"], ["doc_id"])
    assignments = assignments.withColumn(
        "opposite", explode(sequence(lit(0), n_other_blocks - 1))
    )
    own_block = struct("home", pmod(xxhash64("doc_id"), n_own_blocks).alias("block"))
    other_block = struct(col("host").alias("home"), col("opposite").alias("block"))
    tile = struct(least(own_block, other_block), greatest(own_block, other_block))
    return assignments.withColumns(
        {
            "tile": tile,
            "left": own_block <= other_block,
            "right": own_block >= other_block,
        }
    )


def _compare(seats: DataFrame, texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Compare the documents that ``seats`` assigns to each tile and return ``src, dst`` edges between connected labels."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        labels, left, right = (
            tile[name].to_numpy() for name in ("label", "left", "right")
        )
        merged_labels = merge_linked(
            tile["text"].to_pylist(), labels, left, right, rule
        )
        changed_indices = np.flatnonzero(merged_labels != labels)
        src_labels, first_indices = np.unique(
            labels[changed_indices], return_index=True
        )
        return pa.table(
            {"src": src_labels, "dst": merged_labels[changed_indices[first_indices]]}
        )

    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = seats.join(texts.hint("merge"), "doc_id").select(
        "tile", "label", "left", "right", "text"
    )
    tiles = rows.repartition(n_partitions, "tile").groupBy("tile")
    return materialize_as_parquet(
        tiles.applyInArrow(find_spanning_edges, "src long, dst long")
    )
