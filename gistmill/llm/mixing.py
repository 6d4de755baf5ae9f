"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998). No Python runs on executors.

The expected number of copies of a document is its source's target divided by the source's size. Rounding these
independently would miss the target by the square root of the source's size. Instead, documents are rounded in pairs:
mass, measured in words, is randomly transferred between them, preserving both expectations and the sum, until one has
an integer number of copies. The other is carried into the next pair. Small groups are processed in parallel and each
passes its one undecided document up a reduction tree, so a source of any size ends within half a document of its target.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gistmill.functions.arrays import let
from gistmill.llm.rows import with_lookup_columns
from gistmill.llm.salting import join_salted
from gistmill.operators.skew import fits_broadcast, with_running_count
from gistmill.workspace import materialize_as_parquet

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    ``weights`` is an expression over ``source``, or a list assigned round-robin to the sources in code point order,
    nulls last. A null or negative weight counts as 0. A budget of ``share`` times the total word count is split by
    weight. Each target is capped at ``max_copies`` times its source's size; the excess is redistributed to the others.

    Which documents are rounded up depends on ``seed`` and ``fan_in`` (the group size), but not on partitioning.
    """

    weights: Column | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("A group needs room for two documents.")


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` for each row, with sizes in words.

    Null is treated as a regular source or id. A text that is null or has no words gets no copies. Rows with the same
    source, id and text are each counted, and get the same number of copies.
    """
    sizes = _sizes(documents)
    sampled_words = (col("copies") * col("size")).alias("taken")
    allocations = sizes.join(_allocate_copies(sizes, config), "key")
    return allocations.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "key.source",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row as allocated by ``plan_mix``, keeping all columns and adding a 1-based ``copy_no``."""
    copy_counts = materialize_as_parquet(
        _allocate_copies(_sizes(documents), config)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    joined = with_lookup_columns(
        documents,
        _document_key(),
        copy_counts,
        lambda match: {"copy_no": match["copies"]},
    )
    return joined.withColumn("copy_no", explode(sequence(lit(1), "copy_no")))


def _document_key() -> Column:
    return struct(
        *(col(name).alias(name) for name in ("source", "doc_id")),
        xxhash64("text").alias("text_hash")
    )


def _sizes(documents: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    return materialize_as_parquet(
        documents.select(_document_key().alias("key"), word_count.alias("size"))
    )


def _allocate_copies(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``key, source_size, target, copies`` for each distinct document key."""
    sources = _compute_source_targets(sizes, config)
    units = _join_sources(
        sizes.groupBy("key").agg(F.sum("size").cast("double").alias("words")), sources
    )
    n_groups = ceil(col("n_rows") / config.fan_in)
    undecided = units.select(
        "key",
        "words",
        (col("words") * (col("rate") % 1)).alias("mass"),
        pmod(xxhash64("key", lit(config.seed)), n_groups).alias("node"),
    )
    n_leaves = sources.agg(F.max(n_groups)).first()[0] or 1
    round_up_keys = _select_round_up_keys(
        undecided.filter(col("mass") > 0), n_leaves, config
    ).withColumn("extra", lit(1))
    copies = when(
        col("words") > 0, floor("rate") + coalesce("extra", lit(0))
    ).otherwise(0)
    return units.join(round_up_keys, "key", "left").select(
        "key", "source_size", "target", copies.alias("copies")
    )


def _join_sources(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Add source columns to each sampling unit. The join key is wrapped in a struct to make the join null-safe."""
    units = units.withColumn("source", struct(col("key.source").alias("name")))
    sources = sources.withColumn("source", struct(col("source").alias("name")))
    if fits_broadcast(sources):
        return units.join(broadcast(sources), "source")
    return join_salted(
        units, sources.withColumn("count", col("n_rows")), ["source"], ["key"]
    )


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source, n_rows, source_size, target, rate``. Sources are not collected, as there may be one per host."""
    sources = sizes.groupBy("key.source").agg(
        count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    weight = config.weights
    if not isinstance(weight, Column):
        sources = with_running_count(
            sources, [], [col("source").asc_nulls_last()], "place", "n_sources"
        )
        weight = lit([float(value) for value in weight])[
            (col("place") - 1) % len(weight)
        ]
    weight = greatest(weight.cast("double"), lit(0.0)).alias("weight")
    sources = materialize_as_parquet(
        sources.select("source", "n_rows", "source_size", weight)
    )
    max_words = (col("source_size") * config.max_copies).cast("double")
    target = least(
        col("weight") * _solve_words_per_weight(sources, max_words, config.share),
        max_words,
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate}).drop("weight")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for words per unit of weight by water-filling, iterating until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_uncapped = col("weight") * words_per_weight < max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(~is_uncapped, max_words)),
            F.sum(when(is_uncapped, col("weight"))),
        ).first()
        next_estimate = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _select_round_up_keys(
    undecided: DataFrame, n_leaves: int, config: MixConfig
) -> DataFrame:
    """Select the keys that get an extra copy, where ``mass / words`` is each document's fractional copy count."""
    selected_by_level, n_nodes = [], n_leaves
    while n_nodes:
        candidate = struct(
            _deterministic_uniform(config.seed, len(selected_by_level)).alias("turn"),
            "key",
            "words",
            "mass",
        )
        groups = undecided.groupBy("key.source", "node").agg(
            sort_array(collect_list(candidate)).alias("entrants")
        )
        outcome = _pivotal_sample(
            col("entrants"), config.seed, len(selected_by_level)
        ).alias("outcome")
        level_results = materialize_as_parquet(
            groups.select(floor(col("node") / config.fan_in).alias("node"), outcome)
        )
        selected_by_level.append(
            level_results.select(explode("outcome.winners").alias("key"))
        )
        undecided = level_results.select("node", "outcome.open.*")
        n_nodes = 0 if n_nodes == 1 else -(-n_nodes // config.fan_in)
    return reduce(
        DataFrame.union,
        selected_by_level,
        undecided.filter(2 * col("mass") >= col("words")).select("key"),
    )


def _pivotal_sample(candidates: Column, seed: int, level: int) -> Column:
    """Return a group's selected keys (``winners``) and the undecided candidate with the remaining mass (``open``)."""

    def pivotal_step(state: Column, candidate: Column) -> Column:
        undecided = state["open"]
        selected_keys = state["winners"]
        total_mass = undecided["mass"] + candidate["mass"]
        max_mass = least(undecided["words"], total_mass)
        min_mass = greatest(total_mass - candidate["words"], lit(0.0))
        undecided_gains_mass = (
            _deterministic_uniform(seed, level, candidate["key"], "duel")
            * (max_mass - min_mass)
            < undecided["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            rounded_up_state = _sampling_state(
                donor.withField("mass", total_mass - recipient["words"]),
                array_append(selected_keys, recipient["key"]),
            )
            return when(total_mass >= recipient["words"], rounded_up_state).otherwise(
                _sampling_state(recipient.withField("mass", total_mass), selected_keys)
            )

        return let(
            when(undecided_gains_mass, array(undecided, candidate)).otherwise(
                array(candidate, undecided)
            ),
            transfer_mass,
        )

    initial_state = _sampling_state(candidates[0], F.slice(candidates["key"], 1, 0))
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, pivotal_step
    )


def _sampling_state(undecided: Column, selected_keys: Column) -> Column:
    return struct(undecided.alias("open"), selected_keys.alias("winners"))


def _deterministic_uniform(
    seed: int, level: int, key: Column | str = "key", salt: str = "turn"
) -> Column:
    """Return a hash-based uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(
        xxhash64(lit(salt), lit(seed), lit(level), key), 11
    ) / float(1 << 53)
