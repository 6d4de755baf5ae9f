"""Join-based rank propagation for graphs too large for one task.

Node tables in this module have the columns ``keys, node, value``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from gistmill.operators.skew import SALT, HotKeys
from gistmill.settings import RankSettings
from gistmill.workspace import materialize

# The iterations between two checkpoints form one query plan, which shuffles the edges once and reuses the exchange.
UPDATES_PER_CHECKPOINT = 6

# Minimum relative tolerance for convergence checks, to allow for floating-point error.
ROUNDING_ERROR = 1e-12


class EdgeTable:
    """A materialized ``keys, src, dst, weight`` table, salted to spread the edges of hub nodes across tasks."""

    def __init__(self, links: DataFrame, keys: Sequence[str]):
        nonzero_edges = links.filter(col("weight") != 0)
        materialized_edges = materialize(
            nonzero_edges.select(*keys, col("src").alias("node"), "dst", "weight")
        )
        self.keys = list(keys)
        self._hubs = HotKeys(materialized_edges, [*keys, "node"])
        self._salted = self._hubs.scatter(materialized_edges, spread_by=["dst"])

    def carry(self, nodes: DataFrame) -> DataFrame:
        """Return each edge's contribution to its target node: the source node's value times the edge weight."""
        # A shuffle hash join built on the nodes avoids sorting the much larger edge table in every iteration.
        joined = self._salted.join(
            self._hubs.replicate(nodes).hint("shuffle_hash"), [*self.keys, "node", SALT]
        )
        return joined.select(
            *self.keys,
            col("dst").alias("node"),
            (col("value") * col("weight")).alias("value")
        )


def sum_by_node(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the values for each node."""
    return values.groupBy(*keys, "node").agg(F.sum("value").alias("value"))


def propagate_ranks(
    ranks: DataFrame,
    hops: Sequence[EdgeTable],
    settings: RankSettings,
    n_iterations: int,
    reset_weight: Column | None = None,
) -> DataFrame:
    """Update a materialized rank table ``n_iterations`` times, propagating through all ``hops`` in order each time.

    ``reset_weight`` is an expression over ``ranks`` that scales each node's reset term. It defaults to 1.
    """
    *intermediate_hops, final_hop = hops
    keys = final_hop.keys
    reset_weight = lit(1.0) if reset_weight is None else reset_weight
    all_nodes = ranks.select(
        *keys, "node", lit(0.0).alias("value"), reset_weight.alias("reset_weight")
    )
    for iteration in range(1, n_iterations + 1):
        for hop in intermediate_hops:
            ranks = sum_by_node(hop.carry(ranks), keys)
        contributions = (
            final_hop.carry(ranks)
            .unionByName(all_nodes, allowMissingColumns=True)
            .groupBy(*keys, "node")
        )
        ranks = contributions.agg(
            settings.updated_rank(F.sum("value"), F.max("reset_weight")).alias("value")
        )
        if iteration % UPDATES_PER_CHECKPOINT == 0 or iteration == n_iterations:
            ranks = materialize(ranks)
    return ranks


def propagate_until_converged(
    ranks: DataFrame, links: EdgeTable, settings: RankSettings, max_change: float
) -> DataFrame:
    """Update a materialized rank table until no rank changes by more than ``max_change`` in one iteration."""
    while True:
        prev_ranks = propagate_ranks(
            ranks, [links], settings, 2 * UPDATES_PER_CHECKPOINT
        )
        ranks = propagate_ranks(prev_ranks, [links], settings, 1)
        joined = ranks.join(
            prev_ranks.withColumnRenamed("value", "before"), [*links.keys, "node"]
        )
        tolerance = greatest(lit(max_change), col("value") * ROUNDING_ERROR)
        if joined.filter(F.abs(col("value") - col("before")) > tolerance).isEmpty():
            return ranks
