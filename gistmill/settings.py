"""The parameters of the ranking."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RankSettings:
    """How ranks are updated. They start at 1/V in a graph of V nodes.

    ``iterations`` counts the updates after the first, which is always made.
    ``reset_probability`` is the rank that every node gets regardless of its links.
    """

    iterations: int = 10
    reset_probability: float = 0.15

    def __post_init__(self):
        if not 0 <= self.reset_probability <= 1:
            raise ValueError(
                f"The reset probability must lie between 0 and 1, not {self.reset_probability}."
            )

    @property
    def updates(self) -> int:
        return max(self.iterations, 0) + 1

    def updated_rank(self, inflow, reset_weight=1.0):
        """A node's next rank from the rank that its links bring in. Takes columns as well as NumPy arrays."""
        return (
            self.reset_probability * reset_weight
            + (1 - self.reset_probability) * inflow
        )


DEFAULT_SETTINGS = RankSettings()

# The columns that identify a document, unless an operator is told otherwise.
DOC_KEY = ("doc_id",)
