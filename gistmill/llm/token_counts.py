"""Incremental token counts that are updated after edits without re-encoding whole documents.

A byte-pair encoder first splits text into pre-tokens and never merges across them, so counts are additive at pre-token
boundaries. Each document has a segment tree whose leaves are short runs of pre-tokens, and whose nodes hold the
character and token counts of their subtree. An edit locates its leaves by character count, re-encodes only those, and
propagates the changes up to the root. The tree is a regular column that can be stored alongside the text.
"""

import base64
import os
from collections.abc import Iterator

import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gistmill.functions.arrays import let
from gistmill.llm.edits import EDITS_TYPE, normalize_edits
from gistmill.llm.rows import make_text_udf, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"

# Pre-tokenization for byte-level BPE: contractions, and runs of letters, digits, other symbols or whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every match starts at a pre-token boundary, regardless of the surrounding text.
_SAFE_SPLIT_POINT = regex.compile(r"(?<=\S)[ \t\r\n]|(?<=[\p{L}\p{N}])\p{P}")


class TokenCounter:
    """Counts tokens using a BPE rank file. The file's bytes are serialized to each task, which builds one encoder."""

    def __init__(self, rank_file: bytes):
        self._rank_file, self._encoding = rank_file, None

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "TokenCounter":
        """Load a rank file from a local path or any URI. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        if "://" in path:
            return cls(
                bytes(spark.read.format("binaryFile").load(path).first().content)
            )
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def __call__(self, text: str) -> int:
        if self._encoding is None:
            entries = map(bytes.split, self._rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encoding = tiktoken.Encoding(
                "corpus",
                pat_str=PRE_TOKEN_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return len(self._encoding.encode_ordinary(text))


def with_token_counts(
    documents: DataFrame,
    counter: TokenCounter,
    edits: Column | str | None = None,
    tree: Column | str | None = None,
    leaf_chars: int = 256,
) -> DataFrame:
    """Apply ``edits`` to ``text``, and set ``n_tokens_before, n_tokens, n_chars_reencoded`` and ``token_tree``.

    ``tree`` is the ``token_tree`` from an earlier call with the same vocabulary. It is rebuilt if it is null or its
    character count does not match the text. Edits are normalized with ``normalize_edits``. Null text is treated as
    empty, but stays null if it has no edits. Special token strings are encoded as ordinary text. Rows are processed
    independently, without a shuffle.
    """

    def recount_tokens(
        text: str, row_edits: list[dict] | None, stored_tree: dict | None
    ) -> tuple:
        segment_tree = SegmentTree(text, stored_tree, counter, leaf_chars)
        n_tokens_before = segment_tree.tokens[1]
        normalized_edits = normalize_edits(row_edits, len(text))
        n_reencoded = segment_tree.apply(normalized_edits)
        new_text = segment_tree.text if normalized_edits else None
        return (
            new_text,
            n_tokens_before,
            segment_tree.tokens[1],
            n_reencoded,
            (segment_tree.chars, segment_tree.tokens),
        )

    result_type = f"text string, n_tokens_before long, n_tokens long, n_chars_reencoded long, token_tree {TREE_TYPE}"
    edits = lit(None).cast(EDITS_TYPE) if edits is None else edits
    tree = lit(None).cast(TREE_TYPE) if tree is None else tree
    result = make_text_udf(recount_tokens, result_type)("text", edits, tree)
    # The UDF returns null for unedited text to avoid serializing it back from Python.
    result = let(
        result, lambda row: row.withField("text", coalesce(row["text"], col("text")))
    )
    return with_struct_fields(documents, result)


class SegmentTree:
    """A document's character and token counts in heap order: the root is node 1 and the leaves fill the second half."""

    def __init__(
        self,
        text: str,
        stored_tree: dict | None,
        counter: TokenCounter,
        leaf_chars: int,
    ):
        self.text = text
        self._counter = counter
        self._leaf_chars = leaf_chars
        if (
            stored_tree
            and stored_tree["chars"]
            and stored_tree["tokens"]
            and stored_tree["chars"][1] == len(text)
        ):
            self.chars = stored_tree["chars"]
            self.tokens = stored_tree["tokens"]
        else:
            self._build(self._encode(text, leaf_chars))

    def apply(self, edits: list[tuple[int, int, str]]) -> int:
        """Apply sorted, non-overlapping edits and return the number of characters re-encoded."""
        parts = []
        cursor = 0
        n_reencoded = 0
        overflow = {}
        for nodes, start, end, new_text in list(self._regions(edits)):
            parts += self.text[cursor:start], new_text
            cursor = end
            n_reencoded = n_reencoded + len(new_text)
            avg_chars = -(-len(new_text) // len(nodes))
            leaves = self._encode(
                new_text,
                avg_chars if avg_chars <= 2 * self._leaf_chars else self._leaf_chars,
            )
            if len(leaves) > len(nodes):
                overflow[nodes[0]], leaves = leaves, []
            for node, leaf in zip(nodes, leaves + [(0, 0)] * len(nodes)):
                self._set_leaf(node, *leaf)
        if overflow:
            old_leaves = list(enumerate(zip(self.chars, self.tokens)))[
                len(self.chars) // 2 :
            ]
            self._build(
                [
                    leaf
                    for node, old_leaf in old_leaves
                    for leaf in overflow.get(node, [old_leaf])
                    if leaf[0]
                ]
            )
        self.text = "".join(parts) + self.text[cursor:]
        return n_reencoded

    def _regions(
        self, edits: list[tuple[int, int, str]]
    ) -> Iterator[tuple[range, int, int, str]]:
        """Yield the nodes, start offset, end offset and edited text of each run of affected leaves.

        The character on either side of an edit counts as affected, so region boundaries remain safe split points.
        """
        edit_idx = 0
        while edit_idx < len(edits):
            first_leaf, region_start = self._find(edits[edit_idx][0] - 1)
            parts = []
            cursor = region_start
            last_leaf = first_leaf
            while (
                edit_idx < len(edits)
                and self._find(edits[edit_idx][0] - 1)[0] <= last_leaf
            ):
                start, end, replacement = edits[edit_idx]
                parts += self.text[cursor:start], replacement
                (last_leaf, last_leaf_start), cursor, edit_idx = (
                    self._find(end),
                    end,
                    edit_idx + 1,
                )
            region_end = last_leaf_start + self.chars[last_leaf]
            yield range(first_leaf, last_leaf + 1), region_start, region_end, "".join(
                parts
            ) + self.text[cursor:region_end]

    def _find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the text, and that leaf's start offset."""
        position = max(0, min(position, self.chars[1] - 1))
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def _set_leaf(self, node: int, n_chars: int, n_tokens: int) -> None:
        char_delta = n_chars - self.chars[node]
        token_delta = n_tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _encode(self, text: str, leaf_chars: int) -> list[tuple[int, int]]:
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_SPLIT_POINT.search(text, start + leaf_chars)
            end = boundary.start() if boundary else len(text)
            leaves.append((end - start, self._counter(text[start:end])))
            start = end
        return leaves

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.chars, self.tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        for sums in (self.chars, self.tokens):
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
