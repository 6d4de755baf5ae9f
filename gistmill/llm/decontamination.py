"""Detect benchmark contamination in training documents using a broadcast hash set of the benchmark's word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Documents are scanned
without a shuffle, and every hash match is verified against the actual words to rule out collisions.
"""

import math
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from gistmill.llm.edits import apply_edits, replacement_edits
from gistmill.llm.rows import make_text_udf, with_struct_fields, with_lookup_columns
from gistmill.llm.shingles import window_hashes, word_hashes
from gistmill.workspace import materialize_as_parquet

WINDOW_WORDS = 10
SHARD_BYTES = 16 << 20

_WORD = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")
_NORMAL_BYTES = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_HITS_TYPE = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words, n_hit, item_ids, spans`` by matching documents against a benchmark's ``item_id, text`` rows.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A word is a hit if
    it is part of a matching window. ``spans`` holds the runs of hits as code point offsets, and ``item_ids`` holds the
    distinct IDs of the matched items as sorted strings. A null text has no words. Items with a null ID still match,
    but are omitted from ``item_ids``.

    A benchmark with more than ``shard_bytes`` of text is split into shards of about that size, with one scan per shard.
    A shard's hash set uses about five times as much memory as its text.
    """
    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    )
    items = items.filter(col("text").isNotNull()).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / shard_bytes
    )

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).collect()
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            _build_window_index(shard_items, window_words)
        )
        return make_text_udf(
            lambda text: _find_hits(text, *broadcast_index.value), _HITS_TYPE
        )("text")

    if n_shards == 1:
        return with_struct_fields(documents, match_shard(0))
    join_key, all_hits = sha2("text", 256), None
    for shard in range(n_shards):
        hits = documents.select(
            join_key.alias("key"), match_shard(shard).alias("hits")
        ).filter(col("hits.n_hit") > 0)
        hits = materialize_as_parquet(hits.distinct())
        all_hits = hits if all_hits is None else all_hits.union(hits)
    all_hits = materialize_as_parquet(
        all_hits.groupBy("key").agg(collect_list("hits").alias("hits"))
    )
    joined = with_lookup_columns(
        documents, join_key, all_hits, lambda match: {"spans": match["hits"]}
    )
    return with_struct_fields(
        joined, make_text_udf(_merge_hits, _HITS_TYPE)("text", "spans")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no benchmark hits, leaving their columns unchanged."""
    packed = documents.select(struct("*").alias("row"), "text")
    return (
        with_benchmark_hits(packed, benchmark, window_words)
        .filter(col("n_hit") == 0)
        .select("row.*")
    )


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove spans that match the benchmark from ``text``, preserving all rows and all other columns."""
    hits = with_benchmark_hits(
        documents.select(struct("*").alias("row"), "text"), benchmark, window_words
    )
    cleaned_text = apply_edits(
        col("text"), replacement_edits("spans", lambda _: lit(""))
    )
    return hits.select(col("row").withField("text", cleaned_text).alias("row")).select(
        "row.*"
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL_BYTES).split()


def _build_window_index(
    items: list[tuple[str | None, str]], window_words: int
) -> tuple[list, list[bytes], dict]:
    """Return the item IDs, the normalized item texts, and a lookup table for each window width.

    Each table holds a bitmap prefilter that rejects most hashes, the sorted hashes, and each hash's item index and
    byte offset.
    """
    texts = []
    hashes = defaultdict(list)
    locations = defaultdict(list)
    for item_index, (_, text) in enumerate(items):
        words = _words(text)
        texts.append(b" ".join(words) + b" ")
        if width := min(len(words), window_words):
            offsets = np.cumsum(
                [0, *(len(word) + 1 for word in words[: len(words) - width])]
            )
            hashes[width].append(window_hashes(word_hashes(words), width))
            locations[width].append(
                np.column_stack([np.full(len(offsets), item_index), offsets]).astype(
                    np.int32
                )
            )
    tables = {}
    for width in hashes:
        keys = np.concatenate(hashes[width])
        bitmap = np.zeros(1 << (8 * len(keys)).bit_length(), bool)
        bitmap[keys & np.uint64(len(bitmap) - 1)] = True
        tables[width] = (
            bitmap,
            np.sort(keys),
            np.concatenate(locations[width])[np.argsort(keys)],
        )
    return [item_id for item_id, _ in items], texts, tables


def _find_hits(
    text: str, item_ids: list, item_texts: list[bytes], tables: dict
) -> tuple:
    words = _words(text)
    hashes = word_hashes(words)
    hit_mask = np.zeros(len(words), bool)
    matched_items: dict[bytes, list[int]] = {}
    for width, (bitmap, keys, locations) in tables.items():
        window_keys = window_hashes(hashes, width)
        starts = np.flatnonzero(bitmap[window_keys & np.uint64(len(bitmap) - 1)])
        lows, highs = (
            keys.searchsorted(window_keys[starts], side) for side in ("left", "right")
        )
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            window = b" ".join(words[start : start + width]) + b" "
            if window not in matched_items:
                candidates = locations[low:high].tolist()
                matched_items[window] = [
                    i
                    for i, offset in candidates
                    if item_texts[i].startswith(window, offset)
                ]
            if matched_items[window]:
                hit_mask[start : start + width] = True
    return _summarize_hits(
        text,
        hit_mask,
        {item_ids[i] for indexes in matched_items.values() for i in indexes},
    )


def _merge_hits(text: str, shard_hits: list[dict] | None) -> tuple:
    word_starts = np.array([word.start() for word in _WORD.finditer(text)], np.int64)
    hit_mask = np.zeros(len(word_starts), bool)
    item_ids = set()
    for hits in shard_hits or []:
        item_ids.update(hits["item_ids"])
        for span in hits["spans"]:
            hit_mask[slice(*word_starts.searchsorted([span["start"], span["end"]]))] = (
                True
            )
    return _summarize_hits(text, hit_mask, item_ids)


def _summarize_hits(text: str, hit_mask: np.ndarray, item_ids: set) -> tuple:
    if not hit_mask.any():
        return len(hit_mask), 0, [], []
    word_spans = [word.span() for word in _WORD.finditer(text)]
    runs = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(-1, 2)
    spans = [(word_spans[start][0], word_spans[stop - 1][1]) for start, stop in runs]
    return len(hit_mask), int(hit_mask.sum()), sorted(item_ids - {None}), spans
