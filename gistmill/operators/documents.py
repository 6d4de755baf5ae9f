"""Document preprocessing: id assignment, record limits, lowercasing and sentence splitting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode_outer,
    raise_error,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from gistmill.functions.boundaries import plain_sentences
from gistmill.functions.text import lowercase
from gistmill.operators.skew import broadcast_if_small, colocate, with_running_count
from gistmill.settings import DOC_KEY
from gistmill.workspace import materialize_as_parquet

Splitter = Callable[[Column], Column]

# Limits up to this size use a top-N query: each partition sends its first N keys to a single task that merges them.
SMALL_LIMIT = 1000

_TIE_BITS = 20


def with_doc_ids(
    records: DataFrame,
    fingerprint_cols: Sequence[Column | str],
    identity_cols: Sequence[str],
) -> DataFrame:
    """Add a unique, non-negative ``doc_id`` that does not depend on partitioning.

    The high bits are a hash of ``fingerprint_cols``. The low bits resolve hash collisions by numbering the colliding
    records in ``identity_cols`` order. Only the key columns are shuffled for this and ``records`` is read again, so
    it should be materialized. Raises an error if about a million records share a fingerprint.
    """
    hashed = records.withColumn(
        "doc_id", shiftrightunsigned(xxhash64(*fingerprint_cols), _TIE_BITS + 1)
    )
    tie_index = (
        row_number().over(Window.partitionBy("doc_id").orderBy(*identity_cols)) - 1
    )
    checked_index = when(tie_index < 1 << _TIE_BITS, tie_index).otherwise(
        raise_error("Too many records share one fingerprint.")
    )
    collisions = hashed.select(*identity_cols, checked_index.alias("_tie")).filter(
        col("_tie") > 0
    )
    shifted = hashed.withColumn("doc_id", shiftleft("doc_id", _TIE_BITS))
    if collisions.isEmpty():
        return shifted
    numbered = shifted.join(
        broadcast_if_small(materialize_as_parquet(collisions)),
        list(identity_cols),
        "left",
    )
    return numbered.withColumn(
        "doc_id", col("doc_id") + coalesce("_tie", lit(0))
    ).select(shifted.columns)


def take_first_documents(
    documents: DataFrame, count: int, order_by: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Return the first ``count`` documents by the ``order_by`` columns, which must form a unique key.

    The cutoff key is computed from the key columns alone, so the full documents are filtered without a shuffle.
    """
    keys = documents.select(*order_by)
    if count <= SMALL_LIMIT:
        first_keys = (
            keys.coalesce(documents.sparkSession.sparkContext.defaultParallelism)
            .orderBy(*order_by)
            .limit(count)
        )
    else:
        numbered = with_running_count(
            keys.withColumn("corpus", lit(0)),
            ["corpus"],
            order_by,
            "place",
            "n_documents",
        )
        first_keys = numbered.filter(col("place") <= count)
    cutoff_key = first_keys.agg(F.max(struct(*order_by))).first()[0]
    if cutoff_key is None:
        return documents.limit(0)
    # The predicate on the first column is redundant, but it can be pushed down to Parquet for data skipping.
    upper_bound = struct(
        *[
            lit(cutoff_key[field.name]).cast(field.dataType).alias(field.name)
            for field in keys.schema
        ]
    )
    return documents.filter(
        (col(order_by[0]) <= cutoff_key[0]) & (struct(*order_by) <= upper_bound)
    )


def with_lowercase_text(documents: DataFrame) -> DataFrame:
    """Lowercase ``text``, leaving the other columns unchanged."""
    return documents.withColumn("text", lowercase("text"))


def with_sentences(
    documents: DataFrame, splitter: Splitter = plain_sentences
) -> DataFrame:
    """Add a ``sentences`` array by applying ``splitter`` to ``text``. Null text produces an empty array."""
    return documents.withColumn("sentences", coalesce(splitter(col("text")), array()))


def split_documents(
    documents: DataFrame,
    keys: Sequence[str] = DOC_KEY,
    splitter: Splitter = plain_sentences,
) -> DataFrame:
    """Partition by document, then apply ``with_sentences``.

    The shuffle happens here because raw text is a document's most compact form. Later aggregations of its sentences
    and terms reuse the partitioning. All columns are shuffled, so select only the required ones first.
    """
    return with_sentences(colocate(documents, keys), splitter)


def explode_sentences(
    documents: DataFrame, columns: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Explode ``sentences`` into rows of ``columns``, ``n_sentences``, a zero-based ``sent_pos`` and ``sentence``."""
    with_counts = documents.select(
        *columns, size("sentences").alias("n_sentences"), "sentences"
    )
    # Use posexplode_outer: for posexplode, Spark infers a filter that would split every text two more times.
    exploded = with_counts.select(
        *columns,
        "n_sentences",
        posexplode_outer("sentences").alias("sent_pos", "sentence")
    )
    return exploded.filter(col("sent_pos").isNotNull())


def with_sentence_ids(sentences: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Add ``sent_id``, a string id that is unique across the corpus."""
    return sentences.withColumn("sent_id", concat_ws(":", *keys, "sent_pos"))
