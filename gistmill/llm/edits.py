"""Text edits as arrays of ``start, end, replacement``, with zero-based code point offsets and an exclusive end."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import struct, transform, when

from gistmill.llm.rows import make_text_udf

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"


def replacement_edits(
    spans: Column | str, replacement: Callable[[Column], Column]
) -> Column:
    """Build edits that replace each span with ``replacement(span)``."""

    def build_edit(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            replacement(span).alias("replacement"),
        )

    return transform(spans, build_edit)


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``text`` after normalizing them with ``normalize_edits``. Returns null for a null text."""

    def apply_row_edits(original: str, row_edits: list[dict] | None) -> str:
        parts, cursor = [], 0
        for start, end, replacement in normalize_edits(row_edits, len(original)):
            parts += original[cursor:start], replacement
            cursor = end
        return "".join(parts) + original[cursor:]

    return when(text.isNotNull(), make_text_udf(apply_row_edits, "string")(text, edits))


def normalize_edits(
    edits: list[dict] | None, text_length: int
) -> list[tuple[int, int, str]]:
    """Sort edits by position and clip them so that they stay within the text and do not overlap.

    All offsets refer to the original text. Edits with a null start or end are skipped, and a null replacement is
    treated as an empty string.
    """
    valid_edits = [
        edit
        for edit in edits or []
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    normalized, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        normalized.append((start, end, edit["replacement"] or ""))
    return normalized
