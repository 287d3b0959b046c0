"""Helpers for text spans: arrays of structs with ``kind``, ``start`` and exclusive ``end`` (code point offsets)."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from crewledger.llm.columns import let

# A fixed four bytes per code point allows slicing a segment without scanning the preceding text.
FIXED_WIDTH_ENCODING = "UTF-32"
# The decoder strips one leading byte order mark, so prepend one to each segment to preserve any in the data.
BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span with ``placeholder``, merging overlapping spans. Null text stays null."""
    # With starts and ends sorted independently, the unredacted text lies exactly between each end and the next start.
    ends = array_prepend(sort_array(spans.end), 0)
    starts = array_append(sort_array(spans.start), length(text))
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("start"), (start - end).alias("length")),
    )

    def extract_unredacted_segments(encoded: Column) -> Column:
        valid_gaps = F.filter(gaps, lambda gap: gap.length >= 0)
        segments = transform(
            valid_gaps,
            lambda gap: substring(encoded, gap.start * 4 + 1, gap.length * 4),
        )
        return transform(
            segments,
            lambda segment: decode(
                concat(lit(BYTE_ORDER_MARK), segment), FIXED_WIDTH_ENCODING
            ),
        )

    redacted = array_join(
        let(encode(text, FIXED_WIDTH_ENCODING), extract_unredacted_segments),
        placeholder,
    )
    return when(size(spans) > 0, redacted).otherwise(text)
