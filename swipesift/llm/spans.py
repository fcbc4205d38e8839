"""Finding and rewriting stretches of text with built-in functions.

A span is a struct of ``start``, ``end`` and ``value``. Places count code points from 0, and the end
is exclusive.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    length,
    lit,
    size,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from swipesift.llm.arrays import let, prefix_scan
from swipesift.llm.documents import extract_matches

# In this encoding a code point's place is known without reading the text up to it.
_FIXED_WIDTH, _WIDTH = "UTF-32", 4
# A decoder takes this mark off the front, and would take a U+FEFF of the text if it were missing.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def locate(text: Column, pattern: str) -> Column:
    """The spans of the pattern's leftmost, non-overlapping matches, none of which may be empty."""

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def placed(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        strides = zip_with(gaps, found, lambda gap, value: length(gap) + length(value))
        return zip_with(found, prefix_scan(strides, operator.add), span)

    return let(extract_matches(text, pattern), placed)


def covered_end_offsets(spans: Column) -> Column:
    """Up to which place the text is covered before each of the spans, and after all of them."""
    return array_prepend(prefix_scan(spans["end"], lambda a, b: greatest(a, b)), 0)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place.

    The spans come in the order of their starts. Where they overlap, all that they cover goes.
    """

    def pieces(encoded: Column) -> Column:
        def up_to(covered: Column, span: Column) -> Column:
            end = coalesce(span["start"] * _WIDTH, length(encoded))
            start = covered * _WIDTH
            kept = substring(encoded, start + 1, greatest(end - start, lit(0)))
            decoded = decode(concat(lit(_BYTE_ORDER_MARK), kept), _FIXED_WIDTH)
            return concat_ws(
                "", decoded, when(span["end"] > covered, span["replacement"])
            )

        return zip_with(covered_end_offsets(spans), spans, up_to)

    return array_join(let(encode(text, _FIXED_WIDTH), pieces), "")
