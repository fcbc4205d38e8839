"""The main text of web pages, by two passes over their blocks (Pomikálek, 2011).

The first pass labels each block by its length, link density and stop-word density:

- ``G``, good: long and rich in stop words, as running text is;
- ``B``, bad: mostly links, or poor in stop words;
- ``n``, nearly good, and ``s``, too short to tell.

In the second, each run of undecided blocks takes the label of the decided ones on its two sides.
Between a good and a bad one, the good side reaches as far as the last nearly good block.

Where the markup declares the content, its edges count as good neighbours and a lack of stop words
decides nothing, so lists, code and other languages stay. Elsewhere, blocks outside the element that
holds the headline and the story are bad. Python only cuts the blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrow_udf,
    col,
    concat,
    greatest,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from swipesift.llm.arrays import let
from swipesift.llm.documents import TERM, extract_matches, text_or_empty
from swipesift.llm.html_blocks import (
    BLOCKS_TYPE,
    CONTENT,
    EDGE,
    FURNITURE,
    PAGE,
    parse_blocks,
)
from swipesift.llm.page_layout import (
    SUBHEADINGS,
    find_comment_section,
    find_article_range,
)

# The commonest function words of English, German, French and Spanish, one language after another.
STOP_WORDS = tuple(
    """a about after all also an and are as at be been but by can for from had has have he her his
    if in is it its not of on or our she so than that the their there they this to was we were when
    which who will with would you
    aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit
    nach nicht oder sich sie sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui
    se sont sur un une à
    al como con del el las lo los más no para pero por su sus una y""".split()
)

_PARAGRAPH_TAGS = ("p", "li", "pre", "blockquote", *SUBHEADINGS)


@dataclass(frozen=True)
class BlockRules:
    """The first pass's limits. Lengths are in characters, and densities are shares."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: Sequence[str] = STOP_WORDS

    def stop_density(self, text: Column) -> Column:
        def share(words: Column) -> Column:
            stops = F.filter(words, lambda word: word.isin(list(self.stop_words)))
            return F.size(stops) / greatest(F.size(words), lit(1))

        return let(extract_matches(lower(text), TERM), share)

    def is_link_list(self, block: Column) -> Column:
        return block["n_link_chars"] > self.max_link_density * F.length(block["text"])

    def label(self, block: Column) -> Column:
        """What the block is when seen alone."""
        length = F.length(block["text"])
        declared = block["zone"] == CONTENT
        heading = block["tag"] == "h1"

        def by_density(density: Column) -> Column:
            return (
                when(
                    (density >= self.high_stop_density) & (length >= self.long_length),
                    "G",
                )
                .when((density >= self.low_stop_density) | declared | heading, "n")
                .otherwise("B")
            )

        return (
            when(block["zone"] == EDGE, "G")
            .when(block["zone"] == FURNITURE, "B")
            .when(self.is_link_list(block) & ~(declared & heading), "B")
            .when(
                length < self.short_length, when(declared | heading, "n").otherwise("s")
            )
            .otherwise(let(self.stop_density(block["text"]), by_density))
        )


def _in_range(stretch: Column, place: Column) -> Column:
    return (place >= stretch[0]) & (place < stretch[1])


def _mask_comment_blocks(blocks: Column) -> Column:
    """The blocks with those of the comment section turned into furniture, which has no text."""

    def emptied(section: Column) -> Column:
        def choose(block: Column, place: Column) -> Column:
            mark = block.withField("zone", lit(FURNITURE)).withField("text", lit(""))
            return when(_in_range(section, place), mark).otherwise(block)

        return when(section.isNull(), blocks).otherwise(transform(blocks, choose))

    return let(find_comment_section(blocks), emptied)


def _classify_blocks(blocks: Column, rules: BlockRules) -> Column:
    """One label per block: as seen alone, then in the light of what else the page holds."""

    def plain_length(block: Column) -> Column:
        return when(~rules.is_link_list(block), F.length(block["text"])).otherwise(0)

    def in_zone(zone: str) -> Column:
        def add(total: Column, block: Column) -> Column:
            return total + when(block["zone"] == zone, plain_length(block)).otherwise(0)

        return aggregate(blocks, lit(0), add)

    def relabelled(
        labels: Column, new: str, applies: Callable[[Column, Column], Column]
    ) -> Column:
        def choose(block: Column, label: Column) -> Column:
            return when(applies(block, label), new).otherwise(label)

        return zip_with(blocks, labels, choose)

    def only_declared(labels: Column) -> Column:
        return relabelled(labels, "B", lambda block, _: block["zone"] == PAGE)

    def only_story(labels: Column) -> Column:
        def within(stretch: Column) -> Column:
            def choose(label: Column, place: Column) -> Column:
                return when(~_in_range(stretch, place), "B").otherwise(label)

            return transform(labels, choose)

        return let(find_article_range(blocks, labels), within)

    def with_anchor(labels: Column) -> Column:
        """On a page without a good block, the longest of the best that it has is good."""

        def merit(block: Column, label: Column) -> Column:
            ranked = struct(instr(lit("BsnG"), label), plain_length(block))
            return when(plain_length(block) > 0, ranked)

        def promoted(best: Column) -> Column:
            return relabelled(
                labels, "G", lambda block, label: merit(block, label) == best
            )

        return let(array_max(zip_with(blocks, labels, merit)), promoted)

    def with_siblings(labels: Column) -> Column:
        """Paragraphs that share their parent with a good one are at least nearly good."""

        def is_paragraph(block: Column) -> Column:
            return block["tag"].isin(*_PARAGRAPH_TAGS) & ~rules.is_link_list(block)

        def lifted(parents: Column) -> Column:
            def is_sibling(block: Column, label: Column) -> Column:
                related = array_contains(parents, block["parent"])
                return (label != "G") & is_paragraph(block) & related

            return relabelled(labels, "n", is_sibling)

        def good_parent(block: Column, label: Column) -> Column:
            return when((label == "G") & is_paragraph(block), block["parent"])

        good = zip_with(blocks, labels, good_parent)
        return let(array_distinct(array_compact(good)), lifted)

    # Markup is believed unless it declares a mere teaser beside far more text.
    declared = in_zone(CONTENT)
    believed = (declared > 0) & (
        (declared >= rules.long_length) | (4 * declared >= in_zone(PAGE))
    )
    return let(
        transform(blocks, rules.label),
        lambda alone: when(believed, only_declared(alone)).otherwise(
            let(let(only_story(alone), with_anchor), with_siblings)
        ),
    )


def inherit_labels(labels: Column) -> Column:
    """The second pass: a text of first-pass labels, with all of them turned into ``G`` or ``B``."""

    def decide(stretch: Column) -> Column:
        """A run of undecided labels with the decided one on each side, without the left one."""
        size = F.length(stretch) - 2
        left = substring(stretch, 1, 1)
        right = substring(stretch, -1, 1)
        from_bad_side = when(left == "B", stretch).otherwise(reverse(stretch))
        n_bad = F.length(regexp_extract(from_bad_side, "^.(s*)", 1))
        n_left = when(left == "B", n_bad).otherwise(size - n_bad)
        return concat(repeat(left, n_left), repeat(right, size - n_left + 1))

    # The ends of the page are bad neighbours.
    bounded = concat(lit("B"), labels, lit("B"))
    stretches = regexp_extract_all(bounded, lit("(?=([GB][sn]*[GB]))"), 1)
    return F.left(array_join(transform(stretches, decide), ""), F.length(labels))


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Every row of ``(page_id, url, html)`` as ``page_id``, ``url`` and its main ``text``.

    Character references are decoded, white space within a block becomes one space, and the kept
    blocks are joined by one. A page of any length is read whole, broken markup as far as it goes.
    A null or empty page, or one of furniture and links alone, has the empty text. Each row is read
    by itself, so null or repeated ids and addresses pass through.
    """
    kind = DataType.fromDDL(BLOCKS_TYPE)
    arrow_kind = to_arrow_type(kind)

    @arrow_udf(kind)
    def cut(html: pa.Array) -> pa.Array:
        return pa.array([parse_blocks(page.as_py()) for page in html], arrow_kind)

    def kept_text(blocks: Column) -> Column:
        labels = split(
            let(array_join(_classify_blocks(blocks, rules), ""), inherit_labels), ""
        )
        kept = zip_with(
            blocks, labels, lambda block, label: when(label == "G", block["text"])
        )
        return array_join(array_remove(kept, ""), " ")

    cut_up = pages.select("page_id", "url", cut(text_or_empty("html")).alias("blocks"))
    text = let(_mask_comment_blocks(col("blocks")), kept_text)
    return cut_up.select("page_id", "url", text.alias("text"))
