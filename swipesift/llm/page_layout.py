"""Locate a page's article and comment section from the nesting of its HTML blocks.

Comments, teasers and notices can have the same stop word density as the article, so density alone
cannot separate them. Each public function takes the output of ``parse_blocks`` and returns a block
range as a ``[start, end]`` array with an exclusive end. Null means it was not found on the page.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    concat,
    element_at,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from swipesift.llm.arrays import let

SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Matches the full text of a comment section heading in English, German, French or Spanish.
_COMMENTS_HEADING = (
    r"(?iu)^(?:(?:\d+ )?(?:(?:readers?'? |user )?comments?|(?:leser)?kommentare?|commentaires?"
    r"|comentarios?)(?: \(\d+\))?|\d+ (?:repl(?:y|ies)|responses?)|leave a (?:comment|reply)) ?:?$"
)


def _places(blocks: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    return transform(blocks, lambda block, i: when(predicate(block, i), i))


def find_comment_section(blocks: Column) -> Column:
    """Return the block range that starts at the first comment section heading.

    It ends at the next heading of equal or higher rank, or at the end of the parent element.
    """

    def is_comments_heading(block: Column, _: Column) -> Column:
        return block["tag"].isin(*SUBHEADINGS) & block["text"].rlike(_COMMENTS_HEADING)

    def build_section_range(start: Column) -> Column:
        def is_section_end(block: Column, i: Column) -> Column:
            heading = blocks[start]
            same_or_higher_rank = block["tag"].isin("h1", *SUBHEADINGS) & (
                block["tag"] <= heading["tag"]
            )
            return (i > start) & (
                same_or_higher_rank | (block["shared_depth"] < heading["depth"] - 1)
            )

        end = coalesce(array_min(_places(blocks, is_section_end)), size(blocks))
        return when(start.isNotNull(), array(start, end))

    return let(array_min(_places(blocks, is_comments_heading)), build_section_range)


def _find_longest_text_run(blocks: Column, prose_indices: Column) -> Column:
    """Find the run of consecutive prose blocks that share a parent and contain the most text.

    Returns a struct of ``n_chars`` and the ``first`` and ``last`` block indices.
    """

    def make_run(n_chars: Column, first: Column, last: Column) -> Column:
        return struct(
            n_chars.alias("n_chars"), first.alias("first"), last.alias("last")
        )

    def update_runs(acc: Column, i: Column) -> Column:
        previous = acc[0]
        longest = acc[1]
        n_chars = length(blocks[i]["text"])
        same_parent = blocks[previous["last"]]["parent"] == blocks[i]["parent"]
        extended = make_run(previous["n_chars"] + n_chars, previous["first"], i)
        current = when(same_parent, extended).otherwise(make_run(n_chars, i, i))
        return array(current, greatest(current, longest))

    empty_run = make_run(*[lit(None).cast("int")] * 3)
    return aggregate(prose_indices, array(empty_run, empty_run), update_runs)[1]


def _find_enclosing_range(blocks: Column, indices: Column) -> Column:
    """Return the block range of the lowest common ancestor of two or more sorted block indices."""
    first = indices[0]
    last = element_at(indices, -1)

    def get_shared_depth_in_span(block: Column, i: Column) -> Column:
        return when(i.between(first + 1, last), block["shared_depth"])

    def find_element_range(depth: Column) -> Column:
        starts = _places(
            blocks, lambda block, i: (i <= first) & (block["shared_depth"] < depth)
        )
        ends = _places(
            blocks, lambda block, i: (i > last) & (block["shared_depth"] < depth)
        )
        return array(array_max(starts), array_min(ends))

    return let(
        array_min(transform(blocks, get_shared_depth_in_span)), find_element_range
    )


def find_article_range(blocks: Column, labels: Column) -> Column:
    """Return the range of the innermost element containing the last h1 and the longest prose run.

    Prose blocks are those that ``labels`` marks as good or near-good. An article may be split
    across several containers of the same kind, so the element must contain all of them.
    """

    def find_range(headline_idx: Column, prose_indices: Column) -> Column:
        def get_required_indices(run: Column) -> Column:
            parent_kind = blocks[run["first"]]["parent_kind"]
            same_kind = F.filter(
                prose_indices, lambda i: blocks[i]["parent_kind"] == parent_kind
            )
            return sort_array(
                concat(array(headline_idx, run["first"], run["last"]), same_kind)
            )

        return let(
            let(_find_longest_text_run(blocks, prose_indices), get_required_indices),
            lambda indices: _find_enclosing_range(blocks, indices),
        )

    def find_range_for_headline(headline_idx: Column) -> Column:
        prose_indices = array_compact(
            _places(labels, lambda label, _: label.isin("G", "n"))
        )
        return when(
            headline_idx.isNotNull(),
            let(prose_indices, lambda indices: find_range(headline_idx, indices)),
        )

    return let(
        array_max(_places(blocks, lambda block, _: block["tag"] == "h1")),
        find_range_for_headline,
    )
