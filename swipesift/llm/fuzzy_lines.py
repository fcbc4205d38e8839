"""Corpus-wide exact and fuzzy line deduplication, using only built-in Spark functions.

Each normalised line gets a 64-bit SimHash of its distinct terms (Charikar, 2002). The bits are split
into blocks. Fingerprints with a small Hamming distance must agree in most blocks, so each
combination of blocks is used as a bucket key (Manku, Jain and Das Sarma, 2007). One changed word can
flip many bits, so lines are also bucketed by the keys from ``line_keys``. Lines that share a bucket
are linked if their edit similarity meets the threshold, and only the first occurrence in each
connected component is kept.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_repeat,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    levenshtein,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swipesift.llm.arrays import let
from swipesift.llm.buckets import (
    find_bucket_components,
    should_compare,
    find_shared_buckets,
)
from swipesift.llm.documents import (
    DOCUMENT_KEY,
    TERM,
    corpus_sort_key,
    select_keyed_texts,
    extract_matches,
    texts,
    row_as_struct,
)
from swipesift.llm.line_keys import (
    band_keys,
    deletion_keys,
    deletion_keys_suffice,
    sketch_lines,
)
from swipesift.operators.lookup import Lookup, join_unsalted
from swipesift.sources.scratch import materialize, short_lived_scratch

_BITS = 64
# Set bits are counted in parallel using counters packed into a long: first in nibbles, seven terms
# at a time to avoid overflowing into the sign bit, then in wider lanes for the whole line.
_NIBBLE_BITS, _NIBBLE_TERMS = 4, 7
# Lines below this byte length have fewer than 2**15 terms, and no Spark string can have 2**31.
_LONG_LINE_BYTES = 60_000
_LANE_BITS = 16
_LONG_LANE_BITS = 32
# Lookahead window for term alignment. A match beyond it counts only if the next term also matches.
_NEAR_TERMS = 3
# Above this Hamming distance lines share few terms, so their edit distance is computed directly.
_SIMILAR_MAX_BITS = 16
# The same applies below this term overlap ratio, where fingerprints are only close by chance.
_SIMILAR_TERM_RATIO = 0.5


@dataclass(frozen=True)
class LineMatching:
    """Thresholds for treating two normalised lines as near-duplicates.

    The lines must share a bucket, and their Levenshtein distance must be at most ``1 - similarity``
    times the longer line's length. A ``max_bits`` below 64 also caps the Hamming distance between
    their fingerprints.

    Two lines are guaranteed to share a bucket if their fingerprints differ in at most ``sure_bits``
    bits (and so in at most that many of the ``n_blocks`` blocks), or if they are under 20
    characters and within two edits. Other pairs rely on MinHash bands, which nearly always find
    lines that differ in a few words but lose recall as more words are misspelt.

    The defaults give each line 20 SimHash bucket keys of 32 bits. Beyond a billion distinct lines,
    increase ``n_blocks`` to keep collisions rare: 8 blocks give 56 keys of 40 bits.
    """

    similarity: float = 0.8
    sure_bits: int = 3
    max_bits: int = _BITS
    n_blocks: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 <= self.sure_bits < self.n_blocks <= _BITS
            or self.max_bits < self.sure_bits
        ):
            raise ValueError(
                "need sure_bits < n_blocks <= 64, and sure_bits <= max_bits"
            )

    def masks(self) -> list[int]:
        """Return the bitmask for each combination of blocks, as a signed long."""
        block_masks = [
            sum(1 << bit for bit in range(offset, _BITS, self.n_blocks))
            for offset in range(self.n_blocks)
        ]
        unsigned_masks = map(
            sum, combinations(block_masks, self.n_blocks - self.sure_bits)
        )
        return [mask - (mask >> (_BITS - 1) << _BITS) for mask in unsigned_masks]


def _split_lines() -> Column:
    return split("text", "\n")


def _extract_terms(line: Column) -> Column:
    return extract_matches(lower(line), TERM)


def _hash_terms(terms: Column) -> Column:
    return transform(terms, lambda term: xxhash64(term))


def _repeat_across_lanes(value: int, lane_bits: int) -> int:
    return sum(value << shift for shift in range(0, _BITS, lane_bits))


def _compute_fingerprints(lines_df: DataFrame, lane_bits: int) -> DataFrame:
    def nibble_counts_sql(bit: int) -> str:
        mask = _repeat_across_lanes(1, _NIBBLE_BITS)
        bit_exprs = (
            f"(shiftright(hash_{i}, {bit}) & {mask})" for i in range(_NIBBLE_TERMS)
        )
        return f"{' + '.join(bit_exprs)} AS nibbles_{bit}"

    def sum_lane_counts(bit: int) -> Column:
        counts = shiftright(f"nibbles_{bit % _NIBBLE_BITS}", bit - bit % _NIBBLE_BITS)
        return F.sum(counts.bitwiseAND(_repeat_across_lanes(0xF, lane_bits))).alias(
            f"lanes_{bit}"
        )

    def get_majority_bits(bit: int) -> Column:
        carries = shiftright(col(f"lanes_{bit}") + col("headroom"), carry_bit)
        return shiftleft(carries.bitwiseAND(_repeat_across_lanes(1, lane_bits)), bit)

    carry_bit = lane_bits - 2
    line_cols = [*DOCUMENT_KEY, "line_no", "line_hash", "n_bytes"]
    # Adding this bias to a set-bit count sets the carry bit exactly when the count is a majority.
    bias = ((1 << carry_bit) - 1 - shiftright("n_terms", 1)) * _repeat_across_lanes(
        1, lane_bits
    )
    simhash = reduce(
        lambda a, b: a.bitwiseOR(b), map(get_majority_bits, range(lane_bits))
    )
    hash_exprs = (
        f"coalesce(get(hashes, at + {i}), 0) AS hash_{i}" for i in range(_NIBBLE_TERMS)
    )
    return (
        lines_df.withColumn("all", _hash_terms(_extract_terms(col("line"))))
        .withColumns({"line_hash": xxhash64("all"), "hashes": array_distinct("all")})
        .withColumn("at", explode(sequence(lit(0), size("hashes"), lit(_NIBBLE_TERMS))))
        .selectExpr(*line_cols, "size(hashes) AS n_terms", *hash_exprs)
        .selectExpr(*line_cols, "n_terms", *map(nibble_counts_sql, range(_NIBBLE_BITS)))
        .groupBy(*line_cols)
        .agg(F.max("n_terms").alias("n_terms"), *map(sum_lane_counts, range(lane_bits)))
        .filter("n_terms > 0")
        .withColumn("headroom", bias)
        .select(*line_cols, simhash.alias("simhash"))
    )


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the document key, ``line_no``, ``line_hash`` and ``simhash`` of lines with terms."""

    def explode_lines(df: DataFrame) -> DataFrame:
        lines_df = df.select(
            *DOCUMENT_KEY, posexplode(_split_lines()).alias("line_no", "line")
        )
        return lines_df.withColumn("n_bytes", octet_length("line"))

    keyed_df = select_keyed_texts(docs)
    is_long = col("n_bytes") >= _LONG_LINE_BYTES
    long_lines_df = explode_lines(
        keyed_df.filter(octet_length("text") >= _LONG_LINE_BYTES)
    ).filter(is_long)
    regular_fingerprints_df = _compute_fingerprints(
        explode_lines(keyed_df).filter(~is_long), _LANE_BITS
    )
    return regular_fingerprints_df.union(
        _compute_fingerprints(long_lines_df, _LONG_LANE_BITS)
    )


def _extract_normalised_lines(docs: DataFrame) -> DataFrame:
    lines_df = texts(docs).select(explode(_split_lines()).alias("line"))
    return lines_df.select(_extract_terms(col("line")).alias("terms")).select(
        xxhash64(_hash_terms(col("terms"))).alias("line_hash"),
        array_join("terms", " ").alias("line"),
    )


def _max_edit_distance(length: Column, similarity: float) -> Column:
    return floor(length * (1 - similarity) + 1e-9).cast("int")


def _distance_at_most(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance.

    Greedily aligns equal terms from left to right and sums the edit distances of the gaps.
    """

    def join_term_range(terms: Column, start: Column, end: Column) -> Column:
        offsets = array_repeat(start, end - start)
        return concat_ws(
            " ", transform(offsets, lambda offset, i: terms[offset + i]), lit("")
        )

    def align_terms(left: Column, right: Column) -> Column:
        def record_match(state: Column, left_idx: Column, right_idx: Column) -> Column:
            """Return the new state: [next left index, next right index, cumulative distance]."""
            gaps = join_term_range(left, state[0], left_idx), join_term_range(
                right, state[1], right_idx
            )
            return array(left_idx + 1, right_idx + 1, state[2] + levenshtein(*gaps))

        def align_next_term(state: Column, left_idx: Column) -> Column:
            def is_match(right_idx: Column, offset: int = 0) -> Column:
                return get(right, right_idx + offset) == get(left, left_idx + offset)

            def confirm_match(right_idx: Column) -> Column:
                return when((right_idx >= state[1]) & is_match(right_idx, 1), right_idx)

            def advance_if_matched(right_idx: Column) -> Column:
                return when(right_idx.isNull(), state).otherwise(
                    record_match(state, left_idx, right_idx)
                )

            near_matches = (
                when(is_match(state[1] + i), state[1] + i) for i in range(_NEAR_TERMS)
            )
            far_match = let(
                array_position(right, left[left_idx]).cast("int") - 1, confirm_match
            )
            is_aligned = (state[0] == left_idx) & is_match(state[1])
            next_state = array(left_idx + 1, state[1] + 1, state[2])
            return when(is_aligned, next_state).otherwise(
                let(coalesce(*near_matches, far_match), advance_if_matched)
            )

        def get_total_distance(state: Column) -> Column:
            return record_match(state, size(left), size(right))[2]

        return aggregate(
            sequence(lit(0), size(left) - 1),
            lit([0, 0, 0]),
            align_next_term,
            get_total_distance,
        )

    return let(
        split(one, " "), lambda left: let(split(other, " "), partial(align_terms, left))
    )


def _share_most_terms(one: Column, other: Column) -> Column:
    def has_min_overlap(left_terms: Column) -> Column:
        return size(
            array_intersect(left_terms, split(other, " "))
        ) >= _SIMILAR_TERM_RATIO * size(left_terms)

    return let(array_distinct(split(one, " ")), has_min_overlap)


def is_edit_similar(
    one: Column, other: Column, similarity: float, try_alignment: Column | bool = True
) -> Column:
    """Check whether the Levenshtein distance is at most ``1 - similarity`` times the longer length.

    The exact distance takes quadratic time, so it is computed only when cheap bounds are
    inconclusive. ``try_alignment`` controls whether to try an upper bound from term alignment first.
    It is a performance hint and never changes the result.
    """
    max_length = greatest(F.length(one), F.length(other))
    max_edits = _max_edit_distance(max_length, similarity)
    passes_exact_check = call_function("levenshtein", one, other, max_edits) >= 0
    lower_bound = F.abs(F.length(one) - F.length(other))
    should_align = lit(try_alignment) & _share_most_terms(one, other)
    passes_bound_check = should_align & (_distance_at_most(one, other) <= max_edits)
    return (lower_bound <= max_edits) & (passes_bound_check | passes_exact_check)


def _verify_candidate_pairs(tiles: DataFrame, matching: LineMatching) -> DataFrame:
    def is_near_duplicate(candidate: Column) -> Column:
        left = col("one.detail")
        right = candidate["detail"]
        hamming_distance = bit_count(left["simhash"].bitwiseXOR(right["simhash"]))
        return (
            (hamming_distance <= matching.max_bits)
            & should_compare(col("one"), candidate)
            & is_edit_similar(
                left["line"],
                right["line"],
                matching.similarity,
                hamming_distance <= _SIMILAR_MAX_BITS,
            )
        )

    matched_groups = array_distinct(F.filter("right", is_near_duplicate)["group"])
    exploded_df = tiles.select(explode("left").alias("one"), "right")
    return exploded_df.select(
        col("one.group").alias("a"), explode(matched_groups).alias("b")
    )


def _build_candidate_lookup(docs: DataFrame, candidates_df: DataFrame) -> Lookup:
    """Build a lookup of normalised text for lines that share a bucket; others are not shuffled."""
    candidates_by_doc_df = candidates_df.groupBy("node.doc_id", "node.text_hash").agg(
        collect_set(struct("node.line_no", "simhash")).alias("wanted")
    )
    candidate_docs_df = join_unsalted(
        select_keyed_texts(docs),
        Lookup.compute(candidates_by_doc_df, *DOCUMENT_KEY),
        "inner",
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda one: one.withField("line", lines[one["line_no"]])
        )

    normalised = array_join(_extract_terms(col("line")), " ").alias("line")
    details_df = candidate_docs_df.select(
        *DOCUMENT_KEY, inline(let(_split_lines(), attach_line_text))
    ).select(
        corpus_sort_key("line_no").alias("node"),
        struct("simhash", normalised).alias("detail"),
    )
    return Lookup.compute(details_df.distinct(), "node")


def _build_bucket_keys(matching: LineMatching) -> list[Column]:
    """Build a line's bucket keys, split into several arrays to limit the size of each shuffle."""
    simhash = col("simhash")
    short_line = col("short")
    simhash_keys = (
        xxhash64(lit(mask), simhash.bitwiseAND(mask)) for mask in matching.masks()
    )
    get_max_edits = partial(_max_edit_distance, similarity=matching.similarity)
    short_line_keys = when(
        short_line != "", deletion_keys(short_line, get_max_edits(F.length(short_line)))
    )
    max_match_length = floor(
        F.length(short_line) / max(matching.similarity, 1e-9) + 1e-9
    )
    skip_minhash = (short_line != "") & deletion_keys_suffice(
        max_match_length, get_max_edits(max_match_length)
    )
    return [
        array(*simhash_keys),
        short_line_keys,
        *(when(~skip_minhash, keys) for keys in band_keys()),
    ]


def _find_first_occurrences(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``firsts`` per document: the line numbers that come first in their duplicate group."""
    distinct_lines_df = materialize(
        fingerprint_lines(docs)
        .groupBy("line_hash", "simhash")
        .agg(
            F.min(corpus_sort_key("line_no")).alias("node"),
            F.min("n_bytes").alias("n_bytes"),
        )
        .join(sketch_lines(_extract_normalised_lines(docs)), "line_hash")
    )
    candidate_dfs = (
        find_shared_buckets(distinct_lines_df, keys, "simhash", "n_bytes")
        for keys in _build_bucket_keys(matching)
    )
    candidates_df = reduce(lambda a, b: a.union(b), candidate_dfs)
    duplicates_df = find_bucket_components(
        candidates_df,
        _build_candidate_lookup(docs, candidates_df),
        partial(_verify_candidate_pairs, matching=matching),
    )
    duplicates_lookup = Lookup.compute(duplicates_df.select("node"), "node")
    first_occurrences_df = join_unsalted(
        distinct_lines_df, duplicates_lookup, "left_anti"
    )
    line_numbers = collect_list("line_no").alias("firsts")
    return (
        first_occurrences_df.select("node.*").groupBy(*DOCUMENT_KEY).agg(line_numbers)
    )


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Lines of any length are compared by their lowercased alphanumeric
    terms, and lines without terms are always kept. The first occurrence is retained, ordered by
    ``doc_id`` (nulls last) and line number. Rows that share an id are ordered by text hash, and
    duplicate rows are treated as one document and get the same result. Null text stays null and
    counts as zero lines. Other columns pass through, except that existing ``n_lines`` and
    ``n_removed`` columns are overwritten.
    """
    with short_lived_scratch(docs.sparkSession) as persist_result:
        first_occurrences = Lookup.measure(
            persist_result(_find_first_occurrences(docs, matching)), *DOCUMENT_KEY
        )

    def select_retained_lines(lines: Column) -> Column:
        termless_line_numbers = transform(
            lines, lambda line, line_no: when(~line.rlike(TERM), line_no)
        )
        line_numbers = concat(
            array_compact(termless_line_numbers), coalesce("firsts", array())
        )
        return transform(sort_array(line_numbers), lambda line_no: lines[line_no])

    joined_df = join_unsalted(
        select_keyed_texts(docs, row_as_struct()).drop("text"), first_occurrences
    )
    deduplicated_df = joined_df.withColumn("lines", split("row.text", "\n")).select(
        "row",
        array_size("lines").alias("n_lines"),
        let(col("lines"), select_retained_lines).alias("kept"),
    )
    n_removed = col("n_lines") - array_size("kept")
    output_row = (
        col("row")
        .withField("text", array_join("kept", "\n"))
        .withField("n_lines", coalesce("n_lines", lit(0)).cast("long"))
        .withField("n_removed", coalesce(n_removed, lit(0)).cast("long"))
    )
    return deduplicated_df.select(output_row.alias("row")).select("row.*")
