"""Bucket keys that lines share although some of their words differ. Built-in functions only.

A line's sketch holds 39 MinHash samples of its character n-grams (Broder, 1997), each marked with
roughly where in the line it stands. Edits leave most n-grams near their place, whereas unrelated
lines have their common words anywhere. The samples form a grid, and every straight path down the
grid is a band. Short lines have too few n-grams for that, and meet on what is left of them when
characters are deleted (Bocek, Hunt and Stiller, 2007).
"""

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    encode,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    log2,
    overlay,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

_GRAM, _CHARACTER_BYTES, _GRAMS_PER_STEP = 7, 4, 8
# A column's samples share a long. With a prime number of columns, two bands cross once at most.
_ROWS, _COLUMNS, _SAMPLE_BITS = 3, 13, 16
_SAMPLE_MASK = (1 << _SAMPLE_BITS) - 1
_SLOPES = 3
# Zones are a third of the line wide. Each n-gram shifts their borders, so it can be in one of four.
_ZONES, _ZONE_MASK = 3, 0b11
# The product of two such numbers fits a long.
_HASH_MASK = (1 << 31) - 1
_SHORT_LINE, _MOST_DELETIONS = 19, 2


def sketch_lines(lines: DataFrame) -> DataFrame:
    """Each ``line_hash`` with the sketch of its ``line``, and as ``short`` the line or nothing."""
    rng = random.Random(0)
    margin = lit(" " * (_GRAM - 1))

    def gram(i: int) -> str:
        start = f"least(at + {i * _CHARACTER_BYTES}, {last}) + 1"
        return f"xxhash64(substring(padded, {start}, {gram_bytes})) & {_HASH_MASK} AS gram_{i}"

    def zone(i: int) -> str:
        place = f"(at + {i * _CHARACTER_BYTES}) / length(padded) * {_ZONES}"
        return f"coalesce(floor({place} + gram_{i} / {_HASH_MASK + 1}), 0) AS zone_{i}"

    def sample(row: int) -> str:
        factor = rng.randrange(1, _HASH_MASK, 2)
        kept = _HASH_MASK - _ZONE_MASK
        ranks = ", ".join(
            f"((gram_{i} * {factor}) & {kept}) | zone_{i}" for i in together
        )
        return f"shiftleft(min(least({ranks})) & {_SAMPLE_MASK}, {row * _SAMPLE_BITS})"

    # At a fixed width, an n-gram and the length are found without walking along the line.
    padded = encode(concat(margin, "line", margin), "UTF-32").alias("padded")
    length = F.length("padded") / _CHARACTER_BYTES - 2 * (_GRAM - 1)
    short = when(length <= _SHORT_LINE, col("line")).otherwise("")
    gram_bytes = _GRAM * _CHARACTER_BYTES
    together = range(_GRAMS_PER_STEP)
    last = f"length(padded) - {gram_bytes}"
    starts = expr(f"sequence(0, {last}, {_GRAMS_PER_STEP * _CHARACTER_BYTES})")
    columns = (
        f"{' | '.join(map(sample, range(_ROWS)))} AS sketch_{i}"
        for i in range(_COLUMNS)
    )
    return (
        lines.select("line_hash", "line", padded)
        .withColumn("at", explode(starts))
        .selectExpr("*", *map(gram, together))
        .selectExpr("*", *map(zone, together))
        .groupBy("line_hash", short.alias("short"))
        .agg(log2(F.min(length)).alias("scale"), *map(expr, columns))
    )


def band_keys() -> list[Column]:
    """For each slope, the keys of a sketch's bands. No line meets one of twice its length."""

    def key(slope: int, first: int) -> Column:
        path = (
            col(f"sketch_{(first + slope * row) % _COLUMNS}") for row in range(_ROWS)
        )
        lanes = (shiftleft(mask, row * _SAMPLE_BITS) for row in range(_ROWS))
        samples = [
            column.bitwiseAND(lane) for column, lane in zip(path, lanes, strict=True)
        ]
        band = first * _SLOPES + slope
        size_class = floor(col("scale") + band / (_COLUMNS * _SLOPES))
        return xxhash64(
            lit(band), size_class, reduce(lambda a, b: a.bitwiseOR(b), samples)
        )

    mask = lit(_SAMPLE_MASK).cast("long")
    return [
        array(*(key(slope, first) for first in range(_COLUMNS)))
        for slope in range(_SLOPES)
    ]


def deletion_keys_suffice(length: Column, n_edits: Column) -> Column:
    """Whether all lines up to this length and so many edits apart share a deletion key."""
    return (length <= _SHORT_LINE) & (n_edits <= _MOST_DELETIONS)


def deletion_keys(line: Column, n_edits: Column) -> Column:
    """The keys of the line without any ``n_edits`` of its characters or fewer, two at most."""

    def shortened(text: Column) -> Column:
        places = sequence(lit(1), F.length(text) + 1)
        return transform(places, lambda place: overlay(text, lit(""), place, 1))

    def step(variants: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(variants, shortened)))

    steps = array_repeat(lit(0), least(n_edits, lit(_MOST_DELETIONS)))
    variants = aggregate(steps, array(line), step)
    return transform(variants, lambda variant: xxhash64(variant))
