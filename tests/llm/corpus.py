"""Synthetic text data for tests. All words, addresses and numbers are fictitious."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipesift.sources.tables import create_local_df
from tests.compare import physical_plan

_SYLLABLES = "ka lo mi ne su ta ri po ve du ba fe zo gu hi yé".split()

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash node root bucket group shard word term position ids count score rank spans "
    "lines kept n_tokens n_lines domain epoch blocks vector toxic query_id"
).split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with a random letter appended to ``n_edits`` of its words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] += rng.choice("qwx")
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, null IDs, and duplicate IDs and rows."""
    rng = random.Random(99)
    duplicate_text = random_text(rng, 30)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\x0b\x0c "),
        (9003, random_text(rng, 60_000)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(rng, 20)),
        (9005, random_text(rng, 21)),
        (None, random_text(rng, 22)),
        (None, random_text(rng, 23)),
        (None, None),
        (-7, "﻿İx 😀 ΟΔΟΣ é a b ́c\x1cd\x00 it's<|endoftext|>12"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def uses_python_udf(df: DataFrame) -> bool:
    return any(node in physical_plan(df) for node in ("Python", "Arrow", "Pandas"))
