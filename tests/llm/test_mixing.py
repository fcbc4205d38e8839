"""Tests for token budgets on hand-built trees, and for sampling against a per-leaf reference."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, expr, posexplode

from swipesift.llm import queries
from swipesift.llm.mixing import Mixture, compute_leaf_budgets, mix_sources
from swipesift.sources.tables import create_local_df
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)

LEAVES = [
    ("a", "en", "small", 10),
    ("a", "en", "large", 1000),
    ("a", "de", "tiny", 5),
    ("b", "en", "one", 200),
    ("b", "en", "three", 5000),
    ("b", "en", "banned", 5000),
]


def create_source_df(spark, rows):
    schema = "doc_id long, text string, lang string, source string"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


@pytest.mark.parametrize(
    ("n_tokens", "expected"),
    [
        (16, {"small": 2, "large": 2, "tiny": 4, "one": 2, "three": 6}),
        (800, {"small": 10, "large": 385, "tiny": 5, "one": 100, "three": 300}),
        (4000, {"small": 10, "large": 1000, "tiny": 5, "one": 200, "three": 2785}),
        (10**6, {"small": 10, "large": 1000, "tiny": 5, "one": 200, "three": 5000}),
    ],
    ids=[
        "no shortage",
        "siblings make up for it",
        "the other domain does",
        "nothing can",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, n_tokens, expected
):
    schema = "domain string, lang string, source string, n_available long"
    leaves = create_local_df(spark, LEAVES, schema)
    weights = {"source": {"three": 3, "banned": 0}}
    mixture = Mixture(weights=weights, n_tokens=n_tokens, max_epochs=1)
    assert (
        dict(compute_leaf_budgets(leaves, mixture).select("source", "budget").collect())
        == expected
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["rare", None]
    return [
        (i, random_text(rng, rng.randint(1, 30)), "en", rng.choice(sources))
        for i in range(400)
    ]


MIXTURE = Mixture(domains={"books": ["rare"]}, n_tokens=3000, max_epochs=3, seed=5)


def count_doc_epochs(mixed) -> Counter:
    return Counter(mixed.select("doc_id", "epoch").collect())


def test_each_leaf_is_sampled_in_seeded_order_up_to_budget(
    spark, as_if_huge, only_built_ins, rows
):
    docs = create_source_df(spark, rows)
    sort_keys = [
        expr(f"xxhash64(5, {epoch}L, doc_id, xxhash64(text))") for epoch in range(3)
    ]
    docs_by_source = defaultdict(list)
    for row in docs.select(
        "doc_id", "text", "source", posexplode(array(*sort_keys))
    ).collect():
        docs_by_source[row.source].append(
            (row.pos, row.col, row.doc_id, len(row.text.split()))
        )
    expected = Counter()
    for source, budget in {"rare": 1500, "hot": 750, None: 750}.items():
        for epoch, _, doc_id, n_tokens in sorted(docs_by_source[source]):
            expected[doc_id, epoch] += budget > 0
            budget -= n_tokens
    mixed = mix_sources(docs, MIXTURE)
    assert count_doc_epochs(mixed) == +expected
    assert {epoch for _, epoch in +expected} == {0, 1, 2}
    assert not uses_python_udf(mixed)


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    baseline = count_doc_epochs(mix_sources(create_source_df(spark, rows), MIXTURE))
    assert (
        count_doc_epochs(
            mix_sources(create_source_df(spark, rows[::-1]).repartition(3), MIXTURE)
        )
        == baseline
    )
    assert (
        count_doc_epochs(
            mix_sources(create_source_df(spark, rows), replace(MIXTURE, seed=6))
        )
        != baseline
    )


def test_single_epoch_keeps_all_non_blank_edge_case_rows(spark):
    docs = create_source_df(spark, [(*row, None, None) for row in edge_case_rows()])
    mixed = mix_sources(docs, Mixture())
    assert mixed.columns == docs.columns
    assert Counter(
        mixed.select("doc_id", "text", "domain", "epoch", "row").collect()
    ) == Counter(
        (doc_id, text, "web", 0, "extra")
        for doc_id, text in edge_case_rows()
        if text and text.strip()
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_source_df(spark, []), Mixture()).collect() == []


@pytest.mark.parametrize("weights", [{"language": {"en": 1}}, {"lang": {"en": -1}}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights=weights)


def test_query_token_shares_match_domain_weights(spark, small_dir):
    mixed = queries.mixed_documents(spark, small_dir)
    tokens = dict(mixed.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: n_tokens / sum(tokens.values()) for domain, n_tokens in tokens.items()
    }
    assert shares == pytest.approx(queries.DEFAULT_MIXTURE.weights["domain"], abs=0.02)
