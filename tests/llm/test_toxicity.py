"""Test the toxicity classifier on held-out texts. All insults in this module are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swipesift.llm import queries
from swipesift.llm.subwords import SubwordClassifier, hash_char_ngrams
from swipesift.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
)
from swipesift.sources.tables import create_local_df
from tests.llm.corpus import documents, edge_case_rows, random_text

INSULTS = ("snarglewort", "blitherwick", "crudthump")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples() -> list[tuple[int, str]]:
    rng = random.Random(1)
    return [
        (
            i,
            f"{random_text(rng, 30)} {rng.choice(INSULTS) if i % 5 == 0 else ''} {random_text(rng, i % 90)}",
        )
        for i in range(300)
    ]


@pytest.fixture(scope="module")
def labels(examples) -> list[tuple[int, int]]:
    return [(i, int(i % 5 == 0)) for i, _ in examples]


@pytest.fixture(scope="module")
def model(spark, examples, labels) -> SubwordClassifier:
    return fit_toxicity(
        documents(spark, examples), create_local_df(spark, labels, LABELS_SCHEMA)
    )


def test_ngrams_respect_word_boundaries_and_ignore_case():
    hashes, word_indices = hash_char_ngrams(pa.array(["Éa", "x", "éA", "béa"]))
    ngrams_by_word = [set(hashes[word_indices == i]) for i in range(4)]
    assert [len(ngrams) for ngrams in ngrams_by_word] == [3, 1, 3, 6]
    assert (
        ngrams_by_word[0] == ngrams_by_word[2]
        and len(ngrams_by_word[0] & ngrams_by_word[3]) == 1
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    rng = random.Random(2)
    misspellings = ["snarglew0rt", "BLITHERWICKS!", "krudthump", "snarrglewort"]
    assert (
        min(
            model.probabilities(
                pa.array([f"{random_text(rng, 25)} {w}" for w in misspellings])
            )
        )
        > 0.7
    )
    assert (
        max(model.probabilities(pa.array([random_text(rng, 25) for _ in range(100)])))
        < 0.5
    )


def test_long_text_score_is_independent_of_insult_position(model):
    clean = random_text(random.Random(3), 40_000)
    toxic = " ".join(INSULTS * 500)
    prefix_score, suffix_score = model.probabilities(
        pa.array([f"{toxic} {clean}", f"{clean} {toxic}"])
    )
    assert prefix_score == suffix_score > 0.7


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored = (
        documents(spark, edge_case_rows())
        .select("text", score_toxicity(model))
        .collect()
    )
    assert len(scored) == len(edge_case_rows())
    for text, score in scored:
        assert 0 <= score == model.probabilities(pa.array([text or ""]))[0] < 0.5
    assert documents(spark, []).select(score_toxicity(model)).collect() == []


def test_save_and_load_preserves_scores(spark, examples, model, tmp_path):
    save_toxicity_model(spark, model, f"{tmp_path}/model.json")
    loaded = load_toxicity_model(spark, f"{tmp_path}/model.json")
    texts = pa.array(dict(examples).values())
    np.testing.assert_array_equal(
        loaded.probabilities(texts), model.probabilities(texts)
    )


def test_fit_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, examples, labels, model
):
    docs_df = documents(
        spark, [*examples, *examples[:50], *edge_case_rows()]
    ).repartition(5)
    edge_case_labels = [(0, 0), (5, 1), (1, None), (2, 7), (None, 1), (777_777, 1)]
    refitted = fit_toxicity(
        docs_df, create_local_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )
    np.testing.assert_array_equal(refitted.embeddings, model.embeddings)


def test_sample_and_vocabulary_sizes_are_capped(spark, examples, labels):
    config = TrainingConfig(max_rows_per_class=20, max_grams=50, n_steps=0)
    fitted = fit_toxicity(
        documents(spark, examples),
        create_local_df(spark, labels, LABELS_SCHEMA),
        config,
    )
    assert len(fitted.embeddings) == 50
    assert np.exp(fitted.bias) == pytest.approx([21, 21])


def test_more_labelled_texts_do_not_shrink_the_vocabulary(spark):
    # These insults are synthetic strings of random letters.
    rng = random.Random(4)
    insults = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=10)) for _ in range(100)
    )
    ngrams = set(hash_char_ngrams(pa.array(insults.split()))[0])
    for n_texts in (20, 800):
        docs_df = documents(
            spark, ((i, f"{i} {insults * (i % 2)}") for i in range(n_texts))
        )
        labels_df = create_local_df(
            spark, ((i, i % 2) for i in range(n_texts)), LABELS_SCHEMA
        )
        fitted = fit_toxicity(docs_df, labels_df, TrainingConfig(n_steps=0))
        assert len(ngrams - set(fitted.vocabulary.hashes)) == 0


def test_model_fitted_without_labels_predicts_uniform_probability(spark, examples):
    fitted = fit_toxicity(
        documents(spark, examples), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert list(fitted.probabilities(pa.array(["", INSULTS[0]]))) == [0.5, 0.5]


def test_query_detects_held_out_toxic_documents(spark, small_dir):
    true_labels = dict(
        queries.read(spark, small_dir, "labels").select("doc_id", "toxic").collect()
    )
    scored = queries.toxicity_scores(spark, small_dir).collect()
    assert len(scored) == queries.read(spark, small_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.75
    )
