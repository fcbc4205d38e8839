"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, raise_error, xxhash64

from swipesift.llm import buckets, fuzzy_lines, queries
from swipesift.llm.fuzzy_lines import (
    LineMatching,
    drop_repeated_lines,
    is_edit_similar,
    fingerprint_lines,
)
from swipesift.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    add_typos,
    edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.llm.plain import connected_components, terms


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_similar(left: str, right: str, min_percent: int) -> bool:
    return 100 * distance(left, right) <= (100 - min_percent) * max(
        len(left), len(right)
    )


def test_simhash_is_bitwise_majority_of_distinct_term_hashes(spark):
    rng = random.Random(1)
    lines = [random_text(rng, n_words) for n_words in (1, 2, 3, 7, 8, 50, 3000)]
    lines.append(" ".join(f"w{i}" for i in range(70_000)))
    vocabulary = create_local_df(
        spark, zip(set(" ".join(lines).split())), "term string"
    )
    hashes = dict(vocabulary.select("term", xxhash64("term")).collect())
    result = fingerprint_lines(documents(spark, [(1, "\n".join(lines).upper())]))
    for line, row in zip(lines, result.orderBy("line_no").collect(), strict=True):
        term_hashes = [hashes[term] for term in set(line.split())]
        expected_bits = [
            2 * sum(h >> bit & 1 for h in term_hashes) > len(term_hashes)
            for bit in range(64)
        ]
        assert [bool(row.simhash >> bit & 1) for bit in range(64)] == expected_bits


def test_edit_similarity_matches_full_levenshtein(spark):
    rng = random.Random(2)
    pairs = [("abcde", "abcdx"), ("abcd", "abcx"), ("a", "b")]
    for _ in range(150):
        line = random_text(rng, 14)
        words = line.split()[rng.randrange(4) :]
        words.insert(rng.randrange(5), random_text(rng, rng.choice([1, 1, 8])))
        pairs += [(line, add_typos(rng, " ".join(words), rng.randrange(8)))]
    df = create_local_df(spark, pairs, "a string, b string")
    actual = df.select("a", "b", is_edit_similar(col("a"), col("b"), 0.8)).collect()
    assert all(is_match == is_similar(a, b, 80) for a, b, is_match in actual)
    assert 20 < sum(is_match for _, _, is_match in actual) < 130


def test_duplicate_groups_match_brute_force(spark, only_built_ins, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_MEMBERS", 4)
    rng = random.Random(3)
    bases = [random_text(rng, 15) for _ in range(3)]
    lines = [
        add_typos(rng, rng.choice([*bases, bases[0]]), rng.randrange(4))
        for _ in range(120)
    ]
    docs = documents(
        spark, ((i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4))
    )
    # With sure_bits == max_bits, blocking must find every pair within that Hamming distance.
    config = LineMatching(similarity=0.98, sure_bits=9, max_bits=9, n_blocks=10)

    simhashes = {
        row.doc_id + row.line_no: row.simhash
        for row in fingerprint_lines(docs).collect()
    }
    edges = (
        (a, b)
        for a, b in combinations(simhashes, 2)
        if ((simhashes[a] ^ simhashes[b]) % 2**64).bit_count() <= 9
        and (lines[a] == lines[b] or is_similar(lines[a], lines[b], 98))
    )
    roots = sorted(set(connected_components(simhashes, edges).values()))
    result = drop_repeated_lines(docs, config)
    actual = [
        line
        for row in result.orderBy("doc_id").collect()
        for line in row.text.splitlines()
    ]
    assert actual == [lines[i] for i in roots]
    assert len(bases) < len(actual) < len(set(lines))
    assert not uses_python_udf(result)


def test_default_config_matches_pairwise_levenshtein(spark, only_built_ins):
    # The lines and their corruptions are synthetic.
    rng = random.Random(5)
    lines = ["колос", "колас", "flow", "flows", "river bank", "rivar banc"]
    for n_words in (2, 3, 5, 8, 10, 12, 15, 20, 30):
        line = random_text(rng, n_words)
        words = line.split()
        index = rng.randrange(n_words)
        lines += [
            line,
            " ".join([*words[:index], random_text(rng, 1), *words[index + 1 :]]),
        ]
        lines += [
            line := random_text(rng, n_words),
            add_typos(rng, line, 1 + n_words // 5),
        ]
        lines += [
            line := random_text(rng, n_words),
            f"{random_text(rng, 1 + n_words // 10)} {line}",
        ]
    df = create_local_df(spark, enumerate(lines), "no long, line string")
    pairs = df.toDF("a", "one").crossJoin(df.toDF("b", "other"))
    edges = pairs.filter(
        "5 * levenshtein(one, other) <= greatest(length(one), length(other))"
    )
    roots = set(
        connected_components(
            range(len(lines)), edges.select("a", "b").collect()
        ).values()
    )
    result = drop_repeated_lines(documents(spark, enumerate(lines)))
    assert {row.doc_id for row in result.collect() if row.text} == roots
    assert len(lines) / 2 <= len(roots) < 0.6 * len(lines)


def test_removes_duplicates_despite_case_punctuation_and_typos(spark, as_if_huge):
    rng = random.Random(4)
    passage = random_text(rng, 400)
    shuffled = " ".join(rng.sample(passage.split(), 400))
    rows = [
        (
            2,
            f"ALL rights  reserved!\r\n\n---\n{add_typos(rng, passage, 1)}\nown\n---\nOwn",
        ),
        (1, f"{passage}\nAll rights reserved."),
        (3, shuffled),
    ]
    result = drop_repeated_lines(documents(spark, rows)).orderBy("doc_id")
    assert result.select("text", "n_lines", "n_removed").collect() == [
        (rows[1][1], 2, 0),
        ("\n---\nown\n---", 7, 3),
        (shuffled, 1, 0),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(
        spark, [*edge_case_rows(), (None, dict(edge_case_rows())[9003] + " more")]
    )
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_removed"]
    expected = [
        *((*row, "extra", 0) for row in edge_case_rows()),
        (None, "", "extra", 1),
    ]
    actual = result.select("doc_id", "text", "row", "n_removed").collect()
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_config_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="n_blocks"):
        LineMatching(sure_bits=6, n_blocks=6)


def test_query_deduplicates_lines_without_adding_any(spark, tiny_dir):
    before = dict(
        queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    after = queries.documents_without_repeated_lines(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in after) == sorted(before)
    assert all(
        set(row.text.splitlines()) <= set(before[row.doc_id].split("\n"))
        for row in after
    )
    output_lines = [
        tuple(terms(line))
        for row in after
        for line in row.text.split("\n")
        if terms(line)
    ]
    distinct_inputs = {
        tuple(terms(line)) for text in before.values() for line in text.split("\n")
    }
    assert (
        0.9 * len(distinct_inputs)
        < len(set(output_lines))
        == len(output_lines)
        < len(distinct_inputs)
    )


def test_skips_term_alignment_for_unrelated_lines(spark, monkeypatch):
    def fail_if_evaluated(left, _):
        return raise_error(left).cast("int")

    monkeypatch.setattr(fuzzy_lines, "_distance_at_most", fail_if_evaluated)
    pair = create_local_df(
        spark, [("ka lo mi ne su ta", "ro vi ze ka pu da")], "a string, b string"
    )
    assert pair.select(is_edit_similar(col("a"), col("b"), 0.8)).first()[0] is False
