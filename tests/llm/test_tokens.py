"""Test encoding, decoding and token files against the reference tokenizer applied to whole texts."""

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pytest

from swipesift.llm import queries
from swipesift.llm import tokenizer as tokenizer_module
from swipesift.llm.token_files import Packing, TokenStore
from swipesift.llm.tokenizer import TextEncoder, WordTokenizer
from swipesift.llm.word_table import decode_ids, encode_texts, build_word_table
from swipesift.session import (
    BROADCAST_SETTING,
    DEFAULT_BROADCAST_BYTES,
    session_settings,
)
from swipesift.sources.tables import create_local_df
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import stopping_at_record

PACKING = Packing(end_id=1, sequence_length=16, batch_sequences=4)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        *((i, f'"{random_text(rng, i % 40)}"') for i in rng.sample(range(500), 60)),
        *edge_case_rows(),
    ]


def encode_text(tokenizer: WordTokenizer, text: str | None) -> list[int]:
    return tokenizer.loaded.encode(text or "", add_special_tokens=False).ids


def text_of(tokenizer: WordTokenizer, ids: list[int]) -> str:
    return tokenizer.loaded.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_BYTES, 20_000, 0])
def test_token_ids_are_independent_of_broadcast_threshold(
    spark, tokenizer, rows, limit
):
    with session_settings(spark, {BROADCAST_SETTING: limit}):
        actual = decode_ids(
            encode_texts(documents(spark, rows), tokenizer), tokenizer
        ).collect()
    expected = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in rows]
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        (doc_id, tuple(ids), text_of(tokenizer, ids)) for doc_id, ids in expected
    )


def test_word_table_has_one_row_per_word(spark, tokenizer):
    words_df = build_word_table(
        documents(spark, [(1, "a b a"), (2, "b\nA"), (3, None)]), tokenizer
    )
    assert sorted(words_df.select("word", "count").collect()) == [
        ("A", 1),
        ("a", 2),
        ("b", 2),
    ]


def test_decode_skips_unknown_and_null_ids(spark, tokenizer):
    long_ids = [320, 321] * 150_000
    rows = [
        (1, None),
        (2, long_ids),
        (None, [320, None, 99_999, 49_407]),
        (3, []),
        (3, [320]),
    ]
    encoded_df = create_local_df(spark, rows, "doc_id long, ids array<int>").coalesce(1)
    actual = decode_ids(encoded_df, tokenizer).select("doc_id", "text").collect()
    long_text = text_of(tokenizer, long_ids)
    assert actual == [
        (1, ""),
        (2, long_text),
        (None, "a</w> <|endoftext|>"),
        (3, ""),
        (3, "a</w>"),
    ]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_MEMO_BYTES", 500)
    rng = random.Random(2)
    encoder = TextEncoder(tokenizer)
    for _ in range(5):
        texts = [random_text(rng, 50), "", random_text(rng, 3)]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encode_text(tokenizer, t) for t in texts
        ]


def test_token_files_store_all_documents_in_order(
    spark, many_ranges, tokenizer, rows, tmp_path
):
    TokenStore.write(documents(spark, rows), f"{tmp_path}/a b", tokenizer, PACKING)
    store = TokenStore.open(spark, f"{tmp_path}/a b")
    stored_rows = store.documents(spark).orderBy("start").collect()
    assert len(store.shards) > 4
    expected_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda i: (i is None, i)
    )
    assert [row.doc_id for row in stored_rows] == expected_doc_ids
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *encode_text(tokenizer, text), 1) for doc_id, text in rows
    )

    sequences = []
    for path in sorted(tmp_path.glob("*/*.tokens.arrow")):
        shard = pa.ipc.open_file(path).read_all().combine_chunks()
        assert shard.schema.types == [
            pa.list_(pa.uint16(), 16),
            pa.list_(pa.bool_(), 16),
        ]
        sequences += zip(*shard.to_pydict().values(), strict=True)
    unmasked = [token for ids, mask in sequences for token in compress(ids, mask)]
    assert unmasked == [token for row in stored_rows for token in row.ids]
    assert (len(sequences), len(unmasked)) == (store.n_sequences, store.n_tokens)

    allocated_bytes = pa.total_allocated_bytes()
    views = {
        index: store.sequence(index) for index in (0, 5, 77, 200, len(sequences) - 1)
    }
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert all(
        tuple(part.to_pylist() for part in view) == sequences[i]
        for i, view in views.items()
    )
    with pytest.raises(IndexError):
        store.sequence(len(sequences))


def test_ignores_uncommitted_files_from_interrupted_write(spark, tokenizer, tmp_path):
    with stopping_at_record("manifest.json"):
        TokenStore.write(
            documents(spark, [(1, "lost")]), str(tmp_path), tokenizer, PACKING
        )
    store = TokenStore.write(
        documents(spark, [(2, "a")]), str(tmp_path), tokenizer, PACKING
    )
    assert store.documents(spark).collect() == [(2, 0, [320, 1])]
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), str(tmp_path), tokenizer, PACKING)


def test_empty_input_produces_no_tokens(spark, tokenizer, tmp_path):
    empty_df = documents(spark, [])
    assert decode_ids(encode_texts(empty_df, tokenizer), tokenizer).collect() == []
    store = TokenStore.write(empty_df, str(tmp_path), tokenizer, PACKING)
    assert (store.n_sequences, store.documents(spark).collect()) == (0, [])


def test_query_checksums_match_reference_tokenizer(spark, tokenizer, tiny_dir):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_stored = []
    expected_decoded = []
    start = 0
    for row in queries.read(spark, tiny_dir, "documents").orderBy("doc_id").collect():
        ids = encode_text(tokenizer, row.text)
        expected_stored.append(
            (row.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        digests = sha256(" ".join(map(str, ids))), sha256(text_of(tokenizer, ids))
        expected_decoded.append((row.doc_id, len(ids), *digests))
        start += len(ids) + 1
    assert (
        sorted(queries.token_file_round_trip(spark, tiny_dir).collect())
        == expected_stored
    )
    assert (
        sorted(queries.token_round_trip(spark, tiny_dir).collect()) == expected_decoded
    )
