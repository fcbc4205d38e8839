"""End-to-end tests for every CLI job, chained through their saved outputs. All text is synthetic."""

import json
import random
from collections.abc import Callable

import pytest

from swipesift.llm import cli
from swipesift.llm.token_files import TokenStore
from swipesift.sources.tables import read_table, create_local_df
from tests.llm.corpus import random_text


@pytest.fixture
def run(spark, tmp_path, monkeypatch) -> Callable[[str], None]:
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "job_session", lambda: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path) -> Callable[..., list]:
    def read_rows(name: str, *columns: str) -> list:
        return sorted(
            read_table(spark, f"{tmp_path}/{name}").select(*columns).collect()
        )

    return read_rows


def test_pipeline_extracts_deduplicates_and_sanitises_pages(
    spark, tmp_path, run, stored
):
    article = random_text(random.Random(1), 40)
    pii_text = "Write to nobody@example.com"
    rows = [
        (i, "url", f"<main>{text}")
        for i, text in enumerate([article, article, pii_text, f"{pii_text}!"])
    ]
    create_local_df(spark, rows, "page_id long, url string, html string").write.save(
        f"{tmp_path}/web"
    )
    run("extract --table ~/web --out ~/docs")
    run("drop-near-duplicates --table ~/docs --out ~/unique/")
    run("drop-repeated-lines --table ~/unique --out ~/trimmed --similarity 0.9")
    run("sanitise --table ~/trimmed --out ~/clean --name write")
    assert stored("clean", "doc_id", "text") == [
        (0, article),
        (2, "[NAME] to [EMAIL]"),
        (3, ""),
    ]


def test_saved_model_filters_toxic_documents(spark, tmp_path, run, stored):
    rng = random.Random(2)
    rows = [(i, random_text(rng, 8) + " qxwzk" * (i % 2), i % 2) for i in range(80)]
    create_local_df(spark, rows, "doc_id long, text string, toxic int").write.save(
        f"{tmp_path}/docs"
    )
    run("fit-toxicity --table ~/docs --labels ~/docs --out ~/model.json")
    run("drop-toxic --table ~/docs --model ~/model.json --out ~/civil")
    assert stored("civil", "*") == rows[::2]


def test_pipeline_mixes_encodes_and_packs_documents(
    spark, tokenizer, tmp_path, run, stored
):
    rows = [(1, "a a", "en", "books"), (2, "b b", "en", "spam")]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs.write.save(f"{tmp_path}/docs")
    (tmp_path / "mix.json").write_text(json.dumps({"weights": {"source": {"spam": 0}}}))
    (tmp_path / "bpe.json").write_text(tokenizer.definition, encoding="utf-8")
    run("mix --table ~/docs --mixture ~/mix.json --out ~/mixed")
    run("encode --table ~/mixed --tokenizer ~/bpe.json --out ~/ids")
    run(
        "pack --table ~/mixed --tokenizer ~/bpe.json --end-id 1 --sequence-length 3 --out ~/tokens"
    )
    ids = tokenizer.loaded.encode("a a", add_special_tokens=False).ids
    assert stored("ids", "doc_id", "ids") == [(1, ids)] * 2
    store = TokenStore.open(spark, f"{tmp_path}/tokens")
    assert [store.sequence(n)[0].to_pylist() for n in range(store.n_sequences)] == [
        [*ids, 1]
    ] * 2


@pytest.mark.parametrize(
    ("kind", "found"), [("texts", "doc_id"), ("vectors", "vec_id")]
)
def test_saved_index_serves_queries_from_another_table(
    spark, tmp_path, run, stored, kind, found
):
    schema = "doc_id long, vec_id long, text string, embedding array<double>"
    indexed_rows = [(1, 1, "ka lo", [1.0, 0.0]), (2, 2, "mi ne", [0.0, 1.0])]
    create_local_df(spark, indexed_rows, schema).write.save(f"{tmp_path}/rows")
    create_local_df(spark, [(7, 7, "NE", [0.1, 2.0])], schema).write.save(
        f"{tmp_path}/asked"
    )
    run(f"index-{kind} --table ~/rows --out ~/index")
    run(f"search-{kind} --table ~/asked --index ~/index --k 1 --out ~/hits")
    assert stored("hits", "query_id", "rank", found) == [(7, 1, 2)]
