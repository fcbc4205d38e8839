"""The command line: ``python -m swipesift.llm <job> ...``, or the same through ``spark-submit``.

Every job reads a Parquet table from ``--table`` and stores its result at ``--out``, where the next
job can take it from. A rerun adds a snapshot to a table or an index; a model or a token store needs
a new location.
"""

import argparse
import json
import posixpath
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from swipesift.llm.bm25 import Bm25Index
from swipesift.llm.disclosure import Policy, sanitise
from swipesift.llm.fuzzy_lines import LineMatching, drop_repeated_lines
from swipesift.llm.main_text import extract_main_text
from swipesift.llm.minhash import MinHash, drop_near_duplicates
from swipesift.llm.mixing import Mixture, mix_sources
from swipesift.llm.projection_search import Projection, ProjectionIndex
from swipesift.llm.queries import TOXICITY_THRESHOLD
from swipesift.llm.token_files import Packing, TokenStore
from swipesift.llm.tokenizer import WordTokenizer
from swipesift.llm.toxicity import (
    fit_toxicity,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
)
from swipesift.llm.word_table import encode_texts
from swipesift.session import job_session
from swipesift.sources.tables import read_table, write_table

Args = argparse.Namespace
# A job returns the rows to store, or stores a result of another kind by itself.
Job = Callable[[DataFrame, Args], DataFrame | None]


def _extract(pages: DataFrame, args: Args) -> DataFrame:
    """Turn web pages into documents that hold their main text."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _fit_toxicity(docs: DataFrame, args: Args) -> None:
    """Learn toxicity from labelled documents and save the model as one file."""
    spark = docs.sparkSession
    save_toxicity_model(
        spark, fit_toxicity(docs, read_table(spark, args.labels)), args.out
    )


def _drop_toxic(docs: DataFrame, args: Args) -> DataFrame:
    """Keep the documents that a saved model scores below the threshold."""
    return docs.filter(
        score_toxicity(load_toxicity_model(docs.sparkSession, args.model))
        < args.threshold
    )


def _sanitise(docs: DataFrame, args: Args) -> DataFrame:
    """Mask personal data and the words that give it away."""
    return sanitise(docs, Policy(names=args.name, max_disclosure=args.max_disclosure))


def _drop_repeated_lines(docs: DataFrame, args: Args) -> DataFrame:
    """Keep one occurrence of each nearly equal line."""
    return drop_repeated_lines(docs, LineMatching(similarity=args.similarity))


def _drop_near_duplicates(docs: DataFrame, args: Args) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(
        docs, MinHash(similarity=args.similarity, band_size=args.band_size)
    )


def _mix(docs: DataFrame, args: Args) -> DataFrame:
    """Repeat or leave out documents to reach target weights."""
    return mix_sources(docs, Mixture(**json.loads(args.mixture.read_bytes())))


def _encode(docs: DataFrame, args: Args) -> DataFrame:
    """Give every document its token ids."""
    return encode_texts(docs, WordTokenizer.from_file(args.tokenizer))


def _pack(docs: DataFrame, args: Args) -> None:
    """Write the documents' token ids as Arrow files of equal-length sequences."""
    packing = Packing(end_id=args.end_id, sequence_length=args.sequence_length)
    TokenStore.write(docs, args.out, WordTokenizer.from_file(args.tokenizer), packing)


def _index_texts(docs: DataFrame, args: Args) -> None:
    """Save an inverted index of the documents."""
    Bm25Index.build(docs).save(args.out)


def _search_texts(queries: DataFrame, args: Args) -> DataFrame:
    """Find the best documents of a saved index for each text of the table."""
    return Bm25Index.load(queries.sparkSession, args.index).search(queries, args.k)


def _index_vectors(vectors: DataFrame, args: Args) -> None:
    """Save a projection index of the embeddings."""
    ProjectionIndex.build(vectors, Projection(confidence=args.confidence)).save(
        args.out
    )


def _search_vectors(queries: DataFrame, args: Args) -> DataFrame:
    """Find the largest inner products in a saved index for each vector of the table."""
    return ProjectionIndex.load(queries.sparkSession, args.index).search(
        queries, args.k
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swipesift.llm", description="Corpus jobs on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, columns: str, **defaults: float) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.lstrip("_").replace("_", "-"), help=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("--table", required=True, help=f"a table with {columns}")
        command.add_argument("--out", required=True, help="where the result is stored")
        for name, value in defaults.items():
            option = f"--{name.replace('_', '-')}"
            command.add_argument(
                option, type=type(value), default=value, help=f"default: {value}"
            )
        return command

    texts = "doc_id and text"
    vectors = "vec_id and embedding"
    add(_extract, "page_id, url and html")
    add(_fit_toxicity, texts).add_argument(
        "--labels", required=True, help="a table with doc_id and toxic"
    )
    add(_drop_toxic, texts, threshold=TOXICITY_THRESHOLD).add_argument(
        "--model", required=True, help="what fit-toxicity has saved"
    )
    add(_sanitise, texts, max_disclosure=Policy.max_disclosure).add_argument(
        "--name",
        action="append",
        default=[],
        help="a further entity to protect; may be repeated",
    )
    add(_drop_repeated_lines, texts, similarity=LineMatching.similarity)
    add(
        _drop_near_duplicates,
        texts,
        similarity=MinHash.similarity,
        band_size=MinHash.band_size,
    )
    add(_mix, "doc_id, text, lang and source").add_argument(
        "--mixture",
        type=Path,
        required=True,
        help="a local JSON file with the fields of Mixture",
    )
    encode = add(_encode, texts)
    pack = add(_pack, texts, sequence_length=Packing.sequence_length)
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id after every document"
    )
    for command in (encode, pack):
        command.add_argument(
            "--tokenizer", required=True, help="a local tokenizers JSON file"
        )
    add(_index_texts, texts)
    add(_index_vectors, vectors, confidence=Projection.confidence)
    for command in (
        add(_search_texts, texts, k=10),
        add(_search_vectors, vectors, k=10),
    ):
        command.add_argument(
            "--index", required=True, help="what the index job has saved"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.job(read_table(job_session(), args.table), args)
    if result is not None:
        folder, name = posixpath.split(args.out.rstrip("/"))
        write_table(result, folder or ".", name)
