"""Synthetic test tables. None of the IDs, amounts or malformed lines are real data."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from swipesift.schema import (
    CODES,
    RAW_SCHEMA,
    FLAGS,
    IDS,
    LABEL_RELEASES_SCHEMA,
    LABELLED_SCHEMA,
    SPLITS,
    split_schema,
)
from swipesift.sources.splits import normalize_split

_SCHEMAS = {
    **{f"txn_{split}": to_arrow_schema(split_schema(split)) for split in SPLITS},
    "txn_csv_lines": pa.schema(
        {
            "line_id": "int64",
            "split": "string",
            "file_name": "string",
            "line_text": "string",
        }
    ),
    "requested_keys": pa.schema({"txkey": "string"}),
    "label_releases": to_arrow_schema(LABEL_RELEASES_SCHEMA),
    "member_scores": pa.schema(
        {"txkey": "string", "model_name": "string", "score": "float64"}
    ),
}

_EDGE_CASE_TIMES = (0, 5, 5959, 10000, 235959, 236100, -1, 1234567)
_EDGE_CASE_IDS = ("", " ", "HOT", "hot ", "é", "😀", "\uffff", 'a,"b"', "null")
_EDGE_CASE_VALUES = (
    *("N/A", "NaN", "Infinity", "1,234.50", "１２", " 7 ", "+3", "-0", "1e2", "1e999"),
    *(".5", "5.", "5d", "0x1F", "9" * 19, "-2.7", " ", "\t4"),
)


def create_transactions_df(
    spark: SparkSession, rows: Sequence[dict], split: str = "train"
) -> DataFrame:
    """Create normalized transactions from partial rows. Missing fields are null; ``seq`` starts at 0."""
    return normalize_split(create_raw_df(spark, rows), split)


def create_raw_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    records = [{"seq": seq, "txkey": f"t{seq}", **row} for seq, row in enumerate(rows)]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(LABELLED_SCHEMA))
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> None:
    """Write every input table to ``data_dir`` as Parquet. Tables not in ``tables`` are empty."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")


def random_transaction(rng: random.Random) -> dict:
    """Generate a random transaction with skewed keys.

    About a third of the rows use one hot key for ``txkey`` and every ID column, and many of
    those also share a timestamp.
    """
    row = {
        "txkey": f"k{rng.randrange(400)}",
        "locdt": rng.randrange(-1, 4),
        "loctm": rng.choice([*_EDGE_CASE_TIMES, rng.randrange(240000)]),
        "contp": rng.choice([0, 2, 10, -1]),
        "stscd": rng.choice([None] * 6 + ["0.0", "1.0", "1", "", "A"]),
        "conam": rng.choice(
            [0.0, -20.0, 19.9, 19.9, *(rng.lognormvariate(4, 2) for _ in "abcde")]
        ),
        "flam1": rng.uniform(0, 100),
        "label": rng.choice([0] * 8 + [1, 1, 2]),
    }
    for name in IDS:
        row[name] = rng.choice(
            [f"{name}{rng.randrange(60)}"] * 9 + [rng.choice(_EDGE_CASE_IDS)]
        )
    row |= {
        name: rng.choice([None, 0.0, 0.0, 0.0, -0.5, 2.0, 2.9, 10.0, -3.5])
        for name in CODES
    }
    row |= {name: rng.choice([0] * 12 + [1] * 5 + [2, 9]) for name in FLAGS}
    if rng.random() < 1 / 3:
        row |= dict.fromkeys(("txkey", *IDS), "hot")
        row |= rng.choice([{}, {"locdt": 1, "loctm": 120000}])
    if row["mchno"].endswith(("1", "2")):
        row["conam"] = 0.1
    return row | {name: None for name in row if name != "txkey" and rng.random() < 0.05}


def _malformed_csv_line(rng: random.Random, columns: Sequence[str]) -> str:
    row = random_transaction(rng)
    fields = [
        rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.1 else row[name]
        for name in columns
    ]
    truncated = fields[: rng.randrange(1, len(fields))]
    extended = [*fields, 1, "x" * 5000]
    fields = rng.choice([fields] * 6 + [truncated, extended])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    non_data_lines = ["", "  ", "\t", ",", ",".join(columns)]
    return rng.choice([buffer.getvalue().rstrip("\r\n")] * 12 + non_data_lines)


def _random_csv_lines(rng: random.Random) -> list[dict]:
    line_counts = {
        ("train", "bulk.csv"): 150,
        ("train", "_a b+c%41/é=.csv"): 5,
        ("train", ""): 3,
        ("valid", "bulk.csv"): 4,
        ("valid2", "header only.csv"): 0,
        ("test", "bulk.csv"): 20,
    }
    line_ids = rng.sample(
        range(-500, 5000), sum(line_counts.values()) + 2 * len(line_counts)
    )
    lines = []
    for (split, file_name), n_lines in line_counts.items():
        columns = RAW_SCHEMA.names[:-1] if split == "test" else RAW_SCHEMA.names
        texts = [
            " ",
            ",".join(columns),
            *(_malformed_csv_line(rng, columns) for _ in range(n_lines)),
        ]
        for line_id, text in zip(
            sorted(line_ids.pop() for _ in texts), texts, strict=True
        ):
            lines.append(
                {
                    "line_id": line_id,
                    "split": split,
                    "file_name": file_name,
                    "line_text": text,
                }
            )
    return rng.sample(lines, len(lines))


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)

    def random_key() -> str:
        return rng.choice(
            ["hot", "HOT", *(f"k{rng.randrange(450)}" for _ in range(12))]
        )

    tables = {"txn_csv_lines": _random_csv_lines(rng)}
    for split, n_rows in zip(SPLITS, (420, 60, 50, 70), strict=True):
        seq_values = [*rng.sample(range(-50, 5000), n_rows - 1), 2**62]
        tables[f"txn_{split}"] = [
            {"seq": seq, **random_transaction(rng)} for seq in seq_values
        ]
    tables["requested_keys"] = [
        {"txkey": rng.choice([None, *[random_key()] * 9])} for _ in range(200)
    ]
    tables["label_releases"] = [
        {
            "release_id": release_id,
            "txkey": random_key(),
            "label": rng.choice([0, 0, 1, 1, 2, None]),
            "release_day": rng.choice([None, 0, 2, 2, 31, 32, 33]),
        }
        for release_id in rng.sample(range(1000), 200)
    ]
    scores = {
        (random_key(), rng.choice("abc")): rng.choice(
            [None, 0.0, 0.5, 1.0, round(rng.random(), 1)]
        )
        for _ in range(600)
    }
    score_rows = [
        {"txkey": key, "model_name": name, "score": s}
        for (key, name), s in scores.items()
    ]
    tables["member_scores"] = score_rows + rng.sample(score_rows, 40)
    write_tables(data_dir, tables)
