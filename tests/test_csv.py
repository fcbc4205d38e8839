"""Test CSV reading and writing. All lines, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from swipesift.schema import RAW_SCHEMA, SchemaError
from swipesift.session import session_settings
from swipesift.sources.csv_files import read_csv, read_requests, write_submission
from swipesift.sources.feature_tables import (
    export_splits,
    read_features,
    write_features,
)
from swipesift.sources.splits import validate_input_columns, load_split, load_splits
from swipesift.sources.tables import get_current_snapshot, read_table, create_local_df
from tests.compare import assert_same_rows
from tests.made_up import create_transactions_df
from tests.support import stopping_at_record

HEADER = ",".join(RAW_SCHEMA.names)
LINES_SCHEMA = "line_id long, split string, file_name string, line_text string"


@pytest.fixture
def small_blocks(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        yield


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_malformed_value_becomes_null_without_dropping_row(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", "conam,txkey,extra", "1.5,t1,3", "NaN, t2,4", 'oops,"t,""3"'
    )
    df = read_csv(spark, path, RAW_SCHEMA)
    assert sorted(map(tuple, df.collect())) == [
        (1, 1.5, "t1", 3),
        (2, None, " t2", 4),
        (3, None, 't,"3', None),
    ]
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "bigint"]
    assert df.columns == ["seq", "conam", "txkey", "extra"]


def test_infers_numeric_type_despite_malformed_value(spark, tmp_path):
    lines = (f"{i},{i}.5,{i if i % 2 else 'x'}," for i in range(500))
    df = read_csv(
        spark, write(tmp_path / "a.csv", "n,conam,code,unused", *lines, "N/A,N/A,N/A,")
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert df.filter("seq > 499").orderBy("seq").collect() == [
        (500, 499, 499.5, "499", None),
        (501, None, None, "N/A", None),
    ]


def test_extra_columns_use_declared_type_or_common_type_across_splits(spark, tmp_path):
    paths = {
        "train": write(tmp_path / "train.csv", f"shop,zip,{HEADER}", "7,01234"),
        "valid": write(tmp_path / "valid.csv", f"shop,zip,{HEADER}", "north,55555"),
    }
    df = load_splits(spark, paths, extra_types=StructType.fromDDL("zip string"))
    assert sorted(df.select("shop", "zip").collect()) == [
        ("7", "01234"),
        ("north", "55555"),
    ]


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for part_number in (100_000, 99_999, 7):
        write(
            tmp_path / "a.csv" / f"part-{part_number:05d}-x-c000.csv",
            "n",
            str(part_number),
        )
    rows = read_csv(spark, f"{tmp_path}/a.csv").collect()
    assert sorted(rows) == [(1, 7), (2, 99_999), (3, 100_000)]


def test_feature_table_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        {"chid": "", "conam": 0.1 + 0.2, "label": 1},
        {"stscd": "1.0", "mchno": ' a\n"b"'},
    ]
    numbered_rows = [{**row, "seq": seq} for seq, row in enumerate(rows, start=1)]
    df = create_transactions_df(spark, numbered_rows).union(
        create_transactions_df(spark, numbered_rows, "test")
    )
    df = df.withColumn("mcc", lit(2**60 + 1))
    write_features(df, str(tmp_path), "features", as_csv=True)
    assert_same_rows(read_features(spark, f"{tmp_path}/features"), df, tolerance=0)
    test_df = read_features(spark, f"{tmp_path}/features/snapshot-000001/test.csv")
    assert_same_rows(
        test_df.drop("mcc"), df.filter("split = 'test'").drop("mcc"), tolerance=0
    )


def test_row_order_is_preserved_across_partitions(spark, small_blocks, tmp_path):
    path = write(tmp_path / "train.csv", HEADER, *(f"t{i},{i}" for i in range(1, 1501)))
    rows = load_split(spark, path, "train").collect()
    assert len(rows) == 1500
    assert all(row.seq == row.locdt for row in rows)
    head = load_split(spark, path, "train", limit=2).collect()
    assert [row.txkey for row in head] == ["t1", "t2"]


def test_submission_has_header_and_integer_predictions_and_replaces_previous(
    spark, tmp_path
):
    for predictions in ([("old", 1.0)], [("a ", 1.0), ("b", 0.0), ("undecided", None)]):
        df = create_local_df(spark, predictions, "txkey string, pred double")
        path = write_submission(df, str(tmp_path), single_file=True)
    (part_file,) = Path(path).glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert (header, sorted(lines)) == ("txkey,pred", ["a ,1", "b,0"])
    assert Path(path) == max((tmp_path / "submission").iterdir())
    assert sorted(read_requests(spark, path).collect()) == [("a ",), ("b",)]


def test_interrupted_submission_write_keeps_previous_snapshot_current(spark, tmp_path):
    old_df, new_df = (
        create_local_df(spark, [(key, 1)], "txkey string, pred long")
        for key in ("old", "new")
    )
    committed_path = write_submission(old_df, str(tmp_path))
    with stopping_at_record("_schema.json"):
        write_submission(new_df, str(tmp_path))
    assert get_current_snapshot(spark, f"{tmp_path}/submission")[0] == committed_path
    assert read_table(spark, f"{tmp_path}/submission").collect() == [("old", 1)]
    write_submission(new_df, str(tmp_path))
    assert read_table(spark, f"{tmp_path}/submission").collect() == [("new", 1)]


def test_export_preserves_line_breaks_and_never_overwrites(spark, tmp_path):
    df = create_transactions_df(
        spark, [{"mchno": 'two\nlines, "quoted"'}, {"mchno": "plain"}]
    )
    paths = export_splits(df, str(tmp_path), ["train"])
    loaded_df = load_split(spark, paths["train"], "train", multi_line=True)
    assert_same_rows(loaded_df.drop("seq"), df.drop("seq"))

    existing_file = Path(write(tmp_path / "valid.csv", HEADER))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_splits(df, str(tmp_path), ["valid"])
    assert existing_file.read_text().strip() == HEADER


def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, tmp_path, tiny_dir
):
    with pytest.raises(SchemaError, match="lacks the columns label"):
        validate_input_columns(
            spark, {"valid": write(tmp_path / "v.csv", HEADER.removesuffix(",label"))}
        )
    train_df = spark.read.parquet(f"{tiny_dir}/txn_train.parquet")
    train_df.withColumn("conam", train_df.conam.cast("string")).write.parquet(
        f"{tmp_path}/train"
    )
    with pytest.raises(SchemaError, match="conam is string, not double"):
        validate_input_columns(spark, {"train": f"{tmp_path}/train"})
