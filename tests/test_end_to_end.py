"""Test the pipeline end to end on the sample tables, using a model with a few shallow trees."""

import csv
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from swipesift.cli import main
from swipesift.model.boosting import Boosting
from swipesift.model.ensemble import load_ensemble
from swipesift.plans.end_to_end import PipelineResult, Run
from swipesift.schema import SchemaError
from swipesift.sources.feature_tables import export_splits
from swipesift.sources.splits import read_splits, split_paths
from swipesift.sources.tables import read_table
from tests.compare import requested_keys
from tests.support import stopping_at_record

FAST_PARAMS = Boosting(n_rounds=5, max_depth=4, min_leaf_rows=5, input_share=1.0)


def read_submitted_rows(output_dir: Path) -> list[tuple[str, str]]:
    paths = max(output_dir.glob("submission/*.csv")).glob("part-*")
    readers = (csv.DictReader(path.read_text().splitlines()) for path in paths)
    return sorted((row["txkey"], row["pred"]) for reader in readers for row in reader)


def test_pipeline_resumes_and_recomputes_only_changed_stages(spark, tiny_dir, tmp_path):
    run = Run(spark, split_paths(tiny_dir), str(tmp_path), boosting=FAST_PARAMS)
    requests_path = f"{tiny_dir}/requested_keys.parquet"

    def get_recomputed_stages(result: PipelineResult) -> list[str]:
        return [name for name, stage in result.stages.items() if not stage.reused]

    with stopping_at_record("pruned/snapshot-000001/_schema.json"):
        run.to_submission(requests_path)
    result = run.to_submission(requests_path)
    stages = result.stages
    assert get_recomputed_stages(result) == ["pruned", "model", "predictions"]
    assert stages["pruned"].counts == stages["features"].counts
    n_selected = stages["scores"].counts["tier_0"]
    assert len(read_table(spark, stages["pruned"].table).columns) == 26 + 6 + n_selected
    first_submission = read_submitted_rows(tmp_path)
    assert Counter(key for key, _ in first_submission) == requested_keys(tiny_dir)

    assert get_recomputed_stages(run.to_submission(requests_path)) == []
    assert read_submitted_rows(tmp_path) == first_submission
    assert get_recomputed_stages(run.to_submission(f"{tiny_dir}/txn_test.parquet")) == [
        "predictions"
    ]
    assert get_recomputed_stages(
        replace(run, holdout_rows=50).to_submission(requests_path)
    ) == ["model", "predictions"]


def test_inputs_are_validated_before_any_stage_runs(spark, tiny_dir, tmp_path):
    inputs = split_paths(tiny_dir) | {"valid2": f"{tiny_dir}/txn_test.parquet"}
    with pytest.raises(SchemaError, match="valid2"):
        Run(spark, inputs, str(tmp_path)).to_submission(
            f"{tiny_dir}/requested_keys.parquet"
        )
    assert not list(tmp_path.iterdir())


def test_cli_options_are_passed_to_pipeline_and_off_by_default(spark, monkeypatch):
    runs = []
    monkeypatch.setattr(
        Run, "to_submission", lambda run, *_: runs.append(run) or Mock()
    )
    required_args = ["run", "--train=train.csv", "--requests=keys.csv", "--out=work"]
    main(required_args)
    main([*required_args, "--up-to-best-round", "--extra-types=age long"])
    default, custom = runs
    assert (default.boosting, default.up_to_best_round, default.extra_types) == (
        Boosting(),
        False,
        None,
    )
    assert (custom.up_to_best_round, custom.extra_types.toDDL()) == (True, "age BIGINT")


def test_cli_produces_submission_from_csv_tables(spark, tiny_dir, tmp_path):
    splits = export_splits(
        read_splits(spark, tiny_dir), str(tmp_path), ["train", "valid", "test"]
    )
    out_arg = f"--out={tmp_path}"
    table_arg = f"--table={tmp_path}/pruned"
    models_arg = f"--models={tmp_path}/m"
    main(
        ["features", *(f"--{split}={path}" for split, path in splits.items()), out_arg]
    )
    main(["export", f"--table={tmp_path}/features", f"--out={tmp_path}/exported"])
    main(["report", f"--table={tmp_path}/exported/train.csv", out_arg])
    main(["prune", f"--table={tmp_path}/exported", "--csv", out_arg])
    boosting_args = (
        "--n-rounds=2",
        "--max-depth=2",
        "--n-members=2",
        "--up-to-best-round",
    )
    main(["train", table_arg, models_arg, *boosting_args])
    main(
        [
            "score",
            table_arg,
            models_arg,
            f"--requests={tiny_dir}/requested_keys.parquet",
            out_arg,
        ]
    )
    assert len(list(tmp_path.glob("family_reports/snapshot-000001/family=*"))) == 18
    assert len(list(tmp_path.glob("pruned/snapshot-000001/*.csv"))) == 4
    for member in load_ensemble(spark, f"{tmp_path}/m"):
        assert (len(member.layout.names), list(member.layout.n_entries)) == (
            144,
            ["stscd"],
        )
        assert member.holdout_loss[member.rounds_used - 1] == min(member.holdout_loss)
    assert Counter(key for key, _ in read_submitted_rows(tmp_path)) == requested_keys(
        tiny_dir
    )
    assert {pred for _, pred in read_submitted_rows(tmp_path)} <= {"0", "1"}
