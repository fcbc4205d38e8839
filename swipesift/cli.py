"""The command line: ``python -m swipesift <job> ...``, or the same through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from swipesift.features.catalogue import FeatureSpec
from swipesift.features.screening import WEAK_CORRELATION
from swipesift.model.boosting import Boosting
from swipesift.plans import features, ingest, report, scoring, training
from swipesift.plans.end_to_end import Run
from swipesift.schema import SPLITS
from swipesift.session import job_session
from swipesift.sources.feature_tables import export_splits, read_features
from swipesift.sources.splits import count_rows_per_split

log = logging.getLogger(__name__)

Args = argparse.Namespace

_PATH_ARG_HELP = {
    "delivery": "folder of raw CSV files, with one folder per split",
    "table": "a feature table, whole or pruned: Parquet, a folder of <split>.csv, or one CSV",
    "requests": "CSV or Parquet table with the requested keys in column txkey",
    "models": "folder of the saved models",
    "out": "folder in which the job stores its results",
}


def _add_splits(parser: argparse.ArgumentParser) -> None:
    for split in SPLITS:
        parser.add_argument(
            f"--{split}",
            required=split == "train",
            help=f"the {split} split, as CSV or Parquet",
        )


def _add_spec(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--extra-types", help="of further CSV columns, as 'age long, shop string'"
    )
    parser.add_argument(
        "--chronological-gaps", action="store_true", help="gaps by purchase time"
    )
    parser.add_argument(
        "--true-span-std", action="store_true", help="a real deviation of the pace"
    )
    parser.add_argument(
        "--nested-count",
        choices=("rows", "non_null", "distinct"),
        default="rows",
        help="what scity_in_stocn_count counts",
    )


def _add_threshold(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=WEAK_CORRELATION,
        help="the greatest weak correlation",
    )


def _add_training(parser: argparse.ArgumentParser) -> None:
    for setting in fields(Boosting):
        option = "--" + setting.name.replace("_", "-")
        parser.add_argument(option, type=setting.type, default=setting.default)
    parser.add_argument(
        "--holdout-rows", type=int, help="by default a fifth, up to 100,000"
    )
    parser.add_argument("--n-members", type=int, default=1)
    parser.add_argument(
        "--up-to-best-round",
        action="store_true",
        help="use the trees up to the least holdout loss",
    )


def _add_csv(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--csv", action="store_true", help="store the table as one CSV per split"
    )


def _add_single_file(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--single-file", action="store_true", help="write the CSV as one part"
    )


def _get_input_paths(args: Args) -> dict[str, str]:
    return {split: getattr(args, split) for split in SPLITS if getattr(args, split)}


def _parse_extra_types(args: Args) -> StructType | None:
    return StructType.fromDDL(args.extra_types) if args.extra_types else None


def _get_training_options(args: Args) -> tuple[Boosting, int | None, int, bool]:
    return (
        _build_config(Boosting, args),
        args.holdout_rows,
        args.n_members,
        args.up_to_best_round,
    )


def _build_config(kind: type, args: Args):
    return kind(
        **{f.name: getattr(args, f.name) for f in fields(kind) if f.name in args}
    )


def _ingest(spark: SparkSession, args: Args) -> None:
    """Load raw CSV files into one typed table, and into one table per split."""
    transactions = ingest.ingest_delivery(spark, args.delivery, args.out)
    log.info("rows: %s", count_rows_per_split(transactions))
    log.info("splits: %s", ingest.store_splits(transactions, args.out))


def _validate(spark: SparkSession, args: Args) -> None:
    """List the rows that break a rule."""
    ingest.validate_splits(spark, _get_input_paths(args), args.out)


def _features(spark: SparkSession, args: Args) -> None:
    """Derive all features for all splits."""
    spec = _build_config(FeatureSpec, args)
    table = features.build_features(
        spark,
        _get_input_paths(args),
        args.out,
        spec,
        args.limit,
        _parse_extra_types(args),
        args.csv,
    )
    log.info("%d columns, rows: %s", len(table.columns), count_rows_per_split(table))


def _report(spark: SparkSession, args: Args) -> None:
    """Profile the feature families on the train split."""
    features.profile_feature_families(spark, args.table, args.out)
    if args.full:
        report.publish_report(spark, args.table, args.out)


def _screen(spark: SparkSession, args: Args) -> None:
    """Score the features against the label and drop the weak ones."""
    features.screen_features(spark, args.table, args.out, args.threshold)
    features.prune_by_scores(
        spark, args.table, f"{args.out}/scores", args.out, args.csv
    )


def _prune(spark: SparkSession, args: Args) -> None:
    """Drop the features on the fixed list."""
    features.prune_by_list(spark, args.table, args.out, as_csv=args.csv)


def _export(spark: SparkSession, args: Args) -> None:
    """Write a stored table as one CSV per split."""
    export_splits(read_features(spark, args.table), args.out)


def _train(spark: SparkSession, args: Args) -> None:
    """Train and publish a model, and report its holdout F1."""
    training.train_model(spark, args.table, args.models, *_get_training_options(args))


def _score(spark: SparkSession, args: Args) -> None:
    """Write the submission for the requested keys."""
    scoring.score_requests(
        spark,
        args.table,
        args.requests,
        args.models,
        args.out,
        single_file=args.single_file,
    )


def _run(spark: SparkSession, args: Args) -> None:
    """Go from splits to submission, skipping the stages that are up to date."""
    outcome = Run(
        spark,
        _get_input_paths(args),
        args.out,
        _build_config(FeatureSpec, args),
        args.threshold,
        *_get_training_options(args),
        _parse_extra_types(args),
    ).to_submission(args.requests, args.single_file)
    log.info("the submission is in %s", outcome.csv_path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swipesift", description="Card-fraud jobs on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable, locations: Sequence[str], *options: Callable
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        command.set_defaults(job=job)
        for name in locations:
            command.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        for add_options in options:
            add_options(command)
        return command

    add(_ingest, ["delivery", "out"])
    add(_validate, ["out"], _add_splits)
    add(_features, ["out"], _add_splits, _add_spec, _add_csv).add_argument(
        "--limit", type=int, help="take only each split's first rows, for a trial"
    )
    add(_report, ["table", "out"]).add_argument(
        "--full", action="store_true", help="add distributions and correlation matrices"
    )
    add(_screen, ["table", "out"], _add_threshold, _add_csv)
    add(_prune, ["table", "out"], _add_csv)
    add(_export, ["table", "out"])
    add(_train, ["table", "models"], _add_training)
    add(_score, ["table", "requests", "models", "out"], _add_single_file)
    run_options = (
        _add_splits,
        _add_spec,
        _add_threshold,
        _add_training,
        _add_single_file,
    )
    add(_run, ["requests", "out"], *run_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipesift").setLevel(logging.INFO)
    args.job(job_session(), args)
