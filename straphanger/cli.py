"""The command line: ``python -m straphanger COMMAND --help`` describes each job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from straphanger import queries, settings
from straphanger.operators import run_records, splits, taps
from straphanger.plans import (
    datasets,
    golden_samples,
    handover,
    intake,
    merge,
    release,
    run_archive,
    serving,
    training,
)
from straphanger.plans.experiments import Study, tree_sizes
from straphanger.plans.incremental import LabelTable
from straphanger.plans.refresh import StoredRoster
from straphanger.session import build_session
from straphanger.sources.run_folders import read_run_folders
from straphanger.sources.tables import (
    read_merged_roster,
    read_table,
    read_tables,
    write_table,
)
from straphanger.streaming import requests as request_streams
from straphanger.streaming import rosters as roster_streams
from straphanger.streaming import taps as tap_streams
from straphanger.streaming.files import Pace

LOCATIONS = {
    "data": "folder with the input tables as <name>.parquet",
    "daily": "folder with the daily files roster_yyyyMMdd.parquet, or a built roster",
    "merged": "merged or built roster",
    "roster": "roster as delivered",
    "runs": "folder with one subfolder per training run",
    "models": "folder of the run whose models to use",
    "codes": "folder with the exported code tables",
    "samples": "folder with golden samples",
    "inbox": "folder into which Parquet files are delivered",
    "output": "where to write",
}

TAP_STREAM_JOBS = {
    "rides": tap_streams.collect_rides,
    "support": tap_streams.count_segments,
    "headways": tap_streams.track_headways,
    "labels": tap_streams.label_rides,
}

STUDIES: dict[str, Callable[[Study, Namespace], DataFrame]] = {
    "parameters": lambda study, args: study.parameters(),
    "tree-counts": lambda study, args: study.tree_counts(args.tree_counts),
    "features": lambda study, args: study.trimmed_features(),
    "splits": lambda study, args: study.split_strategies(),
    "volumes": lambda study, args: study.training_volumes(),
    "leaf-penalties": lambda study, args: study.leaf_penalties(args.penalties),
    "tune-and-deploy": lambda study, args: study.tune_and_deploy(
        tree_sizes(study.settings, args.tree_sizes), args.deploy_rounds
    ),
}

_PER_MODEL_PARAMS = {"learning_rate": float, "leaves": int, "min_leaf_rows": int}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("straphanger").setLevel(logging.INFO)
    result = args.job(build_session(args.master), args)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=40)
    elif result is not None:
        print(json.dumps(result, ensure_ascii=False, indent=2))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="straphanger", description="Standing risk on buses, on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *locations: str) -> ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=LOCATIONS[location]
            )
        options.set_defaults(job=job)
        return options

    for job in (_select_rides, _build_roster):
        command(job, "data", "output").add_argument(
            "--days",
            type=date.fromisoformat,
            nargs=2,
            help="first and last day to write",
        )
    command(_refresh_roster, "data", "output")
    command(_update_labels, "data", "output")
    command(_check_roster, "roster", "data", "output")
    _add_merge_options(command(_merge, "daily", "output"))

    options = command(_train, "merged", "runs")
    _add_model_options(options, settings.VALIDATION_SETTINGS)
    _add_validation_options(options)
    _add_model_options(command(_deploy, "merged", "runs"), settings.DEPLOYMENT_SETTINGS)

    options = command(_study, "merged", "output")
    options.add_argument("kind", choices=STUDIES)
    options.add_argument(
        "--tree-counts",
        type=int,
        nargs="+",
        default=[300, 1000, 3000, 5000],
        help="to compare",
    )
    options.add_argument(
        "--penalties", type=float, nargs="+", default=[0, 1], help="to compare"
    )
    options.add_argument(
        "--tree-sizes", type=int, nargs="+", default=[31, 63, 127], help="leaves"
    )
    final = settings.DEPLOYMENT_SETTINGS.model_a
    options.add_argument(
        "--deploy-rounds", type=int, default=final.rounds, help="of the refit"
    )
    _add_model_options(options, settings.VALIDATION_SETTINGS)
    _add_validation_options(options, kinds=["temporal"])

    command(_export_codes, "models", "output")
    command(_golden, "merged", "models", "codes", "output")
    command(_verify_golden, "models", "codes", "samples")
    command(_score_like_backend, "merged", "models", "codes", "output")

    for job, source in ((_release, "daily"), (_release_card_records, "data")):
        options = command(job, source, "output")
        options.add_argument(
            "--until", choices=release.STAGES, default="golden", help="last stage"
        )
        options.add_argument(
            "--day-step", type=int, default=1, help="merge every Nth file"
        )
        options.add_argument(
            "--deploy-rounds", type=int, default=final.rounds, help="of the refit"
        )
        options.add_argument(
            "--deploy-leaves", type=int, default=final.leaves, help="of the refit"
        )
        _add_model_options(options, settings.VALIDATION_SETTINGS)
        _add_validation_options(options)

    _add_threshold_options(command(_score, "merged", "models", "output"))
    _add_threshold_options(command(_answer, "data", "models", "output"))

    command(_load_runs, "runs", "output")
    command(_leaderboard, "runs")
    command(_extract_codes, "runs", "output")
    command(_compare_backend, "runs", "output")

    _add_trigger_options(command(_stream_rosters, "daily", "output"))
    options = command(_stream_taps, "inbox", "data", "output")
    options.add_argument("table", choices=TAP_STREAM_JOBS)
    _add_trigger_options(options)
    options = command(_stream_answers, "inbox", "data", "models", "output")
    _add_threshold_options(options)
    _add_trigger_options(options)

    options = command(_query, "data")
    options.add_argument(
        "name", choices=queries.get_query_registry(), metavar="NAME", help="%(choices)s"
    )
    options.add_argument("--output", help="also write the result here")
    return parser


def _add_merge_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--dataset-label", default="roster", help="part of the table's name"
    )
    options.add_argument("--day-step", type=int, default=1, help="merge every Nth file")
    options.add_argument(
        "--batch-files",
        type=int,
        default=merge.BATCH_FILES,
        help="files per progress line",
    )


def _add_model_options(
    options: ArgumentParser, defaults: settings.TrainingSettings
) -> None:
    trees = defaults.model_a
    add = options.add_argument
    add(
        "--dataset-label",
        default=defaults.dataset_label,
        help="names the data in the record",
    )
    add("--features", nargs="+", default=defaults.features, help="model inputs")
    add("--rounds", type=int, default=trees.rounds, help="most trees per model")
    add(
        "--feature-share",
        type=float,
        default=trees.feature_share,
        help="offered to each node",
    )
    add("--row-share", type=float, default=trees.row_share, help="offered to each tree")
    add("--seed", type=int, default=trees.seed, help="of all random choices")
    add(
        "--report-every",
        type=int,
        default=defaults.report_every,
        help="rounds per loss line",
    )
    for side in "ab":
        for name, kind in _PER_MODEL_PARAMS.items():
            flag = f"--{name.replace('_', '-')}-{side}"
            add(
                flag,
                type=kind,
                default=getattr(trees, name),
                help=f"of model {side.upper()}",
            )
    options.set_defaults(run_label=defaults.run_label, patience=trees.patience)


def _add_validation_options(
    options: ArgumentParser, kinds: Sequence[str] = ("temporal", "random")
):
    add = options.add_argument
    add("--split", choices=kinds, default="temporal", help="how rides are held out")
    add(
        "--cutoff",
        type=datetime.fromisoformat,
        default=settings.VALIDATION_CUTOFF,
        help="first moment that a temporal split holds out",
    )
    add(
        "--patience",
        type=int,
        default=settings.EARLY_STOPPING_PATIENCE,
        help="rounds without gain; 0 for no end",
    )


def _add_threshold_options(options: ArgumentParser) -> None:
    usual = settings.RiskThresholds()
    add = options.add_argument
    add(
        "--standing-proba",
        type=float,
        default=usual.standing_proba,
        help="least to warn at",
    )
    add(
        "--medium-seconds",
        type=float,
        default=usual.medium_seconds,
        help="most for MEDIUM",
    )
    add(
        "--min-sample-count",
        type=int,
        default=usual.min_sample_count,
        help="least to answer at",
    )


def _add_trigger_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--interval", help="keep watching at this interval, such as '1 minute'"
    )
    options.add_argument("--files-per-batch", type=int, help="most files in one batch")


def _build_training_settings(args: Namespace) -> settings.TrainingSettings:
    common = settings.TreeSettings(
        rounds=args.rounds,
        feature_share=args.feature_share,
        row_share=args.row_share,
        patience=args.patience or None,
        seed=args.seed,
    )
    model_a, model_b = (
        replace(
            common,
            **{name: getattr(args, f"{name}_{side}") for name in _PER_MODEL_PARAMS},
        )
        for side in "ab"
    )
    return settings.TrainingSettings(
        model_a,
        model_b,
        features=tuple(args.features),
        report_every=args.report_every,
        dataset_label=args.dataset_label,
        run_label=args.run_label,
    )


def _build_release_settings(args: Namespace) -> release.ReleaseSettings:
    validation = _build_training_settings(args)
    deployment = replace(
        validation, run_label=settings.DEPLOYMENT_SETTINGS.run_label
    ).for_both(rounds=args.deploy_rounds, leaves=args.deploy_leaves, patience=None)
    return release.ReleaseSettings(
        args.dataset_label,
        args.day_step,
        _split(args),
        validation,
        deployment,
        args.seed,
    )


def _split(args: Namespace) -> splits.Split:
    if args.split == "random":
        return splits.RandomSplit(args.seed)
    return splits.TemporalSplit(args.cutoff)


def _build_risk_thresholds(args: Namespace) -> settings.RiskThresholds:
    return settings.RiskThresholds(
        args.standing_proba, args.medium_seconds, args.min_sample_count
    )


def _build_trigger_settings(args: Namespace) -> Pace:
    return Pace(args.interval, args.files_per_batch)


def _select_rides(spark: SparkSession, args: Namespace):
    """Keep the card records of usable bus rides and set the others aside."""
    return {
        "rides": intake.store_bus_rides(
            spark, args.data, args.output, args.days
        ).count()
    }


def _build_roster(spark: SparkSession, args: Namespace):
    """Turn card records into a labelled roster, divided by day."""
    return {
        "rides": intake.build_roster(spark, args.data, args.output, args.days).count()
    }


def _refresh_roster(spark: SparkSession, args: Namespace):
    """Bring one delivery of card records into a stored roster, correcting earlier rides."""
    roster = StoredRoster(spark, args.output)
    new_rides = roster.add(read_table(spark, args.data, "card_taps"), args.data)
    return {"new_rides": new_rides, "roster": roster.path}


def _update_labels(spark: SparkSession, args: Namespace):
    """Add card records, late ones too, to a stored table of standing labels."""
    records = taps.get_ride_records(
        *read_tables(spark, args.data, "card_taps", "bus_types")
    )
    return {"version": LabelTable(spark, args.output).add(records)}


def _check_roster(spark: SparkSession, args: Namespace):
    """Check a delivered roster and quarantine the rows that break its definition."""
    lookups = read_tables(spark, args.data, "holidays", "user_types")
    breaches = datasets.check_roster(
        spark.read.parquet(args.roster), *lookups, args.output
    )
    return breaches.groupBy("rule_name").count()


def _merge(spark: SparkSession, args: Namespace):
    """Merge daily roster files into one training table, unless it is there already."""
    done = merge.merge_rosters(
        spark,
        args.daily,
        args.output,
        args.dataset_label,
        args.day_step,
        batch_files=args.batch_files,
    )
    sizes = {"files": len(done.files), "rows": done.rows, "misfits": done.misfits}
    return {"table": done.path, "reused": done.reused, **sizes}


def _train(spark: SparkSession, args: Namespace):
    """Train both models, validate them on held-out rides and record the run."""
    folder = training.new_run_path(args.runs)
    return training.train(
        spark, args.merged, folder, _split(args), _build_training_settings(args)
    )


def _deploy(spark: SparkSession, args: Namespace):
    """Fit both models on all rides and save them for serving."""
    folder = training.new_run_path(args.runs)
    return training.train(
        spark, args.merged, folder, splits.NoHoldout(), _build_training_settings(args)
    )


def _study(spark: SparkSession, args: Namespace):
    """Compare settings, feature sets, splits or amounts of data."""
    study = Study(
        spark, args.merged, args.output, _build_training_settings(args), _split(args)
    )
    return STUDIES[args.kind](study, args)


def _export_codes(spark: SparkSession, args: Namespace):
    """Write the category codes of a run's models as JSON for the serving backend."""
    handover.export_codes(spark, args.models, args.output)


def _golden(spark: SparkSession, args: Namespace):
    """Make golden samples for a run's models."""
    return golden_samples.build_samples(
        spark, args.merged, args.models, args.codes, args.output
    )


def _verify_golden(spark: SparkSession, args: Namespace):
    """Fail unless a run's saved models reproduce its golden samples."""
    return golden_samples.verify_samples(spark, args.models, args.codes, args.samples)


def _score_like_backend(spark: SparkSession, args: Namespace):
    """Score rides from exported codes and saved trees; fail unless the models give the same."""
    rides = read_merged_roster(spark, args.merged)
    scored = handover.score_from_export(rides, args.models, args.codes, args.output)
    return scored.groupBy("is_skipped").count()


def _release(spark: SparkSession, args: Namespace):
    """Merge, validate, refit, export codes and make golden samples; resumes after a stop."""
    return release.release(
        spark, args.daily, args.output, _build_release_settings(args), args.until
    )


def _release_card_records(spark: SparkSession, args: Namespace):
    """Build a roster from card records and make a release from it; resumes after a stop."""
    chosen = _build_release_settings(args)
    return release.release_from_card_records(
        spark, args.data, args.output, chosen, args.until
    )


def _score(spark: SparkSession, args: Namespace):
    """Score rides in bulk with a run's models."""
    rides = read_merged_roster(spark, args.merged)
    scored = serving.score_rides(
        rides, args.models, args.output, _build_risk_thresholds(args)
    )
    return scored.groupBy("risk_level").count()


def _answer(spark: SparkSession, args: Namespace):
    """Answer a batch of riders' scans with a run's models."""
    answers = serving.answer_requests(
        spark, args.data, args.models, args.output, _build_risk_thresholds(args)
    )
    return answers.groupBy("answer_status", "risk_level").count()


def _load_runs(spark: SparkSession, args: Namespace):
    """Load the records of training runs into one table."""
    return {
        "runs": run_archive.load_runs(
            read_run_folders(spark, args.runs), args.output
        ).count()
    }


def _leaderboard(spark: SparkSession, args: Namespace):
    """Rank training runs by validation quality."""
    records = run_records.parse_records(read_run_folders(spark, args.runs))
    return run_records.leaderboard(records).orderBy(
        *run_records.PEER_GROUP_KEYS, "auc_rank"
    )


def _extract_codes(spark: SparkSession, args: Namespace):
    """Recover category codes from models that earlier runs stored as text."""
    codes = run_archive.extract_codes(read_run_folders(spark, args.runs), args.output)
    return {"codes": codes.count()}


def _compare_backend(spark: SparkSession, args: Namespace):
    """Check the serving backend's replies against each release's golden samples."""
    comparison = run_archive.compare_backend(
        read_run_folders(spark, args.runs), args.output
    )
    return comparison.groupBy("verdict").count()


def _stream_rosters(spark: SparkSession, args: Namespace):
    """Append daily roster files to a merged table as they are delivered."""
    roster_streams.merge_rosters(
        spark, args.daily, args.output, _build_trigger_settings(args)
    ).awaitTermination()


def _stream_taps(spark: SparkSession, args: Namespace):
    """Keep a table current as card records arrive."""
    bus_types = read_table(spark, args.data, "bus_types")
    TAP_STREAM_JOBS[args.table](
        args.inbox, bus_types, args.output, _build_trigger_settings(args)
    ).awaitTermination()


def _stream_answers(spark: SparkSession, args: Namespace):
    """Answer riders' scans as they arrive."""
    request_streams.start_answer_stream(
        spark,
        args.inbox,
        args.data,
        args.models,
        args.output,
        _build_risk_thresholds(args),
        _build_trigger_settings(args),
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace):
    """Run one of the ready-made queries."""
    result = queries.get_query_registry()[args.name](spark, args.data)
    return write_table(result, args.output) if args.output else result
