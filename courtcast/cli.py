"""Command-line interface with one subcommand per job, plus `query` for running named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast import settings
from courtcast.jobs import (
    exploration,
    ingestion,
    maintenance,
    prediction,
    refresh,
    training,
    tuning,
)
from courtcast.models.ensemble import MODELS, Blend, EnsembleSettings
from courtcast.models.explanation import summarize_effects
from courtcast.models.registry import load_settings
from courtcast.operators.features import FeatureRules, store_profiles
from courtcast.plans import (
    datasets,
    evaluation,
    features,
    models,
    reports,
    streams,
    workflows,
)
from courtcast.schemas import DIFFERENCES, PREDICTORS
from courtcast.session import build_session
from courtcast.sources.files import replace_table
from courtcast.sources.inputs import read_history, read_table, read_tables
from courtcast.sources.predictions import read_predictions
from courtcast.streaming.feed import follow_daily_updates, follow_game_states
from courtcast.streaming.results import follow_coach_records, follow_team_totals
from courtcast.streaming.runner import BATCH_BYTES, read_parquet_stream
from courtcast.streaming.scoring import start_scoring_job

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (features, datasets, models, evaluation, reports, workflows, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def season_list(text: str) -> list[int]:
    """Parse comma-separated seasons and inclusive ranges, such as `2003-2010,2014`."""
    ranges = [part.partition("-") for part in text.split(",")]
    return [
        season
        for start, _, end in ranges
        for season in range(int(start), int(end or start) + 1)
    ]


_ARGUMENTS = {
    "input": {"help": "folder of input tables, Parquet or CSV"},
    "output": {
        "help": "where to write the result; predictions become one file if this ends in .csv"
    },
    "models": {"help": "folder of saved model versions"},
    "model": {"choices": MODELS},
    "requests": {"help": "CSV file of match-up ids"},
    "csv": {"help": "CSV file with a header, or a folder of such parts"},
    "deliveries": {"help": "folder with the tables result_lines and result_updates"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--save": {"metavar": "PATH", "help": "also write the result as a Parquet table"},
    "--trees": {
        "type": int,
        "required": True,
        "help": "the number of trees to grow to",
    },
    "--season": {"type": int, "default": settings.TARGET_SEASON},
    "--seasons": {
        "type": season_list,
        "required": True,
        "help": "for example 2003-2010,2014",
    },
    "--train-on": {
        "type": season_list,
        "default": settings.TRAINING_SEASONS,
        "metavar": "SEASONS",
    },
    "--backtest-on": {
        "type": season_list,
        "default": settings.BACKTEST_SEASONS,
        "metavar": "SEASONS",
    },
    "--predictors": {
        "nargs": "+",
        "choices": DIFFERENCES,
        "metavar": "NAME",
        "help": "use just these: %(choices)s",
    },
    "--candidates": {
        "nargs": "+",
        "choices": DIFFERENCES,
        "default": tuple(DIFFERENCES),
        "metavar": "NAME",
    },
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "--stored": {
        "action": "store_true",
        "help": "the input is a folder that store-profiles wrote",
    },
    "--redo": {
        "action": "store_true",
        "help": "rebuild the seasons even if they are finished",
    },
    "--interval": {
        "help": "keep running with a batch every so often, for example '5 minutes'"
    },
    "--batch-files": {
        "type": int,
        "help": "most files in a micro-batch, in place of --batch-bytes",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "about the most bytes in a micro-batch",
    },
    "--tuned": {
        "metavar": "MODELS",
        "help": "take the settings of a saved version, or of a folder's newest",
    },
    "--settings": {
        "type": json.loads,
        "default": {},
        "help": 'changes, for example {"forest": {"trees": 52}}',
    },
    "--grids": {
        "type": json.loads,
        "help": 'stages to search, for example {"forest": [{"trees": [26, 52]}]}',
    },
    "--file": {
        "default": "predictions",
        "help": "name of the predictions in the output folder, such as past.csv",
    },
    "--all-losses": {
        "action": "store_true",
        "help": "count losses to non-entrants as games",
    },
    "--by-stint": {
        "action": "store_true",
        "help": "credit a game only to the coach of its day",
    },
    "--one-sided": {
        "action": "store_true",
        "help": "keep unbeaten and winless coach records",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a request that cannot be scored",
    },
    "--unscaled-logistic": {
        "action": "store_true",
        "help": "score the logistic model on raw predictors",
    },
    "--single-file": {"action": "store_true", "help": "write one sorted CSV part"},
    "--weights": {
        "type": float,
        "nargs": 3,
        "default": Blend.weights,
        "metavar": MODELS,
        "help": "in the blend",
    },
    "--clip": {
        "type": float,
        "default": Blend.bound,
        "help": "how far predictions stay from 0 and 1",
    },
}
_FEATURE_RULE_FLAGS = "--all-losses --by-stint --one-sided"
_SCORING_FLAGS = "--strict --unscaled-logistic --single-file --weights --clip"
_SETTINGS_FLAGS = "--tuned --settings"
_STREAMING_FLAGS = "--interval --batch-files --batch-bytes"

_COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def _register_command(usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. `usage` is the command name followed by its `_ARGUMENTS` keys."""
    name, *arguments = usage.split()

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _build_feature_rules(args: argparse.Namespace) -> FeatureRules:
    return FeatureRules(
        losses="all" if args.all_losses else "vs_field",
        attribution="stint" if args.by_stint else "season",
        require_both=not args.one_sided,
    )


def _build_scoring_options(args: argparse.Namespace) -> prediction.ScoringOptions:
    return prediction.ScoringOptions(
        strict=args.strict,
        scale_logistic=not args.unscaled_logistic,
        single_file=args.single_file,
        blend=Blend(tuple(args.weights), args.clip),
    )


def _build_training_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    base_settings = (
        load_settings(spark, args.tuned) if args.tuned else EnsembleSettings()
    )
    return {
        "settings": base_settings.changed(args.settings),
        "rules": _build_feature_rules(args),
    }


def _build_search_kwargs(args: argparse.Namespace) -> dict:
    return {
        "seasons": args.train_on,
        "grids": args.grids,
        "rules": _build_feature_rules(args),
    }


def _read_input_stream(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, args.arrivals, table_name, args.batch_files, args.batch_bytes
    )


@_register_command(
    f"predict input output --train-on {_SETTINGS_FLAGS} {_FEATURE_RULE_FLAGS} {_SCORING_FLAGS}"
)
def _predict(spark, args):
    """train the models and write the prediction file for the folder's match-ups"""
    return prediction.predict_tournament(
        spark,
        args.input,
        args.output,
        seasons=args.train_on,
        options=_build_scoring_options(args),
        **_build_training_kwargs(spark, args),
    ).report


@_register_command(
    f"train input models --train-on --predictors {_SETTINGS_FLAGS} {_FEATURE_RULE_FLAGS}"
)
def _train(spark, args):
    """cross-validate, refit and save the three models"""
    options = _build_training_kwargs(spark, args) | {
        "predictors": args.predictors or PREDICTORS
    }
    return training.train_models(
        spark, args.input, args.models, seasons=args.train_on, **options
    )


@_register_command(
    f"boost input models --train-on {_SETTINGS_FLAGS} {_FEATURE_RULE_FLAGS}"
)
def _boost(spark, args):
    """save the three models and list every node of the boosted trees"""
    return training.train_boosted(
        spark,
        args.input,
        args.models,
        seasons=args.train_on,
        **_build_training_kwargs(spark, args),
    )


@_register_command("extend-forest input models --trees --train-on")
def _extend_forest(spark, args):
    """add trees to the newest saved forest, and judge both sizes on the games that the trees left out"""
    return training.extend_forest(
        spark, args.input, args.models, args.trees, seasons=args.train_on
    ).report


@_register_command(
    f"select input models --train-on --candidates --predictors {_SETTINGS_FLAGS} {_FEATURE_RULE_FLAGS}"
)
def _select(spark, args):
    """choose predictors by cross-validated log loss, and save the three models trained on them"""
    options = _build_training_kwargs(spark, args) | {
        "candidates": args.candidates,
        "fixed": args.predictors,
    }
    return training.select_predictors(
        spark, args.input, args.models, seasons=args.train_on, **options
    )


@_register_command(
    f"curves input --trees --train-on {_SETTINGS_FLAGS} {_FEATURE_RULE_FLAGS}"
)
def _curves(spark, args):
    """cross-validate the forest and the boosted model after each tree, and show how many trees suffice"""
    options = _build_training_kwargs(spark, args) | {"seasons": args.train_on}
    return training.trace_learning_curves(
        spark, args.input, args.trees, **options
    ).filter("is_best OR is_enough")


@_register_command(
    f"search model input models --train-on --grids {_FEATURE_RULE_FLAGS}"
)
def _search(spark, args):
    """search one model's settings in stages, and save the refitted winner"""
    return training.search_model(
        spark, args.input, args.models, args.model, **_build_search_kwargs(args)
    )


@_register_command(f"tune input models --train-on --grids {_FEATURE_RULE_FLAGS}")
def _tune(spark, args):
    """search and fine-tune the models' settings, and save the winners"""
    return training.tune_models(
        spark, args.input, args.models, **_build_search_kwargs(args)
    )


@_register_command(
    f"tune-predict input output --train-on --backtest-on --grids --tuned {_FEATURE_RULE_FLAGS}"
)
def _tune_predict(spark, args):
    """search settings, backtest them against the defaults and write one prediction file with the better ones"""
    tuned = load_settings(spark, args.tuned) if args.tuned else None
    return tuning.tune_and_predict(
        spark,
        args.input,
        args.output,
        tuned=tuned,
        backtest_seasons=args.backtest_on,
        **_build_search_kwargs(args),
    )


@_register_command(f"store-profiles input output {_FEATURE_RULE_FLAGS}")
def _store_profiles(spark, args):
    """store every entrant's seed and rates in buckets, so that scoring neither rebuilds nor shuffles them"""
    return store_profiles(
        read_history(spark, args.input), args.output, _build_feature_rules(args)
    )


@_register_command(f"score requests input models output --stored {_SCORING_FLAGS}")
def _score(spark, args):
    """answer a request file with the newest saved models"""
    requests = read_predictions(spark, args.requests)
    return prediction.score_requests(
        requests,
        args.input,
        args.models,
        args.output,
        stored=args.stored,
        options=_build_scoring_options(args),
    )


@_register_command("explain requests input models output --stored --weights")
def _explain(spark, args):
    """write what each predictor adds to every request's chance, and show which predictors matter most"""
    requests = read_predictions(spark, args.requests)
    blend = Blend(tuple(args.weights))
    effects = prediction.explain_requests(
        requests, args.input, args.models, args.output, stored=args.stored, blend=blend
    )
    return summarize_effects(effects).orderBy("mean_effect", ascending=False)


@_register_command("refresh input deliveries models output")
def _refresh(spark, args):
    """take in delivered results and corrections, and replace one prediction file without refitting"""
    lines, updates = read_tables(
        spark, args.deliveries, "result_lines", "result_updates"
    )
    return refresh.refresh_predictions(
        args.input, lines, updates, args.models, args.output
    ).filter("affected")


@_register_command(
    f"predict-past input output --seasons --file {_SETTINGS_FLAGS} {_FEATURE_RULE_FLAGS}"
)
def _predict_past(spark, args):
    """answer past requests, each season with models that saw only earlier ones"""
    return prediction.predict_past_seasons(
        spark,
        args.input,
        args.output,
        seasons=args.seasons,
        file_name=args.file,
        **_build_training_kwargs(spark, args),
    )


@_register_command("baseline input output --train-on")
def _baseline(spark, args):
    """write a prediction file from seedings alone"""
    return prediction.predict_from_seeds(
        spark, args.input, args.output, seasons=args.train_on
    )


@_register_command("explore input output --season")
def _explore(spark, args):
    """describe a season's entrants and their coaches"""
    return exploration.explore_entrants(spark, args.input, args.output, args.season)


@_register_command("load input output")
def _load(spark, args):
    """convert the six CSV inputs into Parquet tables and show control totals"""
    return ingestion.load_csv_inputs(spark, args.input, args.output)


@_register_command("load-untyped csv output --multiline")
def _load_untyped(spark, args):
    """convert any CSV file into a Parquet table of inferred types, and quarantine its bad lines"""
    return ingestion.load_untyped_csv(
        spark, args.csv, args.output, multiline=args.multiline
    )


@_register_command("check-quotes csv output")
def _check_quotes(spark, args):
    """list the records of a CSV file that span several lines or have a faulty quote"""
    return ingestion.check_quotes(spark, args.csv, args.output)


@_register_command("infer-types input output")
def _infer_types(spark, args):
    """find the columns and types of every delivered result file"""
    return ingestion.infer_column_types(
        read_table(spark, args.input, "result_lines"), args.output
    )


@_register_command("validate input output")
def _validate(spark, args):
    """check the six inputs and write the failing rows"""
    return ingestion.validate_inputs(spark, args.input, args.output)


@_register_command("ingest input output")
def _ingest(spark, args):
    """parse delivered result lines into games and quarantine the rest"""
    return ingestion.ingest_result_files(
        read_table(spark, args.input, "result_lines"), args.output
    )


@_register_command(f"backfill input output --seasons --redo {_FEATURE_RULE_FLAGS}")
def _backfill(spark, args):
    """store the team features of the seasons that are still missing"""
    return maintenance.backfill_team_features(
        spark,
        args.input,
        args.output,
        args.seasons,
        redo=args.redo,
        rules=_build_feature_rules(args),
    )


@_register_command("merge input output")
def _merge(spark, args):
    """write the regular games with the result updates applied"""
    return maintenance.merge_result_updates(spark, args.input, args.output)


@_register_command("store-rates input output")
def _store_rates(spark, args):
    """store the coaches' regular-season rates"""
    return maintenance.store_coach_rates(spark, args.input, args.output)


@_register_command("refresh-rates input output")
def _refresh_rates(spark, args):
    """apply the result updates to the stored coach rates and show what changed"""
    return maintenance.refresh_coach_rates(spark, args.input, args.output)


@_register_command(f"follow-totals arrivals output {_STREAMING_FLAGS}")
def _follow_totals(spark, args):
    """keep team totals current as box scores arrive"""
    return follow_team_totals(
        _read_input_stream(spark, args, "box_scores"), args.output, args.interval
    ).wait()


@_register_command(f"follow-coaches arrivals input output {_STREAMING_FLAGS}")
def _follow_coaches(spark, args):
    """keep coach records current as regular games arrive"""
    games = _read_input_stream(spark, args, "regular_games")
    stints = read_table(spark, args.input, "coach_stints")
    return follow_coach_records(games, stints, args.output, args.interval).wait()


@_register_command(f"follow-updates arrivals output {_STREAMING_FLAGS}")
def _follow_updates(spark, args):
    """keep each game's latest state as result updates arrive"""
    updates = _read_input_stream(spark, args, "result_updates")
    return follow_game_states(updates, args.output, args.interval).wait()


@_register_command(f"follow-delays arrivals output {_STREAMING_FLAGS}")
def _follow_delays(spark, args):
    """count result updates and their delays per day as they arrive"""
    updates = _read_input_stream(spark, args, "result_updates")
    return follow_daily_updates(updates, args.output, args.interval).wait()


@_register_command(f"follow-requests arrivals input models output {_STREAMING_FLAGS}")
def _follow_requests(spark, args):
    """answer match-up requests as they arrive"""
    requests = _read_input_stream(spark, args, "matchups")
    history = read_history(spark, args.input)
    return start_scoring_job(
        requests, history, args.models, args.output, args.interval
    ).wait()


@_register_command("query name input --save")
def _query(spark, args):
    """run a named query"""
    result = QUERIES[args.name](spark, args.input)
    return replace_table(result, args.save) if args.save else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="courtcast", description="Tournament predictions on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("courtcast").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args).show(args.rows, truncate=False)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
