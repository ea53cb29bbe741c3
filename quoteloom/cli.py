"""Command-line interface. Exposes the functions in `commands` as subcommands, and their parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from quoteloom import commands
from quoteloom.forecasting.training import TrainingSettings
from quoteloom.session import build_session
from quoteloom.sources.topics import open_topic


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a `timedelta`."""
    return timedelta(seconds=float(text))


# Help text and argparse settings for each option, keyed by command parameter name.
OPTIONS = {
    "accepted": {"help": "folder for the sound quotes"},
    "archive": {"help": "folder of the JSON-lines archive"},
    "by_date": {
        "action": "store_true",
        "help": "keep the store in a folder per UTC date",
    },
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "choices": {"help": "table of the presets that the task select-presets chose"},
    "count": {"type": int, "help": "number of symbols"},
    "data_dir": {"help": "folder holding the input tables as NAME.parquet"},
    "every": {
        "type": seconds,
        "help": "take a batch every so many seconds instead of ending after the backlog",
    },
    "feed": {"help": "folder for the updated averages; without it they are printed"},
    "first_date": {"type": date.fromisoformat, "help": "first UTC date to handle"},
    "keep_versions": {
        "type": int,
        "help": "how many of the newest versions stay readable",
    },
    "last_date": {"type": date.fromisoformat, "help": "last UTC date to handle"},
    "lateness": {
        "type": seconds,
        "help": "seconds for which a window stays open after its end",
    },
    "legacy_zone": {"help": "time zone in which legacy messages state their time"},
    "lengths": {"type": int, "nargs": "+", "help": "sequence lengths to compare"},
    "max_lead": {
        "type": seconds,
        "help": "ignore quotes dated more than so many seconds after their arrival",
    },
    "model_dir": {"help": "folder for models, scalers and metrics"},
    "models": {"help": "table of saved models"},
    "name": {
        "choices": commands.QUERIES,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "table to write"},
    "path": {"help": "a versioned table"},
    "predictions": {"help": "table of the runs' scaled predictions"},
    "presets": {
        "help": "table of network presets; without it the built-in ones are used"
    },
    "quarantine": {"help": "table for the rows that are set aside"},
    "responses": {"help": "table of landed vendor responses"},
    "revise": {
        "action": "store_true",
        "help": "append corrected rows for the quotes after a late one",
    },
    "runs": {"help": "table of finished training runs"},
    "store": {"help": "the quote store"},
    "symbols": {"nargs": "+", "help": "symbols to use"},
    "table": {
        "choices": commands.STREAMING_TABLES,
        "help": "which table to keep up to date",
    },
    "task": {
        "choices": commands.TRAINING_TASKS,
        "help": "how much of the forecasting job to run",
    },
    "topic": {
        "type": open_topic,
        "help": "kafka://SERVERS/NAME, or a folder standing in for a topic",
    },
    "watchlist": {"help": "table whose `retrain` flags name the symbols to train"},
    "what": {"choices": commands.LIGHTWEIGHT_FIT_TASKS, "help": "what to fit"},
    "window": {"type": seconds, "help": "length of a window in seconds"},
    "zone": {"help": "time zone of the labels"},
}

# Options that make up a command's `settings`, keyed by `TrainingSettings` field name.
TRAINING_OPTIONS = {
    "sequence_length": {"type": int, "help": "past quotes that a network sees"},
    "fold_count": {"type": int, "help": "folds of the cross-validation"},
    "max_epochs": {"type": int, "help": "most epochs that a fit may run"},
    "batch_size": {"type": int, "help": "samples per gradient step"},
    "validation_share": {
        "type": float,
        "help": "share of the training samples that decides when to stop",
    },
    "scale_on_training_rows": {
        "action": "store_true",
        "help": "keep the test period out of the scalers",
    },
    "seed": {"type": int, "help": "seed for initial weights, shuffling and dropout"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "quoteloom", description="Market-quote jobs on Apache Spark."
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands.ALL_COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if settings := {
        name: options.pop(name) for name in TRAINING_OPTIONS if name in options
    }:
        options["settings"] = TrainingSettings(**settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(f"quoteloom {command.__name__}")
    command(**options)


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        if parameter.name == "spark":
            continue
        if parameter.name == "settings":
            for name, option in TRAINING_OPTIONS.items():
                parser.add_argument(
                    _flag(name), default=getattr(TrainingSettings, name), **option
                )
        elif parameter.default is parameter.empty:
            parser.add_argument(
                _flag(parameter.name), required=True, **OPTIONS[parameter.name]
            )
        else:
            parser.add_argument(
                _flag(parameter.name),
                default=parameter.default,
                **OPTIONS[parameter.name],
            )


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
