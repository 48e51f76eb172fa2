"""Command-line interface. Run with `python -m reelmill COMMAND ...` or through spark-submit."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence

from reelmill import commands
from reelmill.registry import QUERIES
from reelmill.session import build_session
from reelmill.sources.scratch import discard_scratch

COMMANDS = (
    commands.fetch,
    commands.daily,
    commands.increment,
    commands.harvest,
    commands.harvest_whole,
    commands.catch_up,
    commands.type_dates,
    commands.republish,
    commands.load_export,
    commands.load_lake,
    commands.export_actors,
    commands.load_graph,
    commands.sync_graph,
    commands.repair_graph,
    commands.export_graph,
    commands.neighbourhood,
    commands.withdraw,
    commands.list_unused,
    commands.compact_store,
    commands.backfill_credits,
    commands.refresh_metrics,
    commands.train,
    commands.predict,
    commands.stream,
    commands.query,
)

_DATE_ARGUMENT = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings for each command parameter, exposed as a positional argument or as an option of the same name.
_POSITIONAL = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that `queries` lists",
    },
    "model": {"choices": commands.MODELS},
    "job": {"choices": commands.STREAMS},
}
_OPTIONS = {
    "root": {"required": True, "help": "the folder that holds the catalogue"},
    "landing": {
        "required": True,
        "help": "the folder with the tables feed_pages and credit_responses",
    },
    "source": {"required": True, "help": "the folder to read"},
    "tables": {
        "required": True,
        "help": "the folder with the tables that the query reads",
    },
    "url": {"required": True, "help": "the base address of the movie service"},
    "model_path": {"required": True, "help": "the folder of the saved model"},
    "output": {"required": True, "help": "the folder to write"},
    "save_to": {"help": "a new folder for the result"},
    "database": {
        "default": "warehouse",
        "help": "the database of the warehouse table (default: %(default)s)",
    },
    "table": {
        "default": "movies",
        "help": "the name of the warehouse table (default: %(default)s)",
    },
    "run_date": {"required": True, **_DATE_ARGUMENT},
    "run_dates": {
        "nargs": "+",
        "help": "default: all that have landed",
        **_DATE_ARGUMENT,
    },
    "languages": {
        "nargs": "+",
        "default": ["en-US"],
        "help": "one feed each, numbered from 1 in this order",
    },
    "deliveries": {"nargs": "+", "help": "headered CSV files or folders"},
    "interval": {
        "help": "such as '1 minute'; without it the job stops when all files are processed"
    },
    "files_per_batch": {"type": int},
    "connections": {
        "type": int,
        "default": 8,
        "help": "how many calls may run at once (default: %(default)s)",
    },
    "actor": {"help": "default: the one with the most titles"},
    "hops": {
        "type": int,
        "default": 2,
        "help": "how many edges far to go (default: %(default)s)",
    },
    "keep_repeats": {
        "action": "store_true",
        "help": "insert a movie as often as its first day lists it",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad date text before anything is written",
    },
    "single_file": {
        "action": "store_true",
        "help": "write one file; suits small catalogues only",
    },
    "merge_spellings": {
        "action": "store_true",
        "help": "also join actors that differ only in spelling",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Spark jobs for a movie catalogue."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            if name in _POSITIONAL:
                subparser.add_argument(name, **_POSITIONAL[name])
            else:
                subparser.add_argument(f"--{_to_kebab_case(name)}", **_OPTIONS[name])
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report, if any, as a single line of JSON."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    try:
        report = command(
            build_session(f"reelmill {_to_kebab_case(command.__name__)}"), **options
        )
    finally:
        discard_scratch()
    if report is not None:
        print(json.dumps(report))


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
