"""Run the news service and its queries from the command line."""

import argparse
import logging
from collections.abc import Sequence

from tidings.cli import commands, options

# Maps each command to its handler and option groups. The handler's docstring is used as help text.
_COMMANDS = {
    "collect": (
        commands.collect,
        [options.add_job_arguments, options.service, options.collector],
    ),
    "score": (
        commands.score,
        [
            options.add_job_arguments,
            options.service,
            options.start,
            options.scorer,
            options.add_output_arguments,
        ],
    ),
    "run": (
        commands.run,
        [
            options.add_job_arguments,
            options.service,
            options.collector,
            options.scorer,
            options.add_output_arguments,
        ],
    ),
    "watch": (
        commands.watch,
        [
            options.add_job_arguments,
            options.service,
            options.start,
            options.scorer,
            options.add_monitoring_arguments,
        ],
    ),
    "label": (
        commands.label,
        [options.add_job_arguments, options.service, options.start, options.models],
    ),
    "publish": (
        commands.publish,
        [options.add_job_arguments, options.topic, options.entries],
    ),
    "validate": (commands.validate, [options.add_job_arguments, options.topic]),
    "compact": (commands.compact, [options.add_job_arguments, options.archive]),
    "backfill": (
        commands.backfill,
        [options.add_job_arguments, options.topic, options.scorer],
    ),
    "totals": (
        commands.totals,
        [options.add_job_arguments, options.topic, options.archive, options.scorer],
    ),
    "train": (
        commands.train,
        [options.add_job_arguments, options.add_training_arguments],
    ),
    "query": (commands.query, [options.spark, options.query]),
    "list": (commands.list_queries, []),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="tidings", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidings").setLevel(logging.INFO)
    args.command(args)
