"""Command-line interface with one subcommand per function in ``commands``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

import skyledger
from skyledger.commands import COMMANDS
from skyledger.commands.common import OPTIONS
from skyledger.session import build_session


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    kwargs = {"help": OPTIONS[parameter.name]}
    if annotation is bool:
        return {**kwargs, "action": "store_true"}
    if annotation in (int, float):
        kwargs["type"] = annotation
    if get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    if parameter.default is not None:
        kwargs["help"] += " (default: %(default)s)"
    return {**kwargs, "default": parameter.default}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that exposes each command's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="skyledger", description=skyledger.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On ``ValueError``, print the message and return 1; other errors propagate."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(skyledger.__name__).setLevel(logging.INFO)
    try:
        command(build_session(f"skyledger {command.__name__}"), **args)
    except ValueError as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return 1
    return 0
