"""Build CLI subcommands from functions with a ``(spark, ...)`` signature.

Parameters without a default become positional arguments, and those with a default become options.
A dataclass parameter is expanded into one argument per field.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping
from dataclasses import is_dataclass
from typing import Any

from pyspark.sql import SparkSession

from playlytics.schemas import WireNames

_CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    WireNames: json.loads,
}


def add_command(subparsers: Any, func: Callable) -> argparse.ArgumentParser:
    """Register a function as a subcommand, using its docstring as the help text."""
    description = inspect.getdoc(func).replace("``", "")
    parser = subparsers.add_parser(
        func.__name__.replace("_", "-"),
        help=description.partition("\n")[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=func)
    _add_arguments(parser, func)
    return parser


def call_command(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Call the selected subcommand's function with the parsed arguments."""
    return args.command(spark, **_bind_arguments(args.command, vars(args)))


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        option = f"--{parameter.name.replace('_', '-')}"
        if is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        elif param_type == list[str]:
            parser.add_argument(parameter.name, nargs="+")
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=_CONVERTERS[param_type])
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option,
                type=_CONVERTERS[param_type],
                default=parameter.default,
                help=help_text,
            )


def _bind_arguments(target: Callable, values: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        param_type = parameter.annotation
        return (
            param_type(**_bind_arguments(param_type, values))
            if is_dataclass(param_type)
            else values[parameter.name]
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]
