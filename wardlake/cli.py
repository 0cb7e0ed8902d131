"""Command-line interface with one subcommand per job or report and one option per parameter."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardlake.cleaning.recipes import DateOptions
from wardlake.cleaning.reliable_calls import ReliableCallRule
from wardlake.registry import entry_points
from wardlake.session import build_session
from wardlake.sources.formats import SourceError

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or report, then preview the result or write it to Parquet."""
    parser = argparse.ArgumentParser(
        prog="wardlake", description="A clinical data lake on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in entry_points().items():
        doc = inspect.getdoc(job)
        _add_parameters(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (SourceError, FileNotFoundError) as error:
        parser.exit(1, f"wardlake: {error}\n")
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def call_rule(settings: str) -> ReliableCallRule:
    """A rule from a JSON object such as {"version": "v2", "read_depth_min": 20}."""
    return ReliableCallRule(**json.loads(settings))


def date_options(settings: str) -> DateOptions:
    """Date columns as JSON, such as {"day_first": ["end_date"], "free_form": ["end_date"]}."""
    return DateOptions(**json.loads(settings))


def names(text: str) -> list[str]:
    """Names separated by commas; by default, all."""
    return text.split(",")


_CONVERTERS = {
    str: str,
    list[str] | None: names,
    DateOptions: date_options,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    ReliableCallRule: call_rule,
}


def _add_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, dir_param, *option_params = inspect.signature(job).parameters.values()
    parser.add_argument(dir_param.name)
    for param in option_params:
        flag = "--" + param.name.replace("_", "-")
        converter = _CONVERTERS.get(param.annotation)
        if param.name == "lake_dir":
            parser.add_argument(flag, required=True, help="the lake to write to")
        elif param.name == "as_of":
            today = dt.datetime.now(dt.timezone.utc).date()
            parser.add_argument(
                flag, type=converter, default=today, help="default: today in UTC"
            )
        elif converter:
            has_custom_help = converter in (call_rule, date_options, names)
            help_text = converter.__doc__ if has_custom_help else "default: %(default)s"
            parser.add_argument(
                flag, type=converter, default=param.default, help=help_text
            )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.set_defaults(job=job)
