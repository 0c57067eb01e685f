"""Command-line interface for running the built-in queries and jobs on a folder of tables."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from pyspark.sql import DataFrame

from shelfrank import queries
from shelfrank.plans.loading import load_csv_folder
from shelfrank.session import build_session
from shelfrank.sources.csv_folder import TEXT_TABLES
from shelfrank.sources.schemas import InputError
from shelfrank.sources.store import Store


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the modules in ``shelfrank.queries``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module_info.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            registry |= {
                name: query
                for name, query in functions
                if query.__module__ == module_info.name
            }
    return {
        name: registry[name] for name in sorted(registry) if not name.startswith("_")
    }


def override_setting[Settings](
    settings: Settings, path: str, raw_value: str
) -> Settings:
    """Return a copy of ``settings`` with the value at the dotted ``path`` replaced.

    ``raw_value`` is used as is for string settings and parsed as a Python literal otherwise.
    """
    name, _, subpath = path.partition(".")
    if name not in getattr(type(settings), "__annotations__", ()):
        raise InputError(f"There is no setting '{name}'")
    old = getattr(settings, name)
    new = (
        override_setting(old, subpath, raw_value)
        if subpath
        else raw_value if isinstance(old, str) else ast.literal_eval(raw_value)
    )
    return (
        replace(settings, **{name: new})
        if is_dataclass(settings)
        else settings._replace(**{name: new})
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input, exit with an error message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query or job and show the start of its result"
    )
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument("--input", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output", help="folder for the whole result and for all that the job stores"
    )
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("SETTING", "VALUE"),
        help="change a setting of an end-to-end run, such as relevant_rating 5, models.seed 7 or models.term_words 1,3",
    )
    run_parser.set_defaults(command=_run)

    load_parser = subparsers.add_parser(
        "load-csv", help="turn a folder of CSV files into input tables"
    )
    load_parser.add_argument(
        "--input",
        required=True,
        help="folder with ratings, books, tags and book_tags .csv",
    )
    load_parser.add_argument(
        "--output", required=True, help="folder for the typed tables"
    )
    load_parser.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("HEADER", "COLUMN")
    )
    load_parser.add_argument(
        "--multi-line",
        nargs="*",
        default=TEXT_TABLES,
        metavar="TABLE",
        help="tables with line breaks",
    )
    load_parser.set_defaults(command=_load_csv)
    return parser


def _list(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    query = discover_queries()[options.query]
    parameters = inspect.signature(query).parameters
    kwargs = {"output": options.output} if "output" in parameters else {}
    for path, value in options.set:
        if "settings" not in parameters:
            raise InputError(f"{options.query} takes no settings")
        kwargs["settings"] = override_setting(
            kwargs.get("settings", parameters["settings"].default), path, value
        )
    spark = build_session()
    result = query(spark, options.input, **kwargs)
    if options.output:
        result = Store(spark, options.output).write(f"results/{options.query}", result)
    result.show()


def _load_csv(options: argparse.Namespace) -> None:
    load_csv_folder(
        options.input,
        Store(build_session(), options.output),
        dict(options.rename),
        options.multi_line,
    )
