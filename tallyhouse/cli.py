"""Command-line interface to load the warehouse from CSV files, run queries and inspect tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from tallyhouse import catalog
from tallyhouse.plans.warehouse.from_files import run_job
from tallyhouse.session import get_session
from tallyhouse.settings import read_settings
from tallyhouse.sinks.merge import get_stored_tables
from tallyhouse.sinks.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    options = parser.parse_args(argv)
    options.run(parser, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load = subparsers.add_parser(
        "load", help="load the warehouse from two folders of CSV files"
    )
    load.add_argument("settings", help="a JSON settings file")
    load.set_defaults(run=_load)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser(
        "query", help="run a query on a folder of raw Parquet tables"
    )
    query.add_argument("name")
    query.add_argument("data_dir")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="an argument of the query, such as year=2022 or target=FOLDER",
    )
    query.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    query.set_defaults(run=_run_query)

    show = subparsers.add_parser(
        "show", help="list the tables of a target, or show rows of one"
    )
    show.add_argument("target")
    show.add_argument("table", nargs="?")
    show.set_defaults(run=_show_table)
    return parser


def _load(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    spark = get_session()
    try:
        job = read_settings(spark, options.settings)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    run_job(spark, job).show(truncate=False)


def _list_queries(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    for name, function in sorted(catalog.queries().items()):
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def _run_query(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    function = catalog.queries().get(options.name)
    query_kwargs = dict(options.set)
    if function is None:
        parser.error(f"no query is called {options.name!r}; see 'tallyhouse list'")
    try:
        inspect.signature(function).bind_partial(**query_kwargs)
    except TypeError as error:
        parser.error(f"{options.name} {error}")
    result = function(get_session(), options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _show_table(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    store = TableStore(get_session(), options.target)
    tables = get_stored_tables(store)
    if options.table in tables:
        store.read(tables[options.table]).show(truncate=False)
    elif options.table is None and tables:
        print(
            "\n".join(
                f"{name}: {table.schema}" for name, table in sorted(tables.items())
            )
        )
    else:
        parser.error(f"{options.target} has no table {options.table or 'at all'}")


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
