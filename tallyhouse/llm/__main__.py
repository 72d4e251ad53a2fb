"""Run a corpus query on a directory of Parquet tables, and write or show the result."""

import argparse
import inspect

from tallyhouse.llm import queries
from tallyhouse.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    options = parser.parse_args(argv)
    result = QUERIES[options.query](get_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
