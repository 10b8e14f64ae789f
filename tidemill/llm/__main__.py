"""Run a corpus operator over a folder of tables and write its result to a new Parquet folder."""

import argparse
import inspect

from tidemill.llm import queries
from tidemill.session import build_session


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
