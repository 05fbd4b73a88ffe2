"""Run a predefined query: ``python -m fare_ledger QUERY DATA_DIR [parameters]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from fare_ledger.functions.amounts import parse_amount_argument
from fare_ledger.plans.catalog import all_queries
from fare_ledger.session import build_session

# Maps the type of a parameter's default value to its command-line parser.
_ARGUMENT_PARSERS = {
    type(None): str,
    str: str,
    int: int,
    float: float,
    Decimal: parse_amount_argument,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="fare_ledger", description="Run a query on the tables."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in all_queries().items():
        doc = inspect.getdoc(query)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for parameter, default in (query.__kwdefaults__ or {}).items():
            option = f"--{parameter.replace('_', '-')}"
            if isinstance(default, bool):
                command.add_argument(option, action="store_true")
            elif converter := _ARGUMENT_PARSERS.get(type(default)):
                command.add_argument(
                    option, type=converter, default=default, help="(%(default)s)"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = query(
        build_session(f"fare_ledger {query.__name__}", spark_conf), **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
