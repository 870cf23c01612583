"""Write one report on a corpus as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bookwatch.llm.queries import REPORTS
from bookwatch.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report specified on the command line."""
    parser = ArgumentParser(prog="python -m bookwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("corpus", help="folder of the corpus's Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(spark or build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
