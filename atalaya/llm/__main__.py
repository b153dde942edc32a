"""Run a corpus query on the tables in a data directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from atalaya.llm.queries import named_queries
from atalaya.session import build_session
from atalaya.sources.console import print_table


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the query ``name``, ``data_dir`` and options from the command line."""
    queries = named_queries()
    parser = argparse.ArgumentParser(
        prog="atalaya.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {x.__doc__.splitlines()[0]}" for name, x in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and print the result or write it to Parquet."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        print_table(result_df)


if __name__ == "__main__":
    parsed = parse_args()
    with build_session(f"atalaya {parsed.name}", parsed.master) as session:
        run(session, parsed)
