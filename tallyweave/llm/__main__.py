"""Apply one training-data operator to a data set, and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyweave.llm.reports import REPORTS
from tallyweave.session import build_session
from tallyweave.storage import paths, scratch


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyweave.llm", description=__doc__
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("data_dir", help="a folder of Parquet tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tallyweave {args.report}")
    paths.require_not_exists(spark, args.output)
    with scratch.scope(spark):
        REPORTS[args.report](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
