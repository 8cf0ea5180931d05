"""Apply a corpus operator to the documents of a data folder and store its report."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterhouse.llm.queries import REPORTS
from meterhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="meterhouse.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
