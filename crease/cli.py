"""Command line: publish the dashboard reports, or count the dashboard's data.

    spark-submit --py-files crease.zip crease/cli.py publish --input deliveries.csv --output reports/
    spark-submit --py-files crease.zip crease/cli.py dashboard --reports reports/

``publish`` reads a delivery table (CSV files with headers, or ``.parquet``),
writes the thirteen reports under ``--output`` and prints each report's row
count. Records of a CSV file with the wrong number of fields are listed as text
under ``--rejected``, if given, and counted. Intermediate tables go to
``spark.checkpoint.dir``, or to ``_work`` beside the reports. ``dashboard`` reads the published reports and prints the row count of
every chart and card dataset. Session settings (master, memory, partitions)
come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crease.plans.publish import publish_reports, refresh_dashboard
from crease.schema import REPORT_INPUT_COLUMNS
from crease.sources.delivery_csv import load_deliveries_csv, read_deliveries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crease")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build and write the thirteen reports")
    pub.add_argument("--input", required=True, help="delivery table: CSV path or .parquet")
    pub.add_argument("--output", required=True, help="folder to write the reports under")
    pub.add_argument("--rejected", help="folder to write broken CSV records to")
    dash = sub.add_parser("dashboard", help="build the dashboard datasets from published reports")
    dash.add_argument("--reports", required=True, help="folder the reports were published under")
    dash.add_argument("--batters", type=int, default=15)
    dash.add_argument("--bowlers", type=int, default=15)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crease-{args.command}").getOrCreate()
    if args.command == "publish":
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(f"{args.output.rstrip('/')}/_work")
        if args.input.rstrip("/").endswith(".parquet"):
            rows = read_deliveries(spark, args.input)
        else:
            rows, broken = load_deliveries_csv(spark, args.input, REPORT_INPUT_COLUMNS)
            if args.rejected:
                broken.write.mode("errorifexists").text(args.rejected)
            print(f"broken records: {broken.count()}", file=sys.stderr)
        result = publish_reports(rows, args.output)
    else:
        result = refresh_dashboard(spark, args.reports, args.batters, args.bowlers)
    for name, rows in result.collect():
        print(f"{name}\t{rows}")


if __name__ == "__main__":
    main()
