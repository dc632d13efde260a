"""Command-line entry point for the daily refresh.

    python -m tillroll.plans.refresh --extract s3://.../store_order_lines.parquet \\
        --out s3://.../sales-refresh [--run-id ID] [--as-of 2024-12-30]

(on a cluster, ``spark-submit --py-files tillroll.zip tillroll/plans/refresh.py ...``).

Cleans the extract, builds the history, forecast and summary exports and
publishes every table at once (see ``tillroll.plans.jobs.daily_refresh``).
A run that stopped part-way is finished by passing its ``--run-id`` again.
CSV extracts (a path ending in ``.csv`` or a folder of them with ``--csv``)
are read as text with the export's headers and renamed to column names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from tillroll.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean the sales extract and publish the forecast exports.")
    parser.add_argument("--extract", required=True, help="Parquet or CSV extract of sales lines")
    parser.add_argument("--out", required=True, help="folder the run's tables are published under")
    parser.add_argument("--run-id", default=None, help="id of a stopped run to finish")
    parser.add_argument("--as-of", default=None, type=dt.date.fromisoformat,
                        help="anchor date instead of the latest order date")
    parser.add_argument("--csv", action="store_true", help="the extract is CSV")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("sales-daily-refresh").getOrCreate()
    csv = args.csv or args.extract.lower().endswith(".csv")
    combined = jobs.daily_refresh(spark, args.extract, args.out, run_id=args.run_id, as_of=args.as_of, csv=csv)
    logging.getLogger(__name__).info("published %d history and forecast rows", combined.count())


if __name__ == "__main__":
    main()
