"""Command-line entry points for schedulers.

Each workload is one sub-command taking its input and output locations::

    spark-submit strata/cli.py price-reports --input s3a://b/quotes/ --output s3a://b/reports/ --format csv
    python -m strata trip-star --input /raw/trips/ --output /star/ --format csv

The session comes from ``spark-submit`` (or a local default); the command
never sets the master or other cluster settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("price-reports", help="eight CSV price reports from quote files")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])

    s = sub.add_parser("trip-star", help="star schema from flat trip files")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])

    s = sub.add_parser("case-warehouse", help="load and reconcile case and test tables")
    s.add_argument("--cases", required=True)
    s.add_argument("--tests", required=True)
    s.add_argument("--database", required=True)
    s.add_argument("--location", required=True)

    s = sub.add_parser("weather-etl", help="stamped observation snapshot from stored responses")
    s.add_argument("--payloads", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--run-ts", help="run time, ISO format (default: now)")

    s = sub.add_parser("post-etl", help="newest original posts per author as one CSV")
    s.add_argument("--posts", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--per-author", type=int, default=200)

    s = sub.add_parser("market-feed", help="land the quote feed and register its table")
    s.add_argument("--output", required=True)
    s.add_argument("--table")
    s.add_argument("--source-format", default="kafka")
    s.add_argument("--source-path", help="message folder, for file feeds")
    s.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                   help="source option, e.g. kafka.bootstrap.servers=host:9092 or subscribe=quotes")
    s.add_argument("--max-per-batch", type=int)
    s.add_argument("--messages-per-file", type=int)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "price-reports":
        from strata.plans.prices import run_price_reports

        run_price_reports(spark, args.input, args.output, fmt=args.format)
    elif args.command == "trip-star":
        from strata.plans.trips import run_trip_star

        run_trip_star(spark, args.input, args.output, fmt=args.format)
    elif args.command == "case-warehouse":
        from strata import schemas
        from strata.plans.cases import run_case_warehouse

        cases = spark.read.schema(schemas.CASES).parquet(args.cases)
        tests = spark.read.schema(schemas.TESTS).parquet(args.tests)
        run_case_warehouse(spark, cases, tests, args.database, args.location).write.mode("overwrite").parquet(
            f"{args.location}/state_summary")
    elif args.command == "weather-etl":
        from strata import schemas
        from strata.plans.weather import run_weather_etl

        run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now()
        payloads = spark.read.schema(schemas.WEATHER_PAYLOADS).parquet(args.payloads)
        run_weather_etl(spark, payloads, args.output, run_ts)
    elif args.command == "post-etl":
        from strata import schemas
        from strata.plans.posts import run_post_etl

        run_post_etl(spark, spark.read.schema(schemas.POSTS).parquet(args.posts), args.output, args.per_author)
    elif args.command == "market-feed":
        from strata.streaming.feed import FeedSource, run_market_feed

        options = dict(o.split("=", 1) for o in args.option)
        source = FeedSource(fmt=args.source_format, path=args.source_path, options=options,
                            messages_per_file=args.messages_per_file)
        run_market_feed(spark, source, args.output, table=args.table, max_per_batch=args.max_per_batch)
    return 0


if __name__ == "__main__":
    sys.exit(main())
