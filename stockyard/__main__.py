"""Command-line runner of the stored jobs.

    python -m stockyard <job> --tables <folder> --out <folder>
    spark-submit stockyard/__main__.py <job> --tables <folder> --out <folder>

Jobs: validate, curate, stock-report, industry-report, text-files, ladder, feed,
raw-files, classify, complete, scaling, refresh, project. Tables are read as
``<folder>/<name>.parquet``; raw-files and project read ``<folder>/prices*.csv`` and ``<folder>/listings*.csv``. Each run publishes a new
version under ``--out`` and prints its path. refresh merges the feed into the stored history
and brings both reports up to date; project goes from raw files to both reports, and
continues a run that stopped when it is given the same ``--run``. The feed job keeps its state and
checkpoints under ``--out`` and resumes from them.
"""

import argparse

from pyspark.sql import SparkSession

from stockyard.operators import sampling
from stockyard.operators.validation import curate_quotes
from stockyard.plans import jobs, project_run, quote_history, replica_queries
from stockyard.sources import lines as L
from stockyard.sources import versions
from stockyard.sources.tables import read_listings, read_quotes
from stockyard.sources.text_files import read_lines
from stockyard.streaming import feed_stream


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="stockyard", description=__doc__.splitlines()[0])
    parser.add_argument(
        "job",
        choices=[
            "validate",
            "curate",
            "stock-report",
            "industry-report",
            "text-files",
            "ladder",
            "feed",
            "raw-files",
            "classify",
            "complete",
            "scaling",
            "refresh",
            "project",
        ],
    )
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="output folder or table path")
    parser.add_argument("--leap-rule", action="store_true", help="also reject every 29 February")
    parser.add_argument("--max-files", type=int, default=None, help="feed files per micro-batch")
    parser.add_argument("--every", default=None, help="keep the feed running, one micro-batch per interval")
    parser.add_argument("--run", default="first", help="name of the project run")
    args = parser.parse_args(argv)

    jobs.guard([args.out], [args.tables])
    spark = SparkSession.builder.appName(f"stockyard-{args.job}").getOrCreate()
    if args.job == "validate":
        print(jobs.validate_job(spark, args.tables, args.out, args.leap_rule))
    elif args.job == "curate":
        print(jobs.curate_job(spark, args.tables, args.out))
    elif args.job == "stock-report":
        print(jobs.stock_report_job(spark, args.tables, args.out))
    elif args.job == "industry-report":
        print(jobs.industry_report_job(spark, args.tables, args.out))
    elif args.job == "text-files":
        print(jobs.text_files_job(spark, args.tables, args.out))
    elif args.job == "classify":
        print(jobs.classify_job(spark, args.tables, args.out))
    elif args.job == "complete":
        print(jobs.complete_listings_job(spark, args.tables, args.out))
    elif args.job == "scaling":
        replica_queries.measure_scaling(spark, args.tables, args.out)
        print(versions.latest(spark, args.out))
    elif args.job == "refresh":
        quote_history.refresh(spark, args.tables, args.out)
        print(args.out)
    elif args.job == "project":
        folder = args.tables.rstrip("/")
        prices = L.parse_lines(read_lines(spark, f"{folder}/prices*.csv"), L.RAW_PRICES)
        listings = L.parse_lines(read_lines(spark, f"{folder}/listings*.csv"), L.RAW_LISTINGS)
        project_run.run_project(spark, prices, listings, args.out, args.run)
        print(args.out)
    elif args.job == "ladder":
        curated = curate_quotes(read_quotes(spark, args.tables), read_listings(spark, args.tables))
        print(versions.publish(spark, args.out, lambda path: sampling.replica_ladder(curated, path)))
    elif args.job == "raw-files":
        folder = args.tables.rstrip("/")
        print(jobs.raw_files_job(spark, [f"{folder}/prices*.csv"], [f"{folder}/listings*.csv"], args.out))
    elif args.job == "feed":
        tables = feed_stream.FeedTables(args.out)
        feed_stream.run_feed(
            spark,
            args.tables,
            read_listings(spark, args.tables),
            tables,
            max_files=args.max_files,
            available_now=args.every is None,
            interval=args.every or "1 minute",
        )
        if args.every is not None:
            spark.streams.awaitAnyTermination()
        print(tables.root)


if __name__ == "__main__":
    main()
