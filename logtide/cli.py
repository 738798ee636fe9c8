"""Command-line entry point: run a job from input to output locations.

    spark-submit -m logtide log-to-table --input IN --output OUT [--text | --strict | --quarantine Q]
    python -m logtide records-to-table --input IN --output OUT
    python -m logtide report NAME --tables DIR --output OUT

``report`` runs any job of :mod:`logtide.plans.runs` by name over a folder
of traffic tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import jobs, runs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logtide")
    sub = parser.add_subparsers(dest="command", required=True)
    log = sub.add_parser("log-to-table", help="landed lines to the wide table")
    log.add_argument("--input", required=True)
    log.add_argument("--output", required=True)
    log.add_argument("--text", action="store_true", help="the input is text files, not Parquet")
    log.add_argument("--delimiter", default="\t", help="separates key, tag and payload")
    log.add_argument("--drop-prefix", default="T", help="keys that start with it are dropped")
    log.add_argument("--rewrite-from", default="JS", help="characters of a key to replace")
    log.add_argument("--rewrite-to", default="DD", help="what each of them becomes")
    log.add_argument("--strict", action="store_true")
    log.add_argument("--quarantine", help="also write rejected lines and reasons here")
    log.add_argument("--tcp-layout", choices=["compat", "labelled"], default="compat")
    feed = sub.add_parser("records-to-table", help="gateway records to the wide table")
    feed.add_argument("--input", required=True)
    feed.add_argument("--output", required=True)
    feed.add_argument("--tcp-layout", choices=["compat", "labelled"], default="compat")
    report = sub.add_parser("report", help="any named job over a folder of tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    if args.command == "log-to-table":
        rules = {
            "sep": args.delimiter,
            "trace_prefix": args.drop_prefix,
            "key_source": args.rewrite_from,
            "key_target": args.rewrite_to,
        }
        plain = not args.text and list(rules.values()) == ["\t", "T", "JS", "DD"]
        if (args.strict or args.quarantine) and not plain:
            parser.error("--strict and --quarantine need landed lines in the default format")

    spark = SparkSession.builder.appName(f"logtide {args.command}").getOrCreate()
    if args.command == "log-to-table" and args.text:
        jobs.write_wide_table(jobs.log_files_to_table(spark, args.input, args.tcp_layout, **rules), args.output)
    elif args.command == "log-to-table":
        jobs.run_log_to_table(
            spark, args.input, args.output, args.strict, args.tcp_layout, args.quarantine, **rules
        )
    elif args.command == "records-to-table":
        jobs.run_records_to_table(spark, args.input, args.output, args.tcp_layout)
    else:
        job = getattr(runs, args.name.replace("-", "_"))
        job(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
