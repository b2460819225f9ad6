"""Command-line entry points.

Run a job over a data folder and publish its result as Parquet::

    python -m tidemark.cli run failed_login_alerts --data /data/logs --output /out/alerts

Count the words of text files (one line per message body)::

    python -m tidemark.cli word-count --input /data/bodies --output /out/word_counts
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ["sensors", "lateness", "actions", "chat", "logins", "records", "custom"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tidemark.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job and publish its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", required=True)
    wc = sub.add_parser("word-count", help="count the words of text lines")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    from tidemark.sinks.files import publish

    if args.command == "run":
        result = find_job(args.job)(spark, args.data)
        folder = publish(result, args.output, lambda w, p: w.parquet(p))
    else:
        from tidemark.jobs.outputs import word_count_job

        word_count_job(spark, args.input, args.output)
        folder = args.output
    print(folder)


if __name__ == "__main__":
    main()
