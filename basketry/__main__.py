"""Command line: run the monthly job, the incremental ingest or a named query.

Run with ``spark-submit`` (or plain ``python -m basketry`` for a local session):

    python -m basketry monthly-run --landing ROOT --stored PATH --reports DIR --quarantine PATH
    python -m basketry ingest --landing ROOT --target PATH --checkpoint PATH
    python -m basketry query retention_monthly --data DIR --out PATH
    python -m basketry list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession


def named_queries() -> dict:
    """Named queries of :mod:`basketry.plans.queries` taking (spark, data_dir)."""
    from basketry.plans import queries

    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="basketry", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("monthly-run", help="read landed files, clean, report and append")
    run.add_argument("--landing", required=True)
    run.add_argument("--stored", required=True)
    run.add_argument("--reports", required=True)
    run.add_argument("--quarantine", required=True)
    run.add_argument("--threshold", type=float, default=3.0)
    run.add_argument("--replay-safe", action="store_true")
    ing = sub.add_parser("ingest", help="land new drop files once each, from a checkpoint")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--target", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--max-files-per-trigger", type=int, default=None)
    q = sub.add_parser("query", help="run a named query and write its result")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    sub.add_parser("list", help="list the named queries")
    return p


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(named_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = spark or SparkSession.builder.appName(f"basketry-{args.command}").getOrCreate()
    if args.command == "monthly-run":
        from basketry.plans.monthly_job import run_monthly_job

        s = run_monthly_job(
            spark, args.landing, args.stored, args.reports, args.quarantine,
            threshold=args.threshold, replay_safe=args.replay_safe,
        )
        print(json.dumps({"lines": s.lines, "quarantined": s.quarantined, "cleaned": s.cleaned, "appended": s.appended}))
    elif args.command == "ingest":
        from basketry.streaming.ingest import ingest_new_files

        landed = ingest_new_files(
            spark, args.landing, args.target, args.checkpoint, max_files_per_trigger=args.max_files_per_trigger
        )
        print(json.dumps({"landed_rows": landed.count()}))
    else:
        queries = named_queries()
        if args.name not in queries:
            print(f"unknown query {args.name!r}; see 'basketry list'", file=sys.stderr)
            return 2
        df = queries[args.name](spark, args.data)
        if args.format == "csv":
            from basketry.sources.csv import write_csv

            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
        print(json.dumps({"query": args.name, "out": args.out}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
