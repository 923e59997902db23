"""Command line: list the jobs, or run one against a folder of tables.

    python -m clinic_analytics list
    python -m clinic_analytics run NAME ROOT [--as-of DATE] [--param KEY=VALUE ...]
                                   [--show N | --out PATH [--format parquet|csv|json]]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from clinic_analytics import jobs
from clinic_analytics.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def summary(name: str) -> str:
    """First line of the job's description, or of the plan function it runs."""
    from clinic_analytics.plans import activity, approx, billing, forecast, linkage, loading, notes, patterns, people, quality, records, reports, search, staffing, upkeep, upkeep

    candidates = [getattr(jobs, name)] + [
        getattr(m, name) for m in (reports, quality, billing, activity, patterns, people, linkage, records, notes, search, staffing, upkeep, approx, forecast, loading) if hasattr(m, name)
    ]
    for fn in candidates:
        doc = (fn.__doc__ or "").strip()
        if doc:
            return doc.split("\n")[0]
    return ""


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinic_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("root", help="folder holding the tables")
    run.add_argument("--as-of", help="report date, YYYY-MM-DD")
    run.add_argument("--param", action="append", default=[], help="extra parameter KEY=VALUE")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            print(f"{name:45s} {summary(name)}".rstrip())
        return 0
    if args.name not in job_names():
        parser.error(f"unknown job {args.name}")
    fn = getattr(jobs, args.name)
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in params.items()}
    if args.as_of:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    spark = build_session()
    df = fn(spark, args.root, **kwargs)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
