"""Command line: run one job over a data folder and write its result.

    python -m sightline <job> <data folder> <output folder> [--format csv|parquet]
    python -m sightline report-batch <data folder> <output folder> [--as-of YYYY-MM-DD] [--export <CSV file or folder>]
    python -m sightline ingest <CSV file or folder> <new Parquet folder> [--encoding utf-8] [--null-value NA]
    python -m sightline list

The output folder of a single job must be new; nothing that exists is replaced.
``report-batch`` takes the occurrences from ``--export`` if given, and the other
tables from the data folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from sightline.plans import jobs
from sightline.plans.batch import export_to_reports, report_batch_run
from sightline.session import build_session
from sightline.sources.csv_ingest import ingest_occurrence_csv
from sightline.sources.sinks import write_csv_report


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sightline")
    parser.add_argument("job")
    parser.add_argument("data", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--as-of", default=date.today().isoformat(), help="reporting day; today if not given")
    parser.add_argument("--export", help="delivered CSV export to take the occurrences from")
    parser.add_argument("--encoding", default="utf-8")
    parser.add_argument("--null-value", action="append", help="text that stands for a missing value; NA if not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    if not args.data or not args.out:
        parser.error("data and out folders are required")
    spark = build_session(args.master)
    nulls = args.null_value or ["NA"]
    if args.job == "ingest":
        print(ingest_occurrence_csv(spark, args.data, args.out, args.encoding, nulls).count(), "records")
        return 0
    if args.job == "report-batch" and args.export:
        taxa = export_to_reports(spark, args.export, args.data, args.out, args.as_of, args.encoding, nulls)
        taxa.groupBy("report").sum("rows").show(truncate=False)
        return 0
    if args.job == "report-batch":
        report_batch_run(spark, args.data, args.out, args.as_of).show(truncate=False)
        return 0
    fn = available_jobs().get(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see `python -m sightline list`")
    params = inspect.signature(fn).parameters
    df = fn(spark, args.data, as_of=args.as_of) if "as_of" in params else fn(spark, args.data)
    if args.format == "csv":
        write_csv_report(df, args.out)
    else:
        df.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
