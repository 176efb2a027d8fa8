"""Command line: run one job over a data folder and write or show its result.

    python -m promolens offer_period_summary /data/tables --start 2024-03-01 --end 2024-03-14 \
        --output /shared/reports/summary --format parquet

Jobs are looked up by name in the activity, export and request job modules.
Without --output the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from promolens.plans import activity_jobs, export_jobs, request_jobs
from promolens.session import build_session

MODULES = (activity_jobs, export_jobs, request_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="promolens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    kwargs = {}
    accepted = inspect.signature(job).parameters
    for key in ("start", "end"):
        value = getattr(args, key)
        if value is not None:
            if key not in accepted:
                raise SystemExit(f"{args.job} takes no --{key}")
            kwargs[key] = value
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **kwargs)
    if args.output and args.format == "csv":
        from promolens.sinks.csv_report import write_report_csv
        write_report_csv(result, args.output)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
