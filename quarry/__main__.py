"""Run one job from the command line, for schedulers.

    python -m quarry trips.month_build --data-dir s3a://raw --workspace s3a://warehouse \\
        --param year=2025 --param month=04 --output s3a://exports/gold_2025_04

The job's result is written as Parquet to ``--output`` (which must not exist yet), or its
first rows are printed.
Parameter values are read as integers, ISO dates or ISO date-times when they look like
one, else kept as text (so ``month=04`` stays the text '04').
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import re

from quarry.session import Workspace, build_session

JOB_MODULES = ("trips", "lake", "inflation", "sales", "users", "cdc")
TEXT_PARAMS = {"month"}


def _value(name: str, text: str):
    if name in TEXT_PARAMS:
        return text
    if re.fullmatch(r"-?\d+", text):
        return int(text)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.date.fromisoformat(text)
    try:
        instant = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return text


def resolve_job(name: str):
    module_name, _, function = name.partition(".")
    if module_name not in JOB_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<job> with module in {', '.join(JOB_MODULES)}")
    module = importlib.import_module(f"quarry.jobs.{module_name}")
    job = getattr(module, function, None)
    if not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", help="<module>.<job>, for example trips.month_build")
    parser.add_argument("--data-dir", required=True, help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--workspace", help="folder for the tables the job writes (default: a new run folder)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the job's result here as Parquet; the path must not exist")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    job = resolve_job(args.job)
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(name, text)
    spark = build_session(app_name=f"quarry {args.job}")
    if args.workspace:
        params["workspace"] = Workspace(spark, args.workspace)
    result = job(spark, args.data_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
