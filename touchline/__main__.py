"""Run one job from the command line.

    spark-submit --py-files touchline.zip touchline/__main__.py shot_accuracy --tables /data/football --out /data/out/shot_accuracy

or, with the package on the Python path, ``python -m touchline ...``.  The
job's result is written as Parquet to ``--out`` (an existing folder is an
error) or, without it, its first rows are printed.  Jobs that save their
own output, such as ``report_batch``, print the summary they return.

A job's own arguments are given by name:

    python -m touchline report_batch --tables /data/football --set out_dir=/data/out/batch --set team="Harbour Athletic" --set last=10
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from touchline import jobs


def available_jobs() -> dict[str, object]:
    """Jobs of :mod:`touchline.jobs`: they take ``(spark, tables_dir, ...)`` and return a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
            found[name] = fn
    return found


def job_arguments(job: object, settings: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` settings as keyword arguments of ``job``; ``ValueError`` if they do not fit it."""
    own = dict(list(inspect.signature(job).parameters.items())[2:])
    given = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in own:
            raise ValueError(f"{setting!r} is not NAME=VALUE with one of: {', '.join(own) or 'no names'}")
        given[name] = int(value) if own[name].annotation == "int" else value
    missing = [name for name, p in own.items() if p.default is inspect.Parameter.empty and name not in given]
    if missing:
        raise ValueError(f"missing --set for: {', '.join(missing)}")
    return given


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="touchline", description="Run one football analytics job.")
    parser.add_argument("job", nargs="?", choices=sorted(known), help="job to run")
    parser.add_argument("--list", action="store_true", help="list the jobs with what each computes")
    parser.add_argument("--tables", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(known):
            summary = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:34} {summary[0] if summary else ''}")
        return
    if not args.job or not args.tables:
        parser.error("a job and --tables are required")
    try:
        arguments = job_arguments(known[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))

    spark = SparkSession.builder.appName(f"touchline-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables, **arguments)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
