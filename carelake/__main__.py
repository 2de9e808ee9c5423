"""Run one query or job over a folder of tables.

    python -m carelake <query> <data_dir> [--out PATH] [--show N] [--master local[8]]
                       [--root PATH] [--day DAY] [--start DAY] [--end DAY]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``--root`` names the folder of the tables that a job keeps from
run to run, and the days are those it computes.  Other job state (registries, replicas, checkpoints) goes under the
session's ``spark.checkpoint.dir``; a local session without it uses its warehouse folder.
"""

from __future__ import annotations

import argparse
import inspect

from carelake.plans import catalog, cdc, events, forecast, kpi, streams
from carelake.session import build_session

#: Every function of the plan modules that takes a session and a data folder.
QUERIES = {
    name: function
    for module in (catalog, cdc, events, forecast, kpi, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


#: Options that are passed on to the jobs that take them.
JOB_OPTIONS = ("root", "day", "start", "end")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    for name in JOB_OPTIONS:
        parser.add_argument(f"--{name}")
    args = parser.parse_args(argv)
    options = {name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name)}
    unknown = options.keys() - inspect.signature(QUERIES[args.query]).parameters.keys()
    if unknown:
        parser.error(f"{args.query} takes no --{min(unknown)}")
    spark = build_session(master=args.master)
    result = QUERIES[args.query](spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
