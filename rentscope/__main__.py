"""Run one job from the command line.

    python -m rentscope <job> <folder with the tables> [--out PATH] [--show N] [--master local[8]]
                        [--as-of YYYY-MM-DD] [--month YYYY-MM] [--fmt csv] [--out-dir PATH]

Without --out the first rows are printed; with --out the full result is
written as Parquet (overwriting PATH).  ``python -m rentscope --list`` lists
the jobs.  --out-dir is where jobs that write groups of tables put them; it and
the other parameters are for the jobs that take them.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from rentscope import jobs
from rentscope.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rentscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--as-of", type=date.fromisoformat)
    parser.add_argument("--month")
    parser.add_argument("--fmt", choices=["parquet", "csv"])
    parser.add_argument("--out-dir")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in found.items():
            doc = inspect.getdoc(fn)
            print(f"{name:36s} {doc.splitlines()[0][:80]}" if doc else name)
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    parameters = {name: value for name in ("as_of", "month", "fmt", "out_dir")
                  if (value := getattr(args, name)) is not None}
    for name in parameters.keys() - inspect.signature(found[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {name}")
    spark = build_session(args.master)
    result = found[args.job](spark, args.folder, **parameters)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
