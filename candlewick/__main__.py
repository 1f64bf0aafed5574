"""Run one job from the command line.

    python -m candlewick <job> <tables-folder> [--store PATH] [--day DATE] [--as-of DATE]
        [--first DATE] [--last DATE] [--out PATH] [--show N] [--master URL]

Dates are written 2025-06-16, or ``today``. A job that loads or screens takes the
folder of the lasting store with ``--store``; each job refuses options it has no use for.

The job's result is written as Parquet to ``--out`` (a new folder; an existing
one is refused), or its first rows are printed with ``--show``. ``python -m candlewick --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from candlewick.session import build_session

MODULES = ["calendar", "quotes", "files", "factors", "securities", "bars", "load", "screening", "indexes",
           "backtest", "review"]


DATES = ["day", "as_of", "first", "last"]


def date(text: str) -> dt.date:
    return dt.date.today() if text == "today" else dt.date.fromisoformat(text)


def jobs() -> dict:
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"candlewick.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="candlewick")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--store")
    for name in DATES:
        parser.add_argument(f"--{name.replace('_', '-')}", type=date)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    options = {name: value for name in ["store", *DATES] if (value := getattr(args, name)) is not None}
    unknown = options.keys() - inspect.signature(registry[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    df = registry[args.job](spark, args.tables, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
