"""Run one job over a data folder: ``python -m postscope JOB DATA_DIR``.

The job's result is shown (``--show N`` rows) or written as Parquet to
``--output PATH``.  ``--list`` prints the available jobs.

``python -m postscope clean_csv FILE --output FOLDER`` cleans a raw CSV export
into corpora below FOLDER and shows their sizes; see ``--mode`` and ``--languages``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postscope.plans import jobs
from postscope.plans.csv_cleaning import MODES, clean_csv
from postscope.session import build_session


def available_jobs() -> dict:
    """Public functions of ``postscope.plans.jobs`` taking (spark, data_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this path")
    parser.add_argument("--mode", choices=MODES, default="train", help="which corpora clean_csv writes")
    parser.add_argument("--languages", nargs="+", default=jobs.LANGUAGES, help="languages that clean_csv gives corpora of their own")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job == "clean_csv" and args.data_dir and args.output:
        sizes = clean_csv(build_session(master=args.master), args.data_dir, args.output, args.mode, args.languages)
        sizes.show(args.show, truncate=80)
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
