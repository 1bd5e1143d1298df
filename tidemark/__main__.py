"""Run a tidemark job from the command line.

    python -m tidemark JOB TABLES_DIR [--show N] [--out PATH]
    python -m tidemark --list

JOB is the name of a job in ``tidemark.plans`` taking (spark, tables_dir);
TABLES_DIR is the folder holding the input Parquet tables.  The result is
shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tidemark.plans import cells, events, ingest, reconcile, streams, weekly

MODULES = (reconcile, cells, events, weekly, ingest, streams)


def jobs() -> dict[str, object]:
    """Every public plan function whose parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            required = [p.name for p in signature.parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and signature.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
