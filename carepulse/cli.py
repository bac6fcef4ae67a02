"""Run one named query from the command line.

    python -m carepulse.cli QUERY TABLES_DIR [--show N]
    spark-submit --py-files carepulse.zip carepulse/cli.py QUERY TABLES_DIR

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); outputs go under its ``spark.checkpoint.dir``.
Queries are the public ``(spark, tables_dir)`` functions of
``carepulse.jobs``; ``--list`` prints their names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import carepulse.jobs


def job_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of ``carepulse.jobs``, by name."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(carepulse.jobs.__path__):
        module = importlib.import_module(f"carepulse.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one carepulse query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    jobs = job_functions()
    if args.list or not args.query:
        print("\n".join(sorted(jobs)))
        return
    spark = SparkSession.builder.appName(f"carepulse {args.query}").getOrCreate()
    jobs[args.query](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
