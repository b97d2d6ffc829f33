"""Command-line runner: run one job over an extract folder and write or show its result.

    spark-submit erpmeld/cli.py process_order --root s3a://landing/erp --output s3a://out/po
    python -m erpmeld local_material --root ./extracts --show 20
    python -m erpmeld publish_all --root ./extracts --option output_root=./products
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from erpmeld.jobs import changes, materials, orders, production, products, quality, reports, streams
from erpmeld.session import build_session

JOB_MODULES = (materials, orders, production, products, quality, reports, changes, streams)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, root)`` job of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="erpmeld", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet extracts")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="keyword argument for the job, e.g. output_root=s3a://products/erp",
    )
    args = parser.parse_args(argv)
    options = dict(item.split("=", 1) for item in args.option)
    for name, parameter in inspect.signature(jobs[args.job]).parameters.items():
        if name in options and any(kind in str(parameter.annotation) for kind in ("Sequence", "list")):
            options[name] = options[name].split(",")
        elif name in options and "int" in str(parameter.annotation):
            options[name] = int(options[name])

    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.root, **options)
    if isinstance(result, str):  # the job has written its output itself
        print(result)
        return
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
