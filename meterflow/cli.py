"""Command line for the named queries.

    python -m meterflow.cli list
    python -m meterflow.cli run window_average --tables /data/meter-tables --output /out/wa

``run`` evaluates one query over a folder of stored tables and writes its result as
Parquet (or CSV with ``--format csv``), replacing earlier output. Queries are found by
name among the public functions of ``meterflow.plans`` and ``meterflow.streaming``
that take ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["meterflow.plans.windows", "meterflow.plans.feeds", "meterflow.plans.lateness",
                "meterflow.plans.exports", "meterflow.plans.prepare", "meterflow.plans.results",
                "meterflow.plans.devices", "meterflow.plans.transport", "meterflow.plans.models",
                "meterflow.plans.reconcile", "meterflow.streaming.runs", "meterflow.streaming.scenarios"]


def named_queries() -> dict:
    """Every public function ``f(spark, tables_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the query names")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", required=True)
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from meterflow.session import build_session

    spark = build_session(app_name=f"meterflow-{args.name}")
    result = queries[args.name](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
