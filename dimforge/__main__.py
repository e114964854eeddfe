"""Command line: ``python -m dimforge <command> ...``.

    load SOURCE [--namespace N] [--mode append|overwrite] [--strict] [--run-id ID]
        Build the rental star from the source folder and load it, checked,
        into the catalog namespace; prints one line per table.
    run JOB SOURCE --out PATH [--format parquet]
        Run one job of ``dimforge.jobs`` and write its result.
    list-schemas
        Print the catalog's namespaces.
    drop-schema NAME
        Drop a namespace and its tables (protected names are refused).

The session is created with ``recommended_settings``; cluster settings such as
``spark.checkpoint.dir`` come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dimforge import jobs
from dimforge.conf import recommended_settings
from dimforge.plans import load
from dimforge.sources import catalog
from dimforge.sources.files import SourceFolder


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m dimforge")
    sub = p.add_subparsers(dest="command", required=True)
    ld = sub.add_parser("load", help="build and load the rental star")
    ld.add_argument("source")
    ld.add_argument("--namespace", default="warehouse")
    ld.add_argument("--mode", choices=[load.APPEND, load.OVERWRITE], default=load.APPEND)
    ld.add_argument("--strict", action="store_true", help="enforce the fact's foreign keys")
    ld.add_argument("--run-id", default=None, help="make the run restartable under this id")
    ld.add_argument("--location", default=None, help="folder for a new namespace")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(jobs.__all__))
    run.add_argument("source")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    sub.add_parser("list-schemas", help="print the catalog's namespaces")
    drop = sub.add_parser("drop-schema", help="drop a namespace and its tables")
    drop.add_argument("name")
    return p


def session() -> SparkSession:
    builder = SparkSession.builder.appName("dimforge")
    for k, v in recommended_settings().items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or session()
    if args.command == "load":
        report = load.load_star(spark, SourceFolder(spark, args.source), args.namespace,
                                mode=args.mode, enforce_foreign_keys=args.strict,
                                run_id=args.run_id, location=args.location)
        for o in report.outcomes:
            print(f"{o.table_name}\tbuilt={o.rows_built}\tbad={o.bad_rows}\t"
                  f"written={o.written}\trows={o.rows_in_target}")
        return 0 if all(o.bad_rows == 0 for o in report.outcomes) else 1
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.source)
        df.write.mode("errorifexists").format(args.format).save(args.out)
        return 0
    if args.command == "list-schemas":
        for r in catalog.list_schemas(spark).collect():
            print(r.namespace)
        return 0
    if args.command == "drop-schema":
        catalog.drop_schema(spark, args.name)
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
