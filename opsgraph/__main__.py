"""Command line: run one of the batch jobs over a folder of exports.

    python -m opsgraph ops-report    --tables DIR --out DIR
    python -m opsgraph ops-report    --csv DIR    --out DIR
    python -m opsgraph clean-exports --csv DIR    --out DIR
    python -m opsgraph rebuild-graph --tables DIR --graph DIR
    python -m opsgraph refresh-graph --tables DIR --graph DIR --new-graph DIR

Prints the job's count table. With spark-submit the master comes from the submit
command; --master sets it when run directly.
"""

from __future__ import annotations

import argparse

from opsgraph.plans import jobs
from opsgraph.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="opsgraph")
    parser.add_argument("--master", default=None)
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("ops-report")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of Parquet exports")
    source.add_argument("--csv", help="folder of headed CSV exports")
    report.add_argument("--out", required=True)
    exports = commands.add_parser("clean-exports")
    exports.add_argument("--csv", required=True)
    exports.add_argument("--out", required=True)
    rebuild = commands.add_parser("rebuild-graph")
    rebuild.add_argument("--tables", required=True)
    rebuild.add_argument("--graph", required=True)
    refresh = commands.add_parser("refresh-graph")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--graph", required=True)
    refresh.add_argument("--new-graph", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "ops-report" and args.csv:
        result = jobs.csv_report_job(spark, args.csv, args.out)
    elif args.command == "ops-report":
        result = jobs.ops_report_job(spark, args.tables, args.out)
    elif args.command == "clean-exports":
        result = jobs.export_cleaning_job(spark, args.csv, args.out)
    elif args.command == "rebuild-graph":
        result = jobs.graph_rebuild_job(spark, args.tables, args.graph)
    else:
        result = jobs.graph_refresh_job(spark, args.tables, args.graph, args.new_graph)
    result.orderBy(result.columns[0], result.columns[1]).show(100, truncate=False)


if __name__ == "__main__":
    main()
