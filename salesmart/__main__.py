"""Command line: python -m salesmart <command> (or through spark-submit).

  list                                  the queries and what they answer
  query NAME --sources DIR --out DIR    run one query and write its result as Parquet
  load --sources DIR [--warehouse DIR]  check the sources and write them as typed tables
  star --sources DIR [--warehouse DIR]  build the dimensions and the sales fact
  report --sources DIR [--warehouse DIR]  answer the fifteen business questions
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Sales analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--sources", required=True)
    q.add_argument("--out", required=True)
    for name in ("load", "star", "report"):
        p = sub.add_parser(name)
        p.add_argument("--sources", required=True)
        p.add_argument("--warehouse")
    args = parser.parse_args(argv)

    from salesmart.queries import all_queries

    if args.command == "list":
        for name, fn in sorted(all_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession

    from salesmart import jobs
    from salesmart.sinks import Warehouse

    spark = (SparkSession.builder.appName(f"salesmart-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "query":
        queries = all_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; see 'list'")
        queries[args.name](spark, args.sources).write.mode("errorifexists").parquet(args.out)
        return 0
    warehouse = Warehouse(spark, args.warehouse)
    job = {"load": jobs.load_sources, "star": jobs.build_star_schema, "report": jobs.sales_questions_report}
    for row in job[args.command](spark, args.sources, warehouse).collect():
        print(f"{row.table_name}\t{row.row_count}")
    print(f"written under {warehouse.root} as run {warehouse.run_id}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
