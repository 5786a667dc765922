"""Command line: run the whole study, or one query, on a folder of source tables.

    python -m cohortlens study --tables /data/icu [--preset literal|corrected]
    python -m cohortlens query labeled_features --tables /data/icu --out /data/out/features

The session comes from the environment (spark-submit settings or defaults); query results
are written as Parquet to a new folder given by --out, or shown when --out is absent.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cohortlens.config import PRESETS
from cohortlens.plans import jobs, queries


def _query_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens")
    sub = parser.add_subparsers(dest="command", required=True)
    study = sub.add_parser("study", help="raw tables to the held-out area under the ROC curve")
    study.add_argument("--tables", required=True)
    study.add_argument("--preset", choices=sorted(PRESETS), default="corrected")
    query = sub.add_parser("query", help="run one query")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--tables", required=True)
    query.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cohortlens").getOrCreate()
    if args.command == "study":
        jobs.risk_study(spark, args.tables, PRESETS[args.preset])
        return
    df = getattr(queries, args.name)(spark, args.tables)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
