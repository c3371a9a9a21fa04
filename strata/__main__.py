"""Command-line runner for the jobs and queries.

Examples (``spark-submit`` or plain ``python -m`` with a local Spark)::

    python -m strata accidents --source /raw --out /lake/accidents
    python -m strata accidents --csv-dir /delivered --out /lake/accidents
    python -m strata property --csv-dir /delivered --out /lake/property
    python -m strata taxi --source /raw --out /lake/taxi
    python -m strata query severity_by_weather --source /raw --write /lake/gold/severity

``--source`` is a folder holding the raw tables as ``<name>.parquet``;
``--csv-dir`` a folder holding the delivered files, with headers: accidents as
``<name>.csv`` separated by ``;``, property sales as Latin-1 ``mutations*.csv.gz``
separated by ``|``, films as ``ratings.csv`` and ``movies.csv`` separated by commas.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import accidents, films, places, property_sales, taxi
from strata.sources import dataset_load, read_table
from strata.specs import ACCIDENT_TABLES, MOVIES, MUTATIONS, RATINGS, TRIPS, ZONES
from strata.workspace import temporary_tables

JOBS = ("accidents", "taxi", "property", "films")


def _query_functions() -> dict:
    found = {}
    for module in (accidents, taxi, property_sales, films, places):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "source_dir")
                and code.co_argcount - len(fn.__defaults__ or ()) == 2
            ):
                found[name] = fn
    return found


def run_job(spark: SparkSession, job: str, source: str | None, csv_dir: str | None, out: str):
    if job == "accidents":
        specs = {s.name: s for s in ACCIDENT_TABLES}
        if csv_dir:
            tables = dataset_load(spark, {n: f"{csv_dir.rstrip('/')}/{n}.csv" for n in specs}, specs)
        else:
            tables = {n: read_table(spark, source, n, s.schema) for n, s in specs.items()}
        return accidents.bronze_to_gold(tables, out)
    if job == "taxi":
        return taxi.bronze_to_gold(
            read_table(spark, source, "trips", TRIPS.schema), read_table(spark, source, "zones", ZONES.schema), out
        )
    if job == "property" and csv_dir:
        return property_sales.bronze_to_gold(property_sales.load_delivered(spark, f"{csv_dir}/mutations*.csv.gz"), out)
    if job == "films" and csv_dir:
        return films.bronze_to_gold(*films.load_delivered(spark, csv_dir), out)
    if job == "property":
        return property_sales.bronze_to_gold(read_table(spark, source, "mutations", MUTATIONS.schema), out)
    return films.bronze_to_gold(
        read_table(spark, source, "ratings", RATINGS.schema), read_table(spark, source, "movies", MOVIES.schema), out
    )


def main(argv: list[str] | None = None) -> int:
    queries = _query_functions()
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for job in JOBS:
        p = sub.add_parser(job, help=f"run the whole {job} job: silver layer and gold results")
        p.add_argument("--source", help="folder of raw <name>.parquet tables")
        if job != "taxi":
            p.add_argument("--csv-dir", help="folder of delivered files instead of --source")
        p.add_argument("--out", required=True, help="folder receiving silver/ and gold/")
    q = sub.add_parser("query", help="run one query and show or store its result")
    q.add_argument("name", choices=sorted(queries))
    q.add_argument("--source", required=True, help="folder of raw <name>.parquet tables")
    q.add_argument("--write", help="store the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "query":
        with temporary_tables(spark):
            df = queries[args.name](spark, args.source)
            if args.write:
                df.write.mode("overwrite").parquet(args.write)
            else:
                df.show(50, truncate=False)
        return 0
    csv_dir = getattr(args, "csv_dir", None)
    if not args.source and not csv_dir:
        parser.error("give --source (or --csv-dir, except for taxi)")
    with temporary_tables(spark):
        run_job(spark, args.command, args.source, csv_dir, args.out.rstrip("/")).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
