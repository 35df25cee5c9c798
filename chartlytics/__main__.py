"""Run a chart job from the command line.

    python -m chartlytics analytics <tables folder> <output folder>
    python -m chartlytics analytics <tables folder> <output folder> --landing /data/date --chart hot-100
    spark-submit --py-files chartlytics.zip chartlytics/__main__.py mart <tables> <out>

Jobs: analytics (entries, CSV, summary, standard reports), reports (the
further reports), mart (number-one star and exports), pages (stored pages
into the archive), ingest (stream landed files into the archive; rerun to
pick up new files). With --landing, landed chart files are read from a folder
of JSON files (nested <chart>/<week>/<file>.json, or flat <date>.json with
--chart) instead of the chart_files table. The session comes from
spark-submit or the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartlytics.plans import jobs
from chartlytics.sources.landing import FLAT, NESTED, read_landing_folder, stream_landing_folder
from chartlytics.sources.tables import read_table, table_glob
from chartlytics.streaming.capture_log import read_landed_stream
from chartlytics.streaming.ingest import ingest_landed_files, publish_current


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = FLAT if args.chart else NESTED
    if args.job == "ingest":
        stream = (
            stream_landing_folder(spark, args.landing, layout, args.chart)
            if args.landing
            else read_landed_stream(spark, table_glob(args.tables, "chart_files"))
        )
        store = f"{args.out}/store"
        ingest_landed_files(stream, store, f"{args.out}/checkpoint")
        return publish_current(spark, store, read_table(spark, args.tables, "chart_archive"))
    if args.landing and args.job in ("analytics", "mart"):
        files = read_landing_folder(spark, args.landing, layout, args.chart)
        if args.job == "analytics":
            return jobs.run_chart_analytics(spark, files, args.out)["entries"]
        responses = read_table(spark, args.tables, "track_responses")
        return jobs.run_number_one_mart(spark, files, responses, args.out)["hot_ones"]
    job = {
        "analytics": jobs.chart_analytics_job,
        "reports": jobs.extended_reports,
        "mart": jobs.number_one_mart_job,
        "pages": jobs.chart_page_ingest_job,
    }[args.job]
    return job(spark, args.tables, args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartlytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["analytics", "reports", "mart", "pages", "ingest"])
    parser.add_argument("tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("out", help="folder for the job's outputs")
    parser.add_argument("--landing", help="read landed chart files from this folder of JSON files")
    parser.add_argument("--chart", help="chart name of a flat landing folder of <date>.json files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"chartlytics-{args.job}").getOrCreate()
    print(f"{args.job}: {run(spark, args).count()} rows")


if __name__ == "__main__":
    main()
