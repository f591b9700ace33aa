"""Command-line launcher: ``python -m clickstream <job> <dataset root> <output folder>``.

Run it with ``spark-submit`` (or plain ``python`` for local mode); the
session takes its master, memory and shared folders from the usual Spark
configuration.

Jobs:

* ``reports`` -- the nineteen workload reports as Parquet, plus a manifest;
* ``reports-text`` -- the same reports as delimited text lines;
* ``split`` -- the three split reports from one scan;
* ``load-lines`` -- validate raw log lines into loaded and quarantined rows;
* ``stream-lines`` -- the same, as a stream over a landing folder of text
  logs that keeps running (``--checkpoint`` required).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickstream.plans import loading, runs
from clickstream.sources import tables
from clickstream.streaming import jobs as streams
from clickstream.streaming import sources


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["reports", "reports-text", "split", "load-lines", "stream-lines"])
    parser.add_argument("root", help="dataset root, or the landing folder for stream-lines")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--text", action="store_true",
                        help="for reports: the tables are folders of delimited text, page_views the raw log")
    parser.add_argument("--max-files", type=int, default=1000, help="most files in one batch of a stream")
    parser.add_argument("--checkpoint", help="checkpoint folder of a stream")
    parser.add_argument("--trigger", default="1 minute", help="micro-batch interval of a stream")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickstream-{args.job}").getOrCreate()
    if args.job in ("reports", "reports-text"):
        run = runs.run_reports_on_text if args.text else runs.run_reports
        run(spark, args.root, args.output, "text" if args.job == "reports-text" else "parquet").show(truncate=False)
    elif args.job == "split":
        runs.split_reports(spark, args.root, args.output).show(truncate=False)
    elif args.job == "load-lines":
        loading.write_view_line_outcomes(tables.view_lines(spark, args.root), args.output)
    else:
        if not args.checkpoint:
            parser.error("stream-lines needs --checkpoint")
        lines = sources.folder_stream(spark, args.root, sources.LINE_SCHEMA, args.max_files, fmt="text")
        query = streams.start_view_line_load(lines, args.output, args.checkpoint,
                                             trigger={"processingTime": args.trigger})
        query.awaitTermination()


if __name__ == "__main__":
    main()
