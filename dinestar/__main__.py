"""Command line: run a job by name, or keep the staged-file stream running.

    python -m dinestar list
    python -m dinestar run JOB TABLES_DIR [--show N] [--output PATH]
    python -m dinestar stream TABLES_DIR --every "1 minute"
    python -m dinestar stream-csv LANDING_DIR STATE_DIR --every "1 minute"

``run`` prints up to ``--show`` rows of the job's answer and, with
``--output``, writes the whole answer as Parquet.  ``stream`` starts the
continuous ingestion of ``TABLES_DIR/listing_drops`` files and runs until
stopped; a restart resumes from its checkpoint.  ``stream-csv`` does the
same for staged CSV files landing in ``LANDING_DIR`` (searched recursively),
keeping its state in ``STATE_DIR``.
"""

from __future__ import annotations

import argparse

from dinestar.jobs import catalogue
from dinestar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dinestar")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list")
    run = commands.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    stream = commands.add_parser("stream")
    stream.add_argument("tables_dir")
    stream.add_argument("--every", default="1 minute")
    stream_csv = commands.add_parser("stream-csv")
    stream_csv.add_argument("landing_dir")
    stream_csv.add_argument("state_dir")
    stream_csv.add_argument("--every", default="1 minute")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return
    spark = build_session()
    if args.command == "run":
        result = jobs[args.job](spark, args.tables_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        result.show(args.show, truncate=False)
    elif args.command == "stream":
        from dinestar.plans.staging import drop_ingest
        ingest = drop_ingest(spark, args.tables_dir, run=False, keep_totals=True)
        ingest.start(processing_time=args.every).awaitTermination()
    else:
        from dinestar.streaming import DropIngest
        ingest = DropIngest(spark, args.landing_dir, args.state_dir, csv_files=True, keep_totals=True)
        ingest.start(processing_time=args.every).awaitTermination()


if __name__ == "__main__":
    main()
