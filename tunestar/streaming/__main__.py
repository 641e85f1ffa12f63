"""Command line for the streaming jobs.

    python -m tunestar.streaming fact --logs /data/incoming --tables /data/tables \
        --target /data/songplays --checkpoint /data/checkpoints/songplays
    python -m tunestar.streaming users --logs /data/incoming --target /data/users --checkpoint ...
    python -m tunestar.streaming daily --logs /data/incoming --target /data/daily --checkpoint ...

By default every file present is processed and the command returns (run it on a schedule); with
``--continuous`` the query keeps running and picks up files as they arrive.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tunestar.plans.inputs import load_catalog
from tunestar.streaming import log_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunestar.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=("fact", "users", "daily"))
    parser.add_argument("--logs", required=True, help="folder where log files arrive")
    parser.add_argument("--target", required=True, help="output folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    parser.add_argument("--tables", help="tables folder holding song_catalog (fact job)")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tunestar stream {args.job}").getOrCreate()
    common = dict(files_per_batch=args.files_per_batch, available_now=not args.continuous)
    if args.job == "fact":
        if not args.tables:
            parser.error("the fact job needs --tables for the song catalog")
        query = log_stream.incremental_fact_load(
            spark, args.logs, load_catalog(spark, args.tables), args.target, args.checkpoint, **common
        )
    elif args.job == "users":
        query = log_stream.users_stream_upsert(spark, args.logs, args.target, args.checkpoint, **common)
    else:
        query = log_stream.daily_play_counts_stream(spark, args.logs, args.target, args.checkpoint, **common)
    if args.continuous:
        query.awaitTermination()


if __name__ == "__main__":
    main()
