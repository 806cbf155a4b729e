"""Run one job from the command line, or start the continuous one.

    python -m logpulse <job> <tables-folder> [--out PATH] [--show N] [--as-of TIME]
    python -m logpulse start <tables-folder> --root PATH (--landing PATH | --kafka SERVERS)

``<job>`` is any job of ``logpulse.plans`` (for example ``metric_rows``,
``panel_feed``, ``stream_access_metrics``); ``--list`` prints them. The
result is written as Parquet to ``--out`` or shown on the console.

``start`` counts messages from a landing folder or a topic until it is stopped; everything it
keeps is under ``--root``, where it also resumes. The tables folder has the rules, chart series and map regions.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from logpulse.plans import counts, dashboard, export, journeys, live, quality, records, replay, store_jobs, streams, synth, traffic, visitors, visits
from logpulse.sources.messages import stream_kafka, stream_messages
from logpulse.sources.tables import read_table
from logpulse.streaming.service import keep_running

MODULES = (records, counts, quality, dashboard, store_jobs, replay, streams, export, synth, traffic, visits, visitors, live, journeys)


def start(args, parser) -> None:
    """Run the continuous job until it is stopped, or for ``--rounds`` minutes."""
    if not args.root or bool(args.landing) == bool(args.kafka):
        parser.error("start needs --root, and either --landing or --kafka")
    spark = SparkSession.builder.appName("logpulse").getOrCreate()
    messages = stream_messages(spark, args.landing) if args.landing else stream_kafka(spark, args.kafka)
    keep_running(spark, messages, *[read_table(spark, args.folder, name) for name in ("agent_rules", "series_config", "map_regions")], args.root, args.rounds)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logpulse", description="Run one logpulse job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--as-of", help="snapshot time for store and panel jobs (ISO 8601, UTC)")
    parser.add_argument("--secret-file", help="file holding the secret behind the pseudonyms of an anonymous export")
    parser.add_argument("--root", help="start: where its tables and checkpoints are")
    parser.add_argument("--landing", help="start: folder in which message files land")
    parser.add_argument("--kafka", help="start: bootstrap servers of the topic")
    parser.add_argument("--rounds", type=int, help="start: stop after so many minutes")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job == "start" and args.folder:
        start(args, parser)
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    fn = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if "secret" in inspect.signature(fn).parameters:
        if not args.secret_file:
            parser.error(f"{args.job} needs --secret-file")
        kwargs["secret"] = Path(args.secret_file).read_text().strip()
    spark = SparkSession.builder.appName(f"logpulse-{args.job}").getOrCreate()
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
