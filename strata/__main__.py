"""Command line: run a warehouse job, or keep layers current from a landing folder.

    python -m strata list
    python -m strata run JOB TABLES_DIR OUTPUT_DIR
    python -m strata stream LANDING_DIR STATE_DIR [--outputs serving,dws,ads] [--trigger "30 seconds"]
    python -m strata topics LANDING_DIR STATE_DIR [--trigger "30 seconds"]

``run`` writes the job's result as Parquet to OUTPUT_DIR, which must not
exist yet.  ``stream`` and ``topics`` run until stopped; started again with the
same STATE_DIR they resume from the checkpoint.  Without ``--trigger`` they
process what has landed and stop.
"""

from __future__ import annotations

import argparse
import inspect

from strata.plans import changelog_jobs, customer_jobs, history_jobs, layered_jobs, restore_jobs, serving_jobs, stream_jobs, topic_jobs, unified_jobs
from strata.session import build_session

MODULES = [changelog_jobs, topic_jobs, restore_jobs, layered_jobs, unified_jobs, serving_jobs, history_jobs, customer_jobs, stream_jobs]


def jobs() -> dict:
    """Public job functions of the plan modules: ``(spark, tables_dir) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    stream = sub.add_parser("stream", help="keep layers current from change-log files")
    stream.add_argument("landing_dir")
    stream.add_argument("state_dir")
    stream.add_argument("--outputs", default="serving")
    stream.add_argument("--trigger", default=None)
    topics = sub.add_parser("topics", help="keep the serving table current from raw topic files")
    topics.add_argument("landing_dir")
    topics.add_argument("state_dir")
    topics.add_argument("--trigger", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return
    spark = build_session("strata")
    if args.command == "run":
        jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    elif args.command == "stream":
        m = stream_jobs.run_stream(spark, args.landing_dir, args.state_dir, set(args.outputs.split(",")),
                                   trigger=args.trigger)
        if args.trigger:
            m.query.awaitTermination()
    else:
        m = stream_jobs.run_topic_stream(spark, args.landing_dir, args.state_dir, trigger=args.trigger)
        if args.trigger:
            m.query.awaitTermination()


if __name__ == "__main__":
    main()
