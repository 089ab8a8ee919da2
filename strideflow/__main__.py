"""Command line: run a named query over stored tables and write the result as parquet.

    python -m strideflow list
    python -m strideflow run QUERY --tables DIR --out PATH [--master local[8]]
    python -m strideflow job NAME --tables DIR --out PATH
    python -m strideflow remove DOMAIN --tables DIR --out DIR
    python -m strideflow replay --out DIR
    python -m strideflow feeds (--brokers HOST:PORT | --tables DIR) --out DIR

``feeds`` starts the three live feeds and runs until it is stopped or one fails;
over stored tables it ends when all is processed. Its checkpoints lie under --out,
and a new start goes on from there.

``remove`` writes the raw tables without the customers whose email has the domain.
``replay`` repairs and loads rejected records of the tables that clean_load keeps in DIR.

Jobs: change_log_dedup, change_log_quarantine, risk_quarantine,
valid_risk_events, step_events_dedup, step_quarantine, profile_history,
clean_load, weekly_profiles, merge_profiles, merge_risk.
"""

from __future__ import annotations

import argparse
import sys

from strideflow.catalog import QUERIES
from strideflow.config import build_session
from strideflow.plans import jobs, loads, profile_loads, removals, replays
from strideflow.sources import tables
from strideflow.streaming import supervised

JOBS = {
    "change_log_dedup": jobs.write_change_log_dedup,
    "change_log_quarantine": jobs.write_change_log_quarantine,
    "risk_quarantine": jobs.write_risk_quarantine,
    "valid_risk_events": jobs.write_valid_risk_events,
    "step_events_dedup": jobs.write_step_events_dedup,
    "step_quarantine": jobs.write_step_quarantine,
    "profile_history": jobs.write_profile_history,
    "clean_load": loads.load_clean_tables,
    "weekly_profiles": profile_loads.load_change_log,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strideflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for name in ("run", "job"):
        p = sub.add_parser(name)
        p.add_argument("name")
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True)
        p.add_argument("--master", default=None)
    p = sub.add_parser("remove")
    p.add_argument("domain")
    p.add_argument("--tables", required=True, help="folder holding the raw tables")
    p.add_argument("--out", required=True, help="a new folder")
    p.add_argument("--master", default=None)
    p = sub.add_parser("replay")
    p.add_argument("--out", required=True, help="folder of the clean tables")
    p.add_argument("--master", default=None)
    p = sub.add_parser("feeds")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers of the live topics")
    source.add_argument("--tables", help="folder holding the stored topics")
    p.add_argument("--out", required=True)
    p.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        print("\n".join(f"job {j}" for j in sorted(JOBS) + ["merge_profiles", "merge_risk"]))
        return 0
    spark = build_session(args.master or "local[*]")
    if args.command == "feeds":
        if args.brokers:
            supervised.run_live(spark, args.brokers, args.out)
        else:
            supervised.run_stored(spark, args.tables, args.out)
    elif args.command == "remove":
        removals.remove_domain(spark, args.tables, args.out, args.domain).show()
    elif args.command == "replay":
        replays.replay_quarantine(spark, args.out)
    elif args.command == "run":
        QUERIES[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.name == "merge_profiles":
        jobs.merge_profile_records(spark, tables.change_log(spark, args.tables), args.out)
    elif args.name == "merge_risk":
        jobs.merge_risk_records(spark, tables.risk_feed(spark, args.tables), args.out)
    else:
        JOBS[args.name](spark, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
