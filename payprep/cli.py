"""Command line for the batch and incremental jobs.

    python -m payprep clean-capped --files s3a://bucket/gateway --out s3a://bucket/clean
    spark-submit --py-files payprep.zip -m payprep clean-capped --files ... --out ...

Every command takes its inputs and outputs as paths (any Hadoop URI).
The session is created with adaptive execution on; cluster settings such
as ``spark.checkpoint.dir`` come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from payprep.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payprep", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def add(name: str, help_text: str, *args: str):
        cmd = sub.add_parser(name, help=help_text)
        for arg in args:
            cmd.add_argument(f"--{arg}", required=True)
        return cmd

    add("clean-capped", "clean daily files, cap each file's outliers, write Parquet by date", "files", "out")
    add("clean-trimmed", "clean all payments batches, drop their outliers, write Parquet by date", "data", "out")
    add("clean-manifest-files", "clean the daily files that the data folder's manifest names", "data", "files", "out")
    add("clean-manifest", "clean the payments batches a manifest names", "data", "out")
    add("clean-quarantine", "clean payments and write rejected rows beside the clean ones", "data", "out")
    add("trimmed-first", "scheduled job: earliest batch, first rows, trimmed", "data", "out")
    add("incremental", "clean daily files not processed before", "files", "out", "checkpoint")
    add("audit", "write the failing checks of the payments batches", "data", "out")
    add("audit-files", "write the failing checks of each delivered daily file", "files", "out")
    score = add("score-fraud", "score the payments batches from a date on, learned from those before", "data", "out")
    score.add_argument("--since", required=True, type=dt.date.fromisoformat)
    add("verify", "write the main job's output and compare it with what is read back", "data", "out")
    return parser


def main(argv: list[str] | None = None) -> None:
    from payprep.plans import fraud_jobs, jobs, scoring
    from payprep.sources import sinks
    from payprep.sources.tables import read_manifest
    from payprep.streaming import incremental

    args = _parser().parse_args(argv)
    spark = build_session(f"payprep-{args.command}")
    result: object = None
    if args.command == "clean-capped":
        result = jobs.run_clean_capped(spark, args.files, args.out)
    elif args.command == "clean-trimmed":
        result = jobs.run_clean_trimmed(spark, args.data, args.out)
    elif args.command == "clean-manifest-files":
        result = {"not_delivered": jobs.run_clean_manifest_files(spark, args.files, read_manifest(spark, args.data), args.out)}
    elif args.command == "clean-manifest":
        missing = jobs.run_clean_manifest(spark, args.data, read_manifest(spark, args.data), args.out)
        result = {"not_delivered": [r["file_name"] for r in missing.collect()]}
    elif args.command == "clean-quarantine":
        result = jobs.run_clean_with_quarantine(spark, args.data, args.out)
    elif args.command == "trimmed-first":
        result = jobs.run_trimmed_first_batch(spark, args.data, args.out)
    elif args.command == "incremental":
        result = {"rows_read": incremental.run_incremental(spark, args.files, args.out, args.checkpoint)}
    elif args.command == "audit":
        jobs.run_audit_report(spark, args.data, args.out)
    elif args.command == "audit-files":
        jobs.run_audit_files(spark, args.files, args.out)
    elif args.command == "score-fraud":
        scored = fraud_jobs.score_fraud(spark, args.data, args.since)
        sinks.write_batches(scored, args.out)
        result = {r["measure"]: {"share": r["share"], "target": r["target"]} for r in scoring.error_rates(scored).collect()}
    elif args.command == "verify":
        checks = jobs.verify_written_batches(spark, args.data, args.out)
        result = {"batches": checks.count(), "mismatched": checks.where("NOT matches").count()}
    if result is not None:
        summary = result if isinstance(result, dict) else {"batches": len(result.batches), "emptied": len(result.emptied)}
        print(json.dumps(summary, default=str))
    spark.stop()
