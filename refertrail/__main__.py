"""Command line for spark-submit: run a whole job or write one report.

    spark-submit --py-files refertrail.zip refertrail/__main__.py job chat --sources SRC --output OUT
        [--min-day N] [--max-day N] [--week-start monday]
    python -m refertrail job lab --sources SRC --output OUT [--min-day N] [--as-of N]
    python -m refertrail job imaging --sources SRC --output OUT [--study-day-owner]
    python -m refertrail job incremental --sources SRC --output OUT [--min-day N] [--as-of N]
    python -m refertrail job value --sources SRC --output OUT [--min-day N] [--as-of N]
    REFERTRAIL_SECRET=... python -m refertrail job pseudonyms --sources SRC --output OUT
    python -m refertrail report chat_weekly --sources SRC --output OUT/chat_weekly

``SRC`` holds the source tables as ``<table>.parquet``. A report is written
as Parquet to a folder that must not exist yet; jobs write their own folder
layout under ``OUT`` and replace only what they wrote before (see
``refertrail.plans.jobs``). The secret of pseudonyms comes from the environment, as
arguments show in process lists and event logs.
"""

from __future__ import annotations

import argparse
import inspect
import os

from refertrail import params
from refertrail.operators import imaging
from refertrail.plans import incremental, jobs, reports
from refertrail.session import build_session
from refertrail.sources.tables import Sources


def _report_names() -> list[str]:
    return sorted(
        name for name, fn in vars(reports).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == reports.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="refertrail")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a whole job")
    job.add_argument("name", choices=["chat", "lab", "imaging", "incremental", "value", "pseudonyms"])
    job.add_argument("--sources", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--min-day", type=int, default=None, help="first day number (default: that of the job's own window)")
    job.add_argument("--max-day", type=int, default=params.CHAT_WINDOW.max_day, help="chat: last day number")
    job.add_argument("--week-start", choices=[params.SUNDAY, params.MONDAY], default=params.SUNDAY, help="chat: first day of a week")
    job.add_argument("--as-of", type=int, default=None, help="last day number of the BI load (default today)")
    job.add_argument("--study-day-owner", action="store_true",
                     help="imaging: apply the report-day bound of unused referrals to the study row")
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--sources", required=True)
    rep.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"refertrail-{args.command}-{args.name}")
    load_from = params.LOAD_WINDOW.min_day if getattr(args, "min_day", None) is None else args.min_day
    if args.command == "report":
        getattr(reports, args.name)(spark, args.sources).write.mode("errorifexists").parquet(args.output)
    elif args.name == "chat":
        first = params.CHAT_WINDOW.min_day if args.min_day is None else args.min_day
        jobs.chat_referral_weekly_job(spark, args.sources, args.output, params.DayWindow(first, args.max_day), args.week_start)
    elif args.name == "lab":
        jobs.lab_referral_load_job(spark, args.sources, args.output, load_from, args.as_of)
    elif args.name == "incremental":
        incremental.incremental_referral_load_job(Sources(spark, args.sources), args.output, load_from, args.as_of).show(1000)
    elif args.name == "value":
        jobs.visit_referral_value_job(spark, args.sources, args.output, load_from, args.as_of)
    elif args.name == "pseudonyms":
        jobs.pseudonymised_sources_job(spark, args.sources, args.output, os.environ["REFERTRAIL_SECRET"])
    else:
        owner = imaging.STUDY_DAY if args.study_day_owner else imaging.REPORT_DAY
        jobs.imaging_referral_load_job(spark, args.sources, args.output, load_from, args.as_of, owner)
    spark.stop()


if __name__ == "__main__":
    main()
