"""Command line: run the jobs with ``spark-submit`` or ``python -m leadmill.cli``.

Examples::

    spark-submit --py-files leadmill.zip leadmill/cli.py qualify \\
        --tables /data/tables --out /shared/leads/run1
    python -m leadmill.cli export --tables /data/tables --file /shared/exports/contacts
    python -m leadmill.cli stats --tables /data/tables
    python -m leadmill.cli integrity --tables /data/tables --out /shared/quality/nightly
    python -m leadmill.cli stream-qualify --landing /in --tables /data/tables \\
        --out /shared/leads/stream --checkpoint /shared/checkpoints/qualify
"""

from __future__ import annotations

import argparse
import datetime as dt

from leadmill.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadmill")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("qualify", help="batch qualification of all submissions")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--run-id", default="batch-0")
    q.add_argument("--threshold", type=int, default=70)
    q.add_argument("--reject-catch-all", action="store_true")

    e = sub.add_parser("export", help="write the ranked CRM contact file")
    e.add_argument("--tables", required=True)
    e.add_argument("--runs", help="output folder of qualify, whose leads are exported too")
    e.add_argument("--file", required=True)
    e.add_argument("--part-files", action="store_true", help="ordered part files instead of one file")
    e.add_argument("--dated-root", help="also write the list under <root>/export_date=YYYYMMDD")

    s = sub.add_parser("stats", help="print the lead statistics")
    s.add_argument("--tables", required=True)
    s.add_argument("--runs", help="output folder of qualify, whose leads are counted too")
    s.add_argument("--by-sector", action="store_true")

    i = sub.add_parser("integrity", help="nightly data-quality report")
    i.add_argument("--tables", required=True)
    i.add_argument("--out", required=True)

    st = sub.add_parser("stream-qualify", help="qualify submissions as files land")
    st.add_argument("--landing", required=True)
    st.add_argument("--tables", required=True, help="folder with the recorded response tables")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--trigger", default="30 seconds")

    args = parser.parse_args(argv)
    spark = build_session(f"leadmill-{args.command}")

    if args.command == "qualify":
        from leadmill.plans.qualify_job import RunSettings, run_batch
        settings = RunSettings(run_id=args.run_id, as_of=dt.datetime.now().replace(microsecond=0),
                               threshold=args.threshold, reject_catch_all=args.reject_catch_all)
        run = run_batch(spark, args.tables, args.out, settings)
        run.outcomes().groupBy("status").count().show()
    elif args.command == "export":
        from leadmill.operators import contacts as C
        from leadmill.sources.contacts_csv import write_contacts_csv, write_dated_export
        from leadmill.sources.tables import Tables
        t = Tables(spark, args.tables, args.runs)
        ranked = C.ranked_contacts(t.leads, t.scores, t.validations)
        print(f"{write_contacts_csv(ranked, args.file, single_file=not args.part_files)} contacts written")
        if args.dated_root:
            write_dated_export(ranked, args.dated_root, dt.date.today())
    elif args.command == "stats":
        from leadmill.plans import reporting
        (reporting.stats_by_sector if args.by_sector else reporting.lead_stats)(
            spark, args.tables, args.runs).show()
    elif args.command == "integrity":
        from leadmill.plans.quality import integrity_report
        integrity_report(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "stream-qualify":
        from leadmill.sources.tables import Tables
        from leadmill.streaming.qualify_stream import start_qualify_stream
        query = start_qualify_stream(spark, args.landing, Tables(spark, args.tables), args.out,
                                     args.checkpoint,
                                     available_now=False, processing_time=args.trigger)
        query.awaitTermination()


if __name__ == "__main__":
    main()
