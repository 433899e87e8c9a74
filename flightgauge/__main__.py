"""Run one job over a folder of tables from the command line.

    spark-submit -m flightgauge build_models /data/flights
    python -m flightgauge top_delayed_airlines /data/flights --out /data/reports/top_airlines

Without ``--out`` the first rows are printed; with it the result is written
as parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse

from flightgauge.session import build_session
from flightgauge.plans import analytics, chain, ingestion, models, reports, upserts
from flightgauge.streaming import aggregates, ingest

_MODULES = (models, reports, ingestion, chain, upserts, analytics, aggregates, ingest)


def find_job(name: str):
    """The job function called ``name``, looked up in the job modules."""
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="flightgauge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example build_models or mart_delay_by_airline")
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as parquet (a new folder)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
