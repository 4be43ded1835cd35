"""Command line: load landed files, run the batch reports, or write a cohort view.

    python -m cohortlab load --landing DIR_OR_GLOB --store DIR [--tables DIR] [--csv]
    python -m cohortlab batch-report --store DIR [--tables DIR] --out DIR
    python -m cohortlab dashboard --store DIR [--tables DIR] --out DIR [--condition melanoma ...]

A dashboard attribute given as N/A selects subjects where it is not recorded.

`--store` is the append-only model store; `--tables` optionally names a folder
of `<table>.parquet` files the store starts from. Landed files are read as
headed CSV (`*.csv`) or Parquet.
"""

from __future__ import annotations

import argparse

from cohortlab.operators import cohort as co
from cohortlab.plans.jobs import write_batch_reports, write_dashboard
from cohortlab.plans.load import LoadOutputs, load_landed
from cohortlab.session import build_session
from cohortlab.sources.landed import read_landed, read_landed_csv
from cohortlab.sources.model import ModelStore


def _store(spark, args) -> ModelStore:
    if args.tables:
        return ModelStore.over_tables(spark, args.store, args.tables)
    return ModelStore(spark, args.store.rstrip("/"))


def _cohort(args) -> co.Cohort:
    def value(text: str | None):
        return co.MISSING if text == co.MISSING_LABEL else text

    return co.Cohort(
        projects=tuple(args.project or ()),
        condition=value(args.condition),
        treatment=value(args.treatment),
        response=value(args.response),
        sample_type=value(args.sample_type),
        time=args.time,
        sex=value(args.sex),
        min_age=None if args.any_age else args.min_age,
        max_age=None if args.any_age else args.max_age,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; the session's own when omitted")
    commands = parser.add_subparsers(dest="command", required=True)

    for name in ("load", "batch-report", "dashboard"):
        command = commands.add_parser(name)
        command.add_argument("--store", required=True)
        command.add_argument("--tables", default=None)
        if name == "load":
            command.add_argument("--landing", required=True)
            command.add_argument("--quarantine", required=True)
            command.add_argument("--csv", default=None, help="folder for headed CSV copies of the tables")
        else:
            command.add_argument("--out", required=True)
        if name == "dashboard":
            command.add_argument("--project", action="append")
            for attribute in ("condition", "treatment", "response", "sample_type", "sex"):
                command.add_argument(f"--{attribute.replace('_', '-')}", dest=attribute, default=None)
            command.add_argument("--time", type=int, default=None)
            command.add_argument("--min-age", type=int, default=co.DEFAULT_MIN_AGE)
            command.add_argument("--max-age", type=int, default=co.DEFAULT_MAX_AGE)
            command.add_argument("--any-age", action="store_true", help="drop the age bounds")
            command.add_argument("--page", type=int, default=1)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    store = _store(spark, args)
    store.ensure()
    if args.command == "load":
        landed = read_landed_csv(spark, args.landing) if args.landing.endswith(".csv") else read_landed(spark, args.landing)
        load_landed(spark, landed, store, LoadOutputs(quarantine=args.quarantine, csv_dir=args.csv))
    elif args.command == "batch-report":
        write_batch_reports(store.model(), args.out)
    else:
        write_dashboard(store.model(), _cohort(args), args.out, args.page).show(truncate=False)


if __name__ == "__main__":
    main()
