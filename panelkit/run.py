"""Run one analysis from the command line and write its result as Parquet.

    python -m panelkit.run questions.year_over_year /data/panel /results/yoy

The first argument names a function ``module.function`` of :mod:`panelkit.plans` that takes a
session and a data folder. The result is written to the output folder, which must not exist
yet; nothing is collected to the driver. A CSV delivery is first stored in the data folder, which
must be new then, for the areas listed:

    python -m panelkit.run questions.year_over_year /data/new /results/yoy --csv /in/csv --areas CA TX
"""

from __future__ import annotations

import argparse
import importlib

from panelkit.session import build_session
from panelkit.sources.panel import store_csv_delivery


def resolve(name: str):
    """The plan function called ``module.function`` inside :mod:`panelkit.plans`."""
    module, _, function = name.rpartition(".")
    if not module:
        raise ValueError(f"expected module.function, got {name!r}")
    return getattr(importlib.import_module(f"panelkit.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", help="plan function, e.g. questions.year_over_year")
    parser.add_argument("data_dir", help="folder holding the panel tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--csv", help="CSV file or folder to load into the data folder first")
    parser.add_argument("--areas", nargs="+", help="codes of the areas to analyse, with --csv")
    args = parser.parse_args(argv)
    if bool(args.csv) != bool(args.areas):
        parser.error("--csv and --areas go together")
    spark = build_session(f"panelkit {args.query}")
    if args.csv:
        store_csv_delivery(spark, args.csv, args.areas, args.data_dir)
    resolve(args.query)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
