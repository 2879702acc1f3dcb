"""Commands: ``python -m shelfwise ingest`` loads delivered CSV files into the raw table."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from shelfwise import schemas
from shelfwise.plans import ingest
from shelfwise.session import build_session


def parser() -> argparse.ArgumentParser:
    commands = argparse.ArgumentParser(prog="shelfwise", description=__doc__)
    load = commands.add_subparsers(dest="command", required=True).add_parser(
        "ingest", help="profile, clean, check and load CSV files")
    load.add_argument("--csv", required=True, help="a headed CSV file or a folder of them")
    load.add_argument("--table", required=True, help="folder of the raw table")
    load.add_argument("--replace-table", action="store_true",
                      help="replace the table instead of appending to it")
    load.add_argument("--filter-column", choices=schemas.SALE_COLUMNS, type=str.lower,
                      help="load only rows whose cleaned value in this column ...")
    load.add_argument("--filter-value", help="... equals this one")
    load.add_argument("--multiline", action="store_true",
                      help="fields may hold line breaks; each file is then read by one task")
    return commands


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and print its report as JSON; 1 if the batch was refused."""
    asked = parser().parse_args(arguments)
    report = ingest.ingest_csv(build_session(), asked.csv, asked.table, asked.replace_table,
                               asked.filter_column, asked.filter_value, asked.multiline)
    print(json.dumps(report))
    return 0 if report["accepted"] else 1


if __name__ == "__main__":
    raise SystemExit(main())
