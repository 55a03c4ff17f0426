"""Command line: ``python -m pricetide --warehouse DIR [--job currencies|batch|view|all] ...``."""

import argparse
import sys
from collections.abc import Sequence

from pricetide.plans.jobs import JOBS, JobSettings, run_jobs
from pricetide.plans.load_rules import WatermarkPolicy, LoadRules, BadDataPolicy
from pricetide.plans.starting_data import STARTING_DATA_VIOLATIONS, start_from
from pricetide.schemas import NOK
from pricetide.session import build_session
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse

EXIT_CODES = {"error": 1, "partial": 3}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide",
        description="Refresh exchange rates, load price changes and publish converted prices.",
        epilog="Exits with 1 if a job broke, and with 3 if a job refused some run or file.",
    )
    add_argument = parser.add_argument
    add_argument(
        "--warehouse",
        required=True,
        help="folder of the stored tables; created if absent",
    )
    add_argument("--job", choices=JOBS, default="all")
    add_argument(
        "--responses",
        help="folder with currency_responses.parquet and rate_responses.parquet",
    )
    add_argument(
        "--response-files",
        help="folder of responses as JSON files, instead of --responses",
    )
    add_argument("--changes", help="folder of CSV change files")
    add_argument(
        "--files",
        nargs="*",
        default=(),
        help="load only these change files, in this order",
    )
    add_argument(
        "--start-from",
        help="folder of Parquet tables that absent stored tables start from",
    )
    add_argument("--database", help="catalog database of the views")
    add_argument("--target", default=NOK, help="currency of the views")
    add_argument(
        "--on-bad-data",
        type=BadDataPolicy,
        choices=BadDataPolicy,
        default=BadDataPolicy.STOP,
    )
    add_argument(
        "--advance-on",
        type=WatermarkPolicy,
        choices=WatermarkPolicy,
        default=WatermarkPolicy.ALL_ROWS,
    )
    add_argument(
        "--audit",
        action="store_true",
        help="also store the change feed and the dropped rows",
    )
    add_argument(
        "--undoable",
        action="store_true",
        help="keep replaced rows, to allow a rollback",
    )
    add_argument(
        "--undo-from",
        metavar="FILE",
        help="the first change file that the rollback undoes",
    )
    add_argument(
        "--parts",
        action="store_true",
        help="also read subfolders file_name=<name> of parts",
    )
    add_argument(
        "--snapshots",
        nargs=2,
        default=(),
        help="the currency and rate CSV files to restore",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    settings = JobSettings(
        responses=args.responses,
        changes=args.changes,
        files=args.files,
        parts=args.parts,
        response_files=args.response_files,
        snapshots=args.snapshots,
        undo_from=args.undo_from,
        rules=LoadRules(args.on_bad_data, args.advance_on, args.audit, args.undoable),
        target=args.target,
    )
    try:
        settings.check(args.job)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse, args.database)
    n_violations = (
        args.start_from
        and start_from(warehouse, Dataset(spark, args.start_from)).count()
    )
    if n_violations:
        print(
            f"starting data refused: {n_violations} faults, listed in reports/{STARTING_DATA_VIOLATIONS}"
        )
        return EXIT_CODES["partial"]
    results = run_jobs(warehouse, settings, args.job)
    for result in results:
        print(f"{result.job}: {result.status} ({result.detail})")
    return min((EXIT_CODES[r.status] for r in results if r.status != "ok"), default=0)


if __name__ == "__main__":
    sys.exit(main())
