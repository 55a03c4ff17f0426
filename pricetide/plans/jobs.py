"""Single entry point for the three production jobs and the manual maintenance jobs."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pricetide.plans.change_archive import archive_changes
from pricetide.plans.load_rules import DEFAULT_RULES, FAILED, LoadRules
from pricetide.plans.price_load import load_folder
from pricetide.plans.rate_load import refresh_currencies_and_rates
from pricetide.plans.response_ingest import ResponseStore
from pricetide.plans.rollback import roll_back
from pricetide.plans.snapshot_restore import restore_snapshots
from pricetide.plans.views import publish_view, publish_wide_view
from pricetide.schemas import NOK
from pricetide.session import run_concurrently
from pricetide.sources.change_files import ChangeFolder
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import create_small_dataframe
from pricetide.sources.warehouse import Warehouse

JOBS = ("currencies", "batch", "view", "all", "archive", "restore", "rollback")
JOB_OUTCOMES = "job_outcomes"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Input locations and processing options for the jobs.

    responses:      dataset directory containing the two landed response tables.
    response_files: directory of landed JSON response files; an alternative to ``responses``.
    changes:        directory of CSV change files.
    files:          change files to load, in order; if empty, all files are loaded in name order.
    parts:          whether a change file may also be a subdirectory of part files.
    snapshots:      currency and rate CSV snapshots to restore.
    undo_from:      first change file to roll back.
    """

    responses: str | None = None
    changes: str | None = None
    files: Sequence[str] = ()
    parts: bool = False
    response_files: str | None = None
    snapshots: Sequence[str] = ()
    undo_from: str | None = None
    rules: LoadRules = DEFAULT_RULES
    target: str = NOK

    def check(self, job: str) -> None:
        if job not in JOBS:
            raise ValueError(f"job must be one of {JOBS}, not {job!r}")
        if job in ("currencies", "all") and bool(self.responses) == bool(
            self.response_files
        ):
            raise ValueError("the currencies job needs one folder of responses")
        if job in ("batch", "all", "archive") and not self.changes:
            raise ValueError(f"the job {job!r} needs the folder of changes")
        if job == "restore" and len(self.snapshots) != 2:
            raise ValueError("the restore job needs the two snapshots")
        if job == "rollback" and not self.undo_from:
            raise ValueError("the rollback job needs the first file to undo")


@dataclass(frozen=True)
class JobOutcome:
    """A job's result. ``status`` is 'ok', 'partial' (a run or file was rejected) or 'error'."""

    job: str
    status: str
    detail: str


def run_jobs(
    warehouse: Warehouse, settings: JobSettings, job: str = "all"
) -> list[JobOutcome]:
    """Run one job or all three production jobs, and report each outcome.

    The two loads share no tables and run concurrently; views are published last. A failed job
    does not block the others, which run against whatever data was committed.
    """
    settings.check(job)

    def run_job(
        name: str, job_fn: Callable[[Warehouse, JobSettings], tuple[bool, str]]
    ) -> JobOutcome:
        try:
            is_ok, detail = job_fn(warehouse, settings)
        except Exception as error:
            logger.exception("the %s job failed", name)
            return JobOutcome(
                name, "error", f"{type(error).__name__}: {error}".splitlines()[0]
            )
        return JobOutcome(name, "ok" if is_ok else "partial", detail)

    outcomes = []
    manual_jobs = {
        "archive": _run_archive_job,
        "restore": _run_restore_job,
        "rollback": _run_rollback_job,
    }
    if job in manual_jobs:
        outcomes.append(run_job(job, manual_jobs[job]))
    for stage in (
        {"currencies": _run_currencies_job, "batch": _batch},
        {"view": _run_view_job},
    ):
        selected_jobs = [
            partial(run_job, name, stage[name])
            for name in stage
            if job in (name, "all")
        ]
        outcomes += run_concurrently(warehouse.spark, *selected_jobs)
    schema = "job string, status string, detail string"
    report = create_small_dataframe(warehouse.spark, schema, map(asdict, outcomes))
    warehouse.report(JOB_OUTCOMES, report.coalesce(1))
    return outcomes


def _run_currencies_job(
    warehouse: Warehouse, settings: JobSettings
) -> tuple[bool, str]:
    file_results = {}
    if settings.response_files:
        store = ResponseStore(warehouse)
        file_results = store.ingest(settings.response_files)
        responses = store.lists.read().drop("delivery"), store.rates.read().drop(
            "delivery"
        )
    else:
        dataset = Dataset(warehouse.spark, settings.responses)
        responses = dataset.currency_responses, dataset.rate_responses
    outcomes = refresh_currencies_and_rates(warehouse, *responses)
    run_count, currency_failures, rate_failures = outcomes.agg(
        F.count("*"),
        count_if(col("currency_status") == "failed"),
        count_if(~col("rate_status").isin("applied", "empty")),
    ).first()
    detail = f"{run_count} runs, {currency_failures} failed currency loads, {rate_failures} failed rate loads"
    return not (
        currency_failures or rate_failures or _format_errors(file_results)
    ), "; ".join([detail, *_format_errors(file_results)])


def _batch(warehouse: Warehouse, settings: JobSettings) -> tuple[bool, str]:
    evaluated = load_folder(
        warehouse, settings.changes, settings.files, settings.rules, settings.parts
    )
    status_counts = Counter(outcome.status for outcome in evaluated.outcomes)
    details = [
        ", ".join(f"{count} {status}" for status, count in status_counts.items())
        or "no files"
    ]
    details += [
        f"{outcome.file_name}: {outcome.reason}" for outcome in evaluated.having(FAILED)
    ]
    return FAILED not in status_counts, "; ".join(details)


def _run_view_job(warehouse: Warehouse, settings: JobSettings) -> tuple[bool, str]:
    views = publish_view(warehouse, settings.target), publish_wide_view(
        warehouse, settings.target
    )
    return True, ", ".join(views)


def _run_archive_job(warehouse: Warehouse, settings: JobSettings) -> tuple[bool, str]:
    folder = ChangeFolder(warehouse.spark, settings.changes, settings.parts)
    file_results = archive_changes(warehouse, folder)
    return not _format_errors(file_results), "; ".join(
        [f"{len(file_results)} new files", *_format_errors(file_results)]
    )


def _run_restore_job(warehouse: Warehouse, settings: JobSettings) -> tuple[bool, str]:
    rejected = restore_snapshots(warehouse, *settings.snapshots).select(
        "source", "reason"
    )
    errors = _format_errors(dict(rejected.collect()))
    return not errors, "; ".join(errors) or "both snapshots loaded"


def _run_rollback_job(warehouse: Warehouse, settings: JobSettings) -> tuple[bool, str]:
    return True, f"{roll_back(warehouse, settings.undo_from).count()} items set back"


def _format_errors(reasons: Mapping[str, str | None]) -> list[str]:
    return [f"{name}: {reason}" for name, reason in reasons.items() if reason]
