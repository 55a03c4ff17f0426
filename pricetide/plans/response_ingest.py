"""Ingest landed JSON responses into the currency job's two input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pricetide.operators.keyed import first_per_key
from pricetide.schemas import CURRENCY_RESPONSES, RATE_RESPONSES
from pricetide.session import run_concurrently
from pricetide.sources import filesystem
from pricetide.sources.filesystem import HIDDEN_NAME, FileEntry
from pricetide.sources.response_files import read_responses
from pricetide.sources.scratch import measured, scratch_scope, create_small_dataframe
from pricetide.sources.tables import AppendTable
from pricetide.sources.warehouse import Warehouse

RESPONSE_FILES = "response_files"
_FILES_SCHEMA = "file_name string, size bigint, reason string"


class ResponseStore:
    """Deduplicated responses, each tagged with the ``delivery`` batch that first ingested it."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.lists = warehouse.log(
            "currency_responses", f"{CURRENCY_RESPONSES}, delivery int"
        )
        self.rates = warehouse.log("rate_responses", f"{RATE_RESPONSES}, delivery int")

    @scratch_scope()
    def ingest(self, folder: str) -> dict[str, str | None]:
        """Ingest the folder's new files as one batch, accepting or rejecting each file in full.

        A file is new unless one with the same name and size was ingested; modification time is
        ignored. Returns and reports each new file with its rejection reason, or None on success.
        """
        files = self._new_files(folder)
        reasons = {file.name: HIDDEN_NAME if file.is_hidden else None for file in files}
        paths = [f"{folder}/{name}" for name, reason in reasons.items() if not reason]
        if paths:
            responses_df = measured(read_responses(self.warehouse.spark, paths))
            errors_df = (
                responses_df.where("defect IS NOT NULL")
                .groupBy("file_name")
                .agg(F.min("defect"))
            )
            reasons |= dict(errors_df.collect())
            rejected_files_df = self._frame(files, reasons).where("reason IS NOT NULL")
            self._store(responses_df.join(rejected_files_df, "file_name", "left_anti"))
        for table in (self.lists, self.rates):
            table.create_if_absent()
        # Mark files as processed last. After a crash they are reread without creating duplicates.
        if files:
            outcomes_df = self._frame(files, reasons).coalesce(1)
            self.warehouse.report(RESPONSE_FILES, outcomes_df, outcomes_df.columns)
        return reasons

    def _new_files(self, folder: str) -> list[FileEntry]:
        entries = filesystem.entries(self.warehouse.spark, folder)
        files = [entry for entry in entries if entry.size and not entry.is_folder]
        if not self.warehouse.has_report(RESPONSE_FILES):
            return files
        ingested_df = self.warehouse.read_report(RESPONSE_FILES).where("reason IS NULL")
        new_files_df = self._frame(files, {}).join(
            ingested_df, ["file_name", "size"], "left_anti"
        )
        return [
            FileEntry(row.file_name, False, row.size) for row in new_files_df.collect()
        ]

    def _store(self, responses_df: DataFrame) -> None:
        batch_no = lit(self.warehouse.next_report_number(RESPONSE_FILES))

        def append_new(table: AppendTable, key: str, condition: str) -> None:
            new_df = responses_df.where(condition).join(
                table.read().select(key), key, "left_anti"
            )
            table.append(
                first_per_key(new_df, [key], ["file_name"]).withColumn(
                    "delivery", batch_no
                )
            )

        run_concurrently(
            self.warehouse.spark,
            lambda: append_new(self.lists, "run_id", "response_id IS NULL"),
            lambda: append_new(self.rates, "response_id", "response_id IS NOT NULL"),
        )

    def _frame(
        self, files: list[FileEntry], reasons: dict[str, str | None]
    ) -> DataFrame:
        rows = (
            {"file_name": f.name, "size": f.size, "reason": reasons.get(f.name)}
            for f in files
        )
        return create_small_dataframe(self.warehouse.spark, _FILES_SCHEMA, rows)
