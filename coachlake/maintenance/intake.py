"""Ledger and quarantine handling shared by all jobs that apply write requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.operators.joins import lookup, union_all
from coachlake.quality.requests import filter_deliveries, validate_requests
from coachlake.sources.database import Source, open_database
from coachlake.sources.warehouse import Change, Target, open_target

_LEDGER_SUFFIX = "_ledger"


class IngestionRun:
    """A single job run over unprocessed write requests.

    The `<job>_ledger` table records the outcome of every processed request, and `<job>_quarantine`
    stores rejected requests in full. Both are committed together with the changed tables, so a job
    whose source includes its target is idempotent: it never applies a request twice. A job that
    reads from a separate source overwrites its previous output.
    """

    def __init__(self, spark: SparkSession, source: Source, target: Target, job: str):
        self.job = job
        self.db = open_database(spark, source)
        self.warehouse = open_target(spark, target, job)
        self._ledger = job + _LEDGER_SUFFIX
        self._quarantine = f"{job}_quarantine"

    def undecided(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries whose `request_id` is not yet in any job's ledger."""
        ledgers = [
            self.db[name].select("request_id")
            for name in self.db
            if name.endswith(_LEDGER_SUFFIX)
        ]
        return (
            lookup(deliveries, union_all(ledgers), "request_id", "anti")
            if ledgers
            else deliveries
        )

    def pending(
        self, verbs: Collection[str], table_names: Collection[str]
    ) -> DataFrame:
        """Validate the unprocessed requests for these verbs and tables, with errors in `fault`."""
        deliveries = self.undecided(filter_deliveries(self.db, verbs, table_names))
        return validate_requests(self.db, deliveries, table_names)

    def commit(
        self, processed: DataFrame, accepted_outcomes: Collection[str], *changes: Change
    ) -> DataFrame:
        """Commit the changes with the ledger and quarantine entries, and return the full ledger."""
        ledger_columns = (
            "request_id",
            "batch_id",
            "verb",
            "table_name",
            "outcome",
            "new_id",
        )
        entries = processed.select(
            *(column for column in ledger_columns if column in processed.columns)
        )
        rejected = processed.filter(~F.col("outcome").isin(*accepted_outcomes)).drop(
            "fields", "fault", "new_id"
        )
        self.warehouse.commit(
            *changes,
            self.db.extended(self._ledger, entries, self.warehouse),
            self.db.extended(self._quarantine, rejected, self.warehouse),
        )
        return self.warehouse[self._ledger]
