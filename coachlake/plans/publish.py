"""Publish the six reports."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import labels
from coachlake.functions.money import total
from coachlake.operators.joins import union_all
from coachlake.operators.staging import cleans_up
from coachlake.reports.sequences import next_session, payment_history
from coachlake.reports.summaries import (
    discount_impact,
    location_distribution,
    revenue_by_country,
    session_type_summary,
)
from coachlake.session import concurrently
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.exports import export_tables
from coachlake.sources.warehouse import Target, target_folder


class Report(NamedTuple):
    """A report and its control total expression, which consumers sum to verify completeness."""

    compute: Callable[[SparkSession, Source], DataFrame]
    control: str

    @property
    def name(self) -> str:
        return self.compute.__name__


REPORTS = (
    Report(discount_impact, "net_revenue"),
    Report(revenue_by_country, "total_revenue"),
    Report(session_type_summary, "total_realized_revenue"),
    Report(location_distribution, "total_sessions"),
    Report(payment_history, "int(prev_payment_date IS NOT NULL)"),
    Report(next_session, "days_until_next_session"),
)


@cleans_up
def publish_reports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run the six reports on one database snapshot and export each to a folder named after it.

    Previous exports are replaced only after all six are written. Returns the `row_count` and
    `control_total` of each report, computed from the exported data.
    """
    reports = report_tables(open_database(spark, source))
    published = export_tables(spark, target_folder(spark, target, "reports"), reports)
    return union_all(
        published[report.name].agg(
            *labels(report=report.name),
            F.count("*").alias("row_count"),
            total(F.expr(report.control)).alias("control_total"),
        )
        for report in REPORTS
    )


def report_tables(db: Database) -> dict[str, DataFrame]:
    """Return the six report DataFrames, keyed by report name."""
    return dict(
        concurrently(db.spark, lambda r: (r.name, r.compute(db.spark, db)), REPORTS)
    )
