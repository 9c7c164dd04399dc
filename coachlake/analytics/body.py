"""Weight and body measurement analytics. A *weigh-in* has a client, a time and a weight above 0."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlake.functions.columns import coalesce_zero
from coachlake.functions.money import AMOUNT_TYPE, ratio
from coachlake.functions.times import micros_between
from coachlake.operators.joins import lookup
from coachlake.operators.ordered import as_of_join, order_groups, running_sum
from coachlake.reports.facts import clients, visits
from coachlake.sources.database import Database, Source, open_database

_WEIGH_IN_ORDER = ("date_progress", "progress_id")
_MICROS_PER_WEEK = 604_800_000_000
_FLAT_SLOPE_TOLERANCE = 1e-9
_CM_PER_INCH = Decimal("2.54")
_KG_PER_POUND = Decimal("0.45359237")
_MAX_RELATIVE_DEVIATION = Decimal("0.15")

# A body part, an optional colon, a number and its unit, such as "waist: 82,5 cm".
_MEASUREMENT = (
    r"(?i)\A *+([a-z]++) *+:? *+([0-9]{1,3}(?:[.,][0-9]{1,2})?) *+(cm|in) *+\z"
)


def weight_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's first and latest weight, weight change and weekly least-squares trend.

    The trend is null if all weigh-ins have the same timestamp.
    """
    weigh_ins = _get_weigh_ins(open_database(spark, source))
    # Measure time from each client's first weigh-in so that doubles represent it exactly.
    origins = weigh_ins.groupBy("client_phone").agg(
        F.min("date_progress").alias("origin")
    )
    slope = F.regr_slope("weight_client", micros_between("origin", "date_progress"))
    trend = slope * _MICROS_PER_WEEK
    return (
        lookup(weigh_ins, origins, "client_phone")
        .groupBy("client_phone")
        .agg(
            F.count("*").alias("weighings"),
            F.min("date_progress").alias("first_at"),
            _first_weight().alias("first_weight"),
            F.max("date_progress").alias("last_at"),
            _last_weight().alias("last_weight"),
            (_last_weight() - _first_weight()).cast(AMOUNT_TYPE).alias("weight_change"),
            F.when(F.abs(trend) < _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(trend)
            .alias("trend_kg_per_week"),
        )
    )


def weight_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each weigh-in with the client's trailing 28-day average, both bounds inclusive.

    Each weigh-in is added to a running sum at its timestamp and subtracted 28 days later. At each
    timestamp, the sum is read after all additions and before all subtractions, so the cost does
    not depend on the number of weigh-ins in the window.
    """
    # `step` orders events with the same timestamp (add, read, subtract); `-step` is their sign.
    events = _get_weigh_ins(open_database(spark, source)).selectExpr(
        "*",
        """stack(3, date_progress, -1, date_progress, 0, date_progress + INTERVAL 28 DAYS, 1)
           AS (at, step)""",
    )
    moving_avg = ratio("weight_28d", "weighings_28d")
    return (
        order_groups(
            events, ["client_phone"], ["at", "step", "progress_id"], reread=True
        )
        .scan(
            weighings_28d=running_sum(F.expr("-step")),
            weight_28d=running_sum(
                F.expr("-step * weight_client").cast("decimal(5,2)")
            ),
        )
        .rows.filter("step = 0")
        .select(
            "progress_id",
            "client_phone",
            "date_progress",
            "weight_client",
            "weighings_28d",
            moving_avg.alias("avg_weight_28d"),
            (F.col("weight_client") - moving_avg).cast(AMOUNT_TYPE).alias("deviation"),
        )
    )


def weight_at_session(spark: SparkSession, source: Source) -> DataFrame:
    """Join each visit to the client's latest weigh-in at or before its start, however old."""
    db = open_database(spark, source)
    visit_starts = visits(db).select("session_id", "client_phone", "start_at")
    matched = as_of_join(
        visit_starts,
        _get_weigh_ins(db),
        "client_phone",
        ("start_at", "session_id"),
        _WEIGH_IN_ORDER,
    )
    return matched.select(*visit_starts.columns, "match.*")


def weights_in_pounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find weigh-ins that were likely entered in pounds and convert them to kilograms.

    A weigh-in is flagged if its converted value is within 15 percent of the client's median
    weight. The lower median is used for an even number of weigh-ins.
    """
    weigh_ins = _get_weigh_ins(open_database(spark, source))
    frequencies = weigh_ins.groupBy("client_phone", "weight_client").agg(
        F.count("*").alias("n")
    )
    median_weights = (
        _with_running_counts(frequencies, ["client_phone"], "weight_client")
        .groupBy("client_phone")
        .agg(_lower_median("weight_client").alias("usual_weight"))
    )
    weight_kg = F.round(F.col("weight_client") * _KG_PER_POUND, 2).cast("decimal(5,2)")
    return (
        lookup(weigh_ins, median_weights, "client_phone")
        .filter(
            F.abs(weight_kg - F.col("usual_weight"))
            <= F.col("usual_weight") * _MAX_RELATIVE_DEVIATION
        )
        .select("progress_id", "client_phone", "weight_client", "usual_weight")
        .withColumn("weight_kg", weight_kg)
    )


def parse_measurements(spark: SparkSession, source: Source) -> DataFrame:
    """Parse free-text body measurements into typed rows in centimetres.

    The text is split on semicolons. Segments that cannot be parsed are dropped but still count
    towards `piece_no`.
    """
    segments = F.posexplode(F.split("measurements_client", ";")).alias("index", "piece")
    parts = F.split(F.lower(F.regexp_replace("piece", _MEASUREMENT, "$1;$2;$3")), ";")
    body_part, number, unit = (F.col("parts")[index] for index in range(3))
    size = F.translate(number, ",", ".").cast("decimal(5,2)")
    size_cm = F.round(size * F.when(unit == "in", _CM_PER_INCH).otherwise(1), 2)
    return (
        open_database(spark, source)["progress"]
        .select("progress_id", "client_phone", segments)
        .filter(F.col("piece").rlike(_MEASUREMENT))
        .withColumn("parts", parts)
        .select(
            "progress_id",
            (F.col("index") + 1).alias("piece_no"),
            "client_phone",
            body_part.alias("body_part"),
            size_cm.cast(AMOUNT_TYPE).alias("size_cm"),
        )
    )


def goal_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weight change and sessions by goal and age band for clients with 2+ weigh-ins."""
    db = open_database(spark, source)
    weight_changes = (
        _get_weigh_ins(db)
        .groupBy("client_phone")
        .agg(
            F.count("*").alias("weighings"),
            (_last_weight() - _first_weight()).alias("change"),
        )
        .filter("weighings > 1")
    )
    session_counts = (
        db["training_session"]
        .filter("status = 'Completed'")
        .join(db["schedule_client"], "slot_id")
        .groupBy("client_phone")
        .agg(F.count("*").alias("sessions"))
    )
    group_cols = ["goal", "age_band"]
    frequencies = (
        weight_changes.join(
            clients(db, "goal", "int(floor(age / 10) * 10) AS age_band"), "client_phone"
        )
        .join(session_counts, "client_phone", "left")
        .groupBy(*group_cols, "change")
        .agg(
            F.count("*").alias("n"), coalesce_zero(F.sum("sessions")).alias("sessions")
        )
    )
    median = (_lower_median("change") + _upper_median("change")) / 2
    return (
        _with_running_counts(frequencies, group_cols, "change")
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("measured_clients"),
            F.expr("sum(if(change < 0, n, 0)) AS lost_weight"),
            ratio(F.expr("sum(change * n)"), F.sum("n")).alias("avg_change"),
            median.cast("decimal(18,3)").alias("median_change"),
            ratio(F.sum("sessions"), F.sum("n")).alias("avg_sessions"),
        )
    )


def _with_running_counts(
    frequencies: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Add cumulative and total sums of the frequency column `n` for computing exact medians.

    Weights have five digits, so a group has fewer than 200,000 distinct weights or changes
    regardless of its row count. This bounds the size of each window partition.
    """
    window = Window.partitionBy(group_cols)
    counts = {
        "up_to": F.sum("n").over(window.orderBy(value_col)),
        "in_all": F.sum("n").over(window),
    }
    return frequencies.withColumns(counts)


def _lower_median(value_col: str) -> Column:
    return F.expr(f"min({value_col}) FILTER (WHERE 2 * up_to >= in_all)")


def _upper_median(value_col: str) -> Column:
    return F.expr(f"min({value_col}) FILTER (WHERE 2 * up_to > in_all)")


def _get_weigh_ins(db: Database) -> DataFrame:
    return (
        db["progress"]
        .select("progress_id", "client_phone", "date_progress", "weight_client")
        .filter(
            "client_phone IS NOT NULL AND date_progress IS NOT NULL AND weight_client > 0"
        )
    )


def _first_weight() -> Column:
    return F.min_by("weight_client", F.struct(*_WEIGH_IN_ORDER))


def _last_weight() -> Column:
    return F.max_by("weight_client", F.struct(*_WEIGH_IN_ORDER))
