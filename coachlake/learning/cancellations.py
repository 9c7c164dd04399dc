"""Session cancellation prediction.

Features are the client's and trainer's cancellation history, client age, time of day, weekday and
place type. The model never uses booking status, or the status of sessions on or after the cutoff.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import LEARNING_CUTOFF
from coachlake.functions.columns import coalesce_zero
from coachlake.learning.logistic import LogisticModel, fit_logistic
from coachlake.operators.joins import HotKeys
from coachlake.operators.staging import cleans_up, stage, stage_all
from coachlake.reports.facts import PLACE_KEYWORDS, booked_sessions, clients, place_type
from coachlake.sources.database import Database, Source, open_database
from coachlake.sources.warehouse import Replace, Target, Warehouse, open_target

_MODEL = "cancellation_model"
# Cancellation history tables saved with the model, mapped to their join keys.
_HISTORY_KEYS = {"client_record": "client_phone", "trainer_record": "trainer_id"}
# Smoothing prior: each history gets this many pseudo-sessions at the overall cancellation rate.
_PRIOR_SESSIONS = 8
_DAY_PARTS = {"early": (0, 7), "morning": (8, 11), "evening": (17, 23)}


@cleans_up
def predict_cancellations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Train a cancellation model on sessions before the cutoff and score those on or after it.

    The model is saved to the target so that `score_cancellations` can apply it to newer data.
    """
    db = open_database(spark, source)
    warehouse = open_target(spark, target, _MODEL)
    train_df = stage(
        _get_sessions(db)
        .filter(
            (F.col("day") < cutoff) & F.col("status").isin("Cancelled", "Completed")
        )
        .withColumn("cancelled", (F.col("status") == "Cancelled").cast("int"))
    )
    counts = F.count("*").alias("sessions"), coalesce_zero(F.sum("cancelled")).alias(
        "cancelled"
    )
    totals = train_df.agg(*counts).first()
    base_rate = (totals.cancelled + 1) / (totals.sessions + 2)
    stats = (
        train_df.groupBy(k).agg(F.struct(*counts).alias(n))
        for n, k in _HISTORY_KEYS.items()
    )
    histories = dict(zip(_HISTORY_KEYS, stage_all(*stats)))
    features = _build_features(base_rate, own_outcome=F.col("cancelled"))
    model = fit_logistic(
        _with_history(db, train_df, histories), features, F.col("cancelled")
    )
    warehouse.commit(
        *(Replace(name, df) for name, df in histories.items()),
        progress={_MODEL: {"rate": base_rate, "logistic": asdict(model)}},
    )
    return score_cancellations(spark, db, warehouse.folder, since=cutoff)


def score_cancellations(
    spark: SparkSession, source: Source, model: str, *, since: date = LEARNING_CUTOFF
) -> DataFrame:
    """Predict `cancel_probability` for sessions from `since` onward, using a saved model folder."""
    db = open_database(spark, source)
    warehouse = Warehouse(spark, model)
    params = warehouse.progress[_MODEL]
    probability = LogisticModel(**params["logistic"]).probability(
        _build_features(params["rate"])
    )
    sessions = _get_sessions(db).filter(F.col("day") >= since).drop("status")
    return _with_history(
        db, sessions, {name: warehouse[name] for name in _HISTORY_KEYS}
    ).select(
        "session_id", "client_phone", "day", probability.alias("cancel_probability")
    )


def _get_sessions(db: Database) -> DataFrame:
    place_col = place_type(F.col("location")).alias("place_type")
    sessions = booked_sessions(db).filter("client_phone IS NOT NULL")
    return sessions.select(
        *_HISTORY_KEYS.values(), "session_id", "day", "start_at", place_col, "status"
    )


def _with_history(
    db: Database, sessions: DataFrame, histories: dict[str, DataFrame]
) -> DataFrame:
    """Join client age and the client and trainer histories. Both join keys may be skewed."""
    hot_clients = HotKeys(db["schedule_client"], "client_phone")
    hot_trainers = HotKeys(db["schedule_trainer"], "trainer_id")
    profiles = clients(db, "age").join(
        histories["client_record"], "client_phone", "full"
    )
    sessions = hot_clients.lookup(sessions, profiles, by="session_id")
    return hot_trainers.lookup(sessions, histories["trainer_record"], by="session_id")


def _build_features(
    base_rate: float, own_outcome: Column | None = None
) -> dict[str, Column]:
    """Build the feature expressions.

    For training, pass the label as `own_outcome` to exclude each session from its own history
    (leave-one-out) and prevent target leakage.
    """

    def log_odds(history_col: str) -> Column:
        cancelled = (
            coalesce_zero(f"{history_col}.cancelled") + _PRIOR_SESSIONS * base_rate
        )
        attended = (
            coalesce_zero(f"{history_col}.sessions") + _PRIOR_SESSIONS - cancelled
        )
        if own_outcome is not None:
            cancelled = cancelled - own_outcome
            attended = attended - (1 - own_outcome)
        return F.log(cancelled / attended)

    return {
        **{history_col: log_odds(history_col) for history_col in _HISTORY_KEYS},
        "age": F.expr("if(age BETWEEN 10 AND 100, (age - 40) / 50, 0)"),
        **{
            day_part: F.hour("start_at").between(*hours)
            for day_part, hours in _DAY_PARTS.items()
        },
        **{
            f"weekday_{weekday}": F.weekday("day") == weekday for weekday in range(1, 7)
        },
        **{place: F.col("place_type") == place for place in PLACE_KEYWORDS},
    }
