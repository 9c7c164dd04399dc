"""Client segmentation by visit patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.defaults import SEED
from coachlake.operators.staging import stage
from coachlake.reports.facts import visits
from coachlake.sources.database import Source, open_database

_FEATURES = ("ln(visits)", "span_days", "avg_start_hour")
_MAX_ITERATIONS = 50
# K-means converges once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.01


def segment_clients(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster clients into segments by visit count, activity span and average start hour.

    Runs k-means on standardized features, with the visit count log-transformed.
    """
    client_stats = stage(
        visits(open_database(spark, source))
        .groupBy("client_phone")
        .agg(
            F.count("*").alias("visits"),
            F.datediff(F.max("day"), F.min("day")).alias("span_days"),
            F.avg(F.hour("start_at")).alias("avg_start_hour"),
        )
    )
    moments = client_stats.selectExpr(
        *(f"(avg({f}), stddev_pop({f}))" for f in _FEATURES)
    ).first()
    scaled = [
        (F.expr(f) - mean) / stddev
        for f, (mean, stddev) in zip(_FEATURES, moments)
        if stddev
    ]
    if not scaled:
        return client_stats.withColumn("segment", F.lit(0))

    features_df = client_stats.withColumn("features", array_to_vector(F.array(*scaled)))
    estimator = KMeans(
        k=segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
