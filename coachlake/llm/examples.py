"""Bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.functions.draws import KeyedRandom
from coachlake.operators.joins import union_all


def sample_per_label(
    df: DataFrame, labels_df: DataFrame, label_col: str, per_label: int, seed: int
) -> DataFrame:
    """Sample rows for up to `per_label` ids per class (0 and 1), adding a random sort key `ticket`.

    An id is labelled if it has 0 or 1, but not both, in the `label_col` column of `labels_df`.
    Null ids are treated as unlabelled. Rows sharing an id are deduplicated to the one that sorts first.
    """
    valid_labels_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(df.select("doc_id"), "doc_id", "semi")
        .select(
            "doc_id",
            "label",
            KeyedRandom(seed, "doc_id").bits("example").alias("ticket"),
        )
    )
    sampled_df = union_all(
        valid_labels_df.filter(F.col("label") == value)
        .orderBy("ticket")
        .limit(per_label)
        for value in (0, 1)
    )
    # The per-class limits cap this broadcast at 2 * per_label rows.
    grouped = df.join(F.broadcast(sampled_df), "doc_id").groupBy("label", "ticket")
    return grouped.agg(F.min(F.struct(*df.columns)).alias("row")).select(
        "row.*", "label", "ticket"
    )
