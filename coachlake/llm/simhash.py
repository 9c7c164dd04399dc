"""Near-duplicate detection using SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike
from coachlake.llm.frames import document_key, unpack_row, text_or_empty, pack_row
from coachlake.llm.groups import with_component_min
from coachlake.llm.hamming_search import find_hamming_links
from coachlake.llm.shingles import shingle_hashes
from coachlake.operators.joins import lookup
from coachlake.operators.staging import stage


def simhash(text: ColumnLike = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Returns 0 for null text or text with no words.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(fingerprints, "long")(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in a document's connected component. Fingerprints are
    deduplicated before the search, so exact duplicates add no search cost.

    Null texts and texts with no words have fingerprint 0 and are linked normally. Duplicate rows
    get the same result. Null ids are also linked normally, but `component_id` is null only if the
    component has no other id. Other columns are ignored, and empty input returns an empty result.
    """
    grouped = _with_group_min_key(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id (nulls last) is kept. If it is duplicated, only one copy is kept.
    """
    min_keys = (
        _with_group_min_key(docs, shingle_words, max_distance)
        .filter("key = first")
        .select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # Cast to the exact join key type so the window and the join share one shuffle of the texts.
    keyed = docs.select(
        pack_row(), document_key().cast(min_keys.schema[0].dataType).alias("key")
    )
    deduplicated = keyed.withColumn("delivery", row_number).filter("delivery = 1")
    return unpack_row(deduplicated.join(min_keys, "key", "semi"))


def _with_group_min_key(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's minimum key as `first`."""
    fingerprints = stage(
        docs.select(
            document_key().alias("key"), simhash("text", shingle_words).alias("node")
        )
    )
    nodes = stage(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    edges = find_hamming_links(
        nodes.withColumnRenamed("node", "fingerprint"), max_distance
    )
    grouped = lookup(fingerprints, with_component_min(nodes, edges), "node")
    return grouped.withColumnRenamed("node", "fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()
