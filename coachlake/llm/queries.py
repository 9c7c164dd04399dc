"""Queries that run each operator with its production settings on a full table in a corpus folder.

The folder contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic) and `embeddings` (vec_id, embedding, label).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.llm.bpe import encode_documents, tokenizer_file
from coachlake.llm.embedding_dedup import near_duplicate_vectors
from coachlake.llm.frames import (
    read_table,
    text_or_empty,
    use_small_batches,
    word_count,
)
from coachlake.llm.line_dedup import remove_repeated_runs
from coachlake.llm.mixing import mix_sources
from coachlake.llm.quality import fit_quality, score_quality
from coachlake.llm.sharding import assign_shards
from coachlake.llm.simhash import near_duplicate_groups
from coachlake.llm.surrogates import replace_personal_data
from coachlake.llm.toxicity import fit_toxicity, score_toxicity
from coachlake.operators.staging import stage

SURROGATE_SECRET_CONF = "spark.coachlake.surrogateSecret"
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"

_log = logging.getLogger(__name__)


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each text with surrogates keyed by `spark.coachlake.surrogateSecret`."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, "")
    if not secret:
        _log.warning(
            "%s is not set, so anyone can recompute these surrogates",
            SURROGATE_SECRET_CONF,
        )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret).withColumn("n_replaced", F.size("spans"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of at least 3 lines or 50 words that occurred earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    num_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return remove_repeated_runs(docs).select("doc_id", "text", num_removed)


def best_fit_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts.

    A document's size is its UTF-8 length plus a separator. Shards are balanced by bytes, as
    recorded in `law`. Adding a shard requires a full repack, so `grown_shard` is always null.
    """
    text = text_or_empty().cast("binary")
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(stage(doc_stats), "text_hash", "size", shards=16).select(
        *["doc_id", "size", "text_crc32", F.lit("bytes").alias("law")],
        *["shard", "slot", F.lit(None).cast("int").alias("grown_shard")],
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SimHashes over 3-word shingles and group documents within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), 3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding labels of the `held_out` third from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mix weighted 5, 2, 1; `taken` is each document's sampled word count."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    mixed = mix_sources(sized, "size", SOURCE_WEIGHTS, share=1.0, max_copies=3)
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    use_small_batches(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_file(VOCABULARY_FILE), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's combined and per-view quality scores, with a `keep` flag."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", "score", "keep", "content_score", "metadata_score")
