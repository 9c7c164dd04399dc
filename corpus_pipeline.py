"""Five-stage pipeline that turns a raw corpus into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.llm.bpe import encode_documents, tokenizer_file
from coachlake.llm.frames import WORD_PATTERN, read_table, use_small_batches, word_count
from coachlake.llm.line_dedup import remove_repeated_runs
from coachlake.llm.mixing import emit_copies, mix_sources
from coachlake.llm.quality import fit_quality, score_quality
from coachlake.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE
from coachlake.llm.simhash import drop_near_duplicates
from coachlake.operators.staging import stage_result

# Input columns for every stage. All other columns are dropped, regardless of name.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier co-trained on the `labels` table.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If there
    are no labels, all documents are kept.
    """
    use_small_batches(spark)
    docs = docs.select(COLUMNS)
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("keep").select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of at least 3 lines or 50 words, keeping the first occurrence.

    Modified documents have `n_chars` recomputed and are dropped if no words remain. All other
    documents, including those with null or empty text, pass through unchanged.
    """
    deduped = remove_repeated_runs(docs.select(COLUMNS))
    modified = F.size("removed_lines") > 0
    n_chars = F.when(modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered = deduped.filter(~modified | F.col("text").rlike(WORD_PATTERN))
    return filtered.withColumn("n_chars", n_chars).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per group of SimHashes linked by Hamming distance <= 2.

    Documents with null text or no words form a single group.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the repeating weights 5, 2, 1.

    Each document is emitted 0 to 3 times. A null source is treated as its own source, and null
    text counts as zero words.
    """
    mixed = mix_sources(
        docs.select(COLUMNS), word_count(), SOURCE_WEIGHTS, max_copies=3
    )
    return emit_copies(mixed).select(COLUMNS)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with packed `token_ids` and add SHA-256 digests of the IDs and decoded text.

    Null text produces no tokens.
    """
    use_small_batches(spark)
    encoded = encode_documents(
        docs.select(COLUMNS), tokenizer_file(VOCABULARY_FILE), decode=True
    )
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. Any other files a stage writes there are removed when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
