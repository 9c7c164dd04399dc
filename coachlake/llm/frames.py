"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike, column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each batch is copied several times, off-heap and in the Python worker, so Spark's default size
    can exceed a small executor's memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(text: ColumnLike = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: ColumnLike = "text") -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def word_count(text: ColumnLike = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a key that identifies documents and sorts by `doc_id` (nulls last), then text hash.

    Rows with the same id and text are duplicates of one document. The key is never null, so an
    equi-join on it drops no rows.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **output_cols: ColumnLike) -> DataFrame:
    """Expand the `row` struct and add `output_cols`, overwriting input columns of the same name."""
    row = F.col("row")
    for name, value in output_cols.items():
        row = row.withField(name, column(value))
    return df.select(row.alias("row")).select("row.*")
