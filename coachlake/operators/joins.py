"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.session import parallelism

_SALTS_PER_TASK = 8
_SAMPLES_PER_SALT = 16
_MAX_HOT_KEYS = 64
# Maximum Bloom filter size, as rows and 64-bit words per row. This is under 8 MB in memory.
_FILTER_ROWS, _FILTER_WORDS = 45_000, 16
_FILTER_BITS_PER_KEY = 3


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform a many-to-one join to `table` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and the next operator does not reuse the join's partitioning. A plain join to an
    aggregate on the same key, or one followed by such an aggregate, breaks these conditions and
    sends all rows of a hot key to one task. A null-safe comparison partitions by different
    expressions, so it meets both, unless the very next step is another lookup on the same key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    if not match_nulls:
        not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
        rows = rows.filter(not_null) if how in ("inner", "semi") else rows
        table = table.filter(not_null)
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a `lookup` in which few rows are expected to match.

    Only candidate rows are shuffled; see `split_by_bloom_filter`.
    """
    candidates, unmatched = split_by_bloom_filter(rows, table, on)
    joined = lookup(candidates, table, on, how)
    return joined if how in ("inner", "semi") else union_all([joined, unmatched])


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those that may match `table` and those that cannot.

    The table's keys are aggregated into a bounded-size Bloom filter, which is safe to broadcast at
    any cardinality. Many millions of keys only raise the false positive rate. Each output reads
    both inputs, so they should be staged first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in join_keys))
    row_index = F.shiftrightunsigned(key_hash, 32) % _FILTER_ROWS
    word_index = F.pmod(F.shiftright(key_hash, 24), _FILTER_WORDS).cast("int")
    offsets = (
        F.pmod(F.shiftright(key_hash, 6 * n), 64) for n in range(_FILTER_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))
        for n in offsets
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)

    non_null_df = table.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    )
    key_masks = non_null_df.select(row_index, word_index, mask).toDF(
        "_line", "_word", "_bits"
    )
    word_exprs = ", ".join(
        f"bit_or(if(_word = {n}, _bits, 0))" for n in range(_FILTER_WORDS)
    )
    bloom_filter = key_masks.groupBy("_line").agg(
        F.expr(f"array({word_exprs}) AS _words")
    )
    probed = rows.join(F.broadcast(bloom_filter), row_index == F.col("_line"), "left")
    may_match = F.equal_null(F.get("_words", word_index).bitwiseAND(mask), mask)
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)


class HotKeys:
    """The most frequent values of a join `key`, estimated from one sample, for salted lookups.

    AQE leaves a hot key in one task until its partition reaches hundreds of megabytes. Salting
    distributes it at any size, across a number of tasks proportional to its share of the rows.
    """

    def __init__(self, table: DataFrame, key: str):
        sample_size = (
            parallelism(table.sparkSession) * _SALTS_PER_TASK * _SAMPLES_PER_SALT
        )
        sample = table.select(key).sample(
            min(sample_size / max(table.count(), 1), 1.0), seed=0
        )
        counts = (
            sample.dropna()
            .groupBy(key)
            .count()
            .filter(F.col("count") > _SAMPLES_PER_SALT)
        )
        self._key = key
        self._salts = F.lit(1)
        for value, count in counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS):
            num_salts = F.when(F.col(key) == value, count // _SAMPLES_PER_SALT + 1)
            self._salts = num_salts.otherwise(self._salts)

    def lookup(
        self, rows: DataFrame, table: DataFrame, by: str, how: str = "left"
    ) -> DataFrame:
        """Perform a `lookup` on the key, salting hot values with a hash of the `by` column."""
        rows = rows.withColumn("_salt", F.pmod(F.hash(by), self._salts))
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )
        return lookup(rows, table, [self._key, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
