"""BPE encoding and decoding for documents of any length.

Long texts are recursively halved at arbitrary character boundaries until each leaf chunk fits the
size limit. The leaves are repartitioned across tasks and encoded in parallel, then grouped by
document and merged bottom-up by `tree_concatenation`. Short texts are encoded without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import ColumnLike
from coachlake.llm.frames import sanitize_text, unpack_row, pack_row
from coachlake.llm.tree_concatenation import EncodedText, concatenate
from coachlake.llm.vocabulary import ID_TYPE, Vocabulary
from coachlake.operators.staging import stage

_INITIAL_WINDOW_CHARS = 64
_OUTPUT_BATCH_BYTES = 4 << 20

# An encode step yields the token ids for each value in a batch.
_EncodeStep = Callable[[Vocabulary, pa.Array], Iterator[np.ndarray]]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str | os.PathLike,
    *,
    leaf_chars: int = 32_768,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, replacing `text` with `token_ids`, `n_tokens` and optionally `decoded`.

    The ids match what the `tokenizers` library produces for the full text using the JSON file at
    `tokenizer_path`, without added special tokens, and are packed as little-endian uint32.
    `decoded` is the round-tripped text, computed in the same pass. The file is read on the driver
    and shipped with the tasks. `leaf_chars` caps the leaf length and does not affect the result.

    Null text is treated as empty and has no tokens. Rows are encoded independently, so duplicates
    are preserved and document ids may be null. At least one other column is required. Other columns
    pass through unless they share a name with an output column. Empty input yields an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    packed_df = docs_df.select(pack_row(), sanitize_text().alias("text"))
    packed_df = packed_df.withColumn("row", F.col("row").dropFields("text"))
    is_long = F.length("text") > leaf_chars

    # The generated ids distinguish duplicate rows. Stage them so they are stable across task retries.
    long_df = stage(
        packed_df.filter(is_long).withColumn("tree", F.monotonically_increasing_id())
    )
    leaves_df = long_df.select(
        "tree", F.posexplode(_split_into_leaves(leaf_chars)).alias("place", "leaf")
    )
    leaves_df = leaves_df.repartition("tree", "place").withColumn("text", F.col("leaf"))
    leaves_df = _encode_column(
        leaves_df, "text", Vocabulary.encode_all, tokenizer_json, decode=False
    )
    sorted_leaves = F.sort_array(F.collect_list(F.struct("place", "leaf", "ids")))
    trees_df = (
        leaves_df.groupBy("tree")
        .agg(sorted_leaves.alias("leaves"))
        .join(long_df.drop("text"), "tree")
    )

    encoded_long_df = _encode_column(
        trees_df.drop("tree"), "leaves", _join_leaves, tokenizer_json, decode
    )
    encoded_short_df = _encode_column(
        packed_df.filter(~is_long),
        "text",
        Vocabulary.encode_all,
        tokenizer_json,
        decode,
    )
    return unpack_row(
        encoded_short_df.unionByName(encoded_long_df),
        token_ids="ids",
        n_tokens=(F.length("ids") / ID_TYPE.itemsize).cast("long"),
        **({"decoded": "decoded"} if decode else {}),
    )


def decode_tokens(token_ids: ColumnLike, tokenizer_path: str | os.PathLike) -> Column:
    """Decode packed token ids to text, including special tokens. Null decodes to an empty string."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer_json)
        for batch in batches:
            ids = (np.frombuffer(packed.as_py() or b"", ID_TYPE) for packed in batch)
            yield from map(vocabulary.decode, _batch_encodings(ids))

    return F.arrow_udf(decoded, "string")(token_ids)


def _split_into_leaves(leaf_chars: int) -> Column:
    depth = F.ceil(F.log2(F.length("text") / leaf_chars))
    leaf_size = F.ceil(F.length("text") / F.pow(2, depth))
    # The regex scans the text once, whereas `substring` would rescan from the start for each leaf.
    return F.regexp_extract_all("text", F.format_string("(?s).{1,%d}+", leaf_size), 0)


def _encode_column(
    df: DataFrame,
    input_col: str,
    encode_fn: _EncodeStep,
    tokenizer_json: str,
    decode: bool,
) -> DataFrame:
    """Replace `input_col` with `ids` and optionally `decoded`, emitting small Arrow batches."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or Vocabulary(tokenizer_json)
            passthrough = batch.drop_columns(input_col)
            for encodings in _batch_encodings(encode_fn(vocabulary, batch[input_col])):
                result = passthrough[: len(encodings)].append_column(
                    "ids", [ids.tobytes() for ids in encodings]
                )
                yield (
                    result.append_column("decoded", vocabulary.decode(encodings))
                    if decode
                    else result
                )
                passthrough = passthrough[len(encodings) :]

    output_fields = "ids binary, decoded string" if decode else "ids binary"
    return df.mapInArrow(
        encode_partition, f"{df.drop(input_col).schema.toDDL()}, {output_fields}"
    )


def _batch_encodings(encodings: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    batch, batch_bytes = [], 0
    for ids in encodings:
        batch.append(ids)
        batch_bytes += ids.nbytes
        if batch_bytes >= _OUTPUT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _join_leaves(vocabulary: Vocabulary, trees: pa.Array) -> Iterator[np.ndarray]:
    window_chars = max(_INITIAL_WINDOW_CHARS, 4 * vocabulary.longest_special)
    for tree in trees:
        texts, packed_ids = (
            tree.values.field(name).to_pylist() for name in ("leaf", "ids")
        )
        leaves = [
            EncodedText(text, np.frombuffer(ids, ID_TYPE))
            for text, ids in zip(texts, packed_ids)
        ]
        yield concatenate(leaves, vocabulary.encode, window_chars).ids
