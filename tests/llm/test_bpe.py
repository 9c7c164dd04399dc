import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coachlake.llm.bpe import decode_tokens, encode_documents, tokenizer_file
from coachlake.llm.tree_concatenation import EncodedText, concatenate
from coachlake.llm.vocabulary import Vocabulary
from tests.llm.support import assert_extra_columns_unchanged, documents, prose
from tests.support import sort_tuples, sorted_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments that are hard to split: special tokens, contractions, combining marks and
# unusual whitespace.
FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "'s",
        "'re",
        "!",
        "'",
        "a",
        "ab",
        "The",
        "7",
        "İ",
    ],
    *["é", "̖", "́", "각", "ΟΔΟΣ", "漢字", "😀", "\x00", "\x1c"],
    *[" ", "\n", " ", " ", " the ", "</w>"],
]


def make_edge_case_text(rng, num_fragments):
    repeats = [1] * 12 + [2, 3, 17, 150]
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice(repeats) for _ in range(num_fragments)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_concatenating_arbitrary_splits_matches_full_encoding(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = Vocabulary(tokenizer_json)
    rng = random.Random(name)
    texts = [make_edge_case_text(rng, 80) for _ in range(150)]
    texts += ["a" * 3001, "ab" * 900, "a" + "̖" * 600 + "́", "x" + " " * 999 + "y"]
    texts += [prose(rng, 400).replace(" ", sep) for sep in (" ", "") for _ in range(10)]
    for text in texts:
        spans = pairwise([0, *sorted(rng.sample(range(1, len(text)), 7)), len(text)])
        leaves = [
            EncodedText(text[a:b], vocabulary.encode(text[a:b])) for a, b in spans
        ]
        concatenated = concatenate(leaves, vocabulary.encode, window=64)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert concatenated.ids.tolist() == expected
        assert vocabulary.decode([concatenated.ids]).to_pylist() == [
            tokenizer.decode(expected, False)
        ]


def test_encoding_each_distinct_word_once_preserves_token_ids():
    tokenizer_json = tokenizer_file(TOKENIZER_FILES[0]).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(3)
    symbols = [*map(chr, range(0x180)), *FRAGMENTS * 9, "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(9))) for _ in range(20_000)]
    actual = [
        ids.tolist() for ids in Vocabulary(tokenizer_json).encode_all(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_concatenating_prose_reencodes_only_a_small_window():
    vocabulary = Vocabulary(
        tokenizer_file(TOKENIZER_FILES[0]).read_text(encoding="utf-8")
    )
    text = prose(random.Random(1), 5000)
    reencoded = []
    leaves = [
        EncodedText(chunk, vocabulary.encode(chunk))
        for chunk in (text[:9001], text[9001:])
    ]
    concatenate(
        leaves, lambda window: reencoded.append(window) or vocabulary.encode(window), 64
    )
    assert sum(map(len, reencoded)) <= 256


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng, path = random.Random(2), tokenizer_file(name)
    texts = [None, "", " ", "x" * 500, "x" * 501, "a😀" * 20_000, prose(rng, 60_000)]
    docs = list(enumerate(texts + [make_edge_case_text(rng, 90) for _ in range(20)]))
    docs += [docs[4], docs[4], (None, texts[5]), (None, "short")]
    input_df = documents(spark, docs).withColumn("n_tokens", F.lit("?"))
    encoded = encode_documents(input_df, path, leaf_chars=500, decode=True)
    result = encoded.withColumn("again", decode_tokens("token_ids", path)).toArrow()

    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert name == TOKENIZER_FILES[0] or decoded == (text or "")
        expected.append(
            (doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded, decoded)
        )
    columns = "doc_id", "n_tokens", "token_ids", "decoded", "again"
    assert sorted_rows(result, *columns) == sort_tuples(expected)
    assert_extra_columns_unchanged(result)


def test_handles_empty_input(spark):
    assert encode_documents(
        documents(spark, []), tokenizer_file(TOKENIZER_FILES[0])
    ).isEmpty()
