"""Two independent feature views of a document: text content and page metadata."""

from __future__ import annotations

import operator
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlake.llm.frames import sanitize_text

# Unicode category prefixes for uppercase letters, other letters, digits, and punctuation/symbols.
_CHARACTER_CLASSES = [("Lu", "Lt"), ("L", "M"), ("N",), ("P", "S")]
_PROSE_PUNCTUATION = ".,;:'\"()-’“”«»、。，"
_NUM_CONTENT_FEATURES = 12
_METADATA_BUCKETS = {"source": 64, "lang": 16, "n_chars": 24}

METADATA_COLUMNS = list(_METADATA_BUCKETS)
VIEW_DIMENSIONS = {
    "content": _NUM_CONTENT_FEATURES,
    "metadata": sum(_METADATA_BUCKETS.values()),
}


def content_view() -> Column:
    """Compute language-agnostic character, word and repetition features over the full text."""

    def features(texts: pa.Array) -> pa.Array:
        classes = _character_classes()
        return pa.array(
            [_extract_content_features(text.as_py(), classes) for text in texts],
            pa.list_(pa.float64()),
        )

    return F.arrow_udf(features, "array<double>")(sanitize_text())


def metadata_view() -> Column:
    """One-hot encode the hashed source, the hashed language and the log2 length bucket."""
    log_length = F.floor(F.log2(F.greatest("n_chars", F.lit(1))))
    buckets = {
        "source": F.pmod(F.xxhash64("source"), F.lit(_METADATA_BUCKETS["source"])),
        "lang": F.pmod(F.xxhash64("lang"), F.lit(_METADATA_BUCKETS["lang"])),
        "n_chars": F.least(log_length, F.lit(_METADATA_BUCKETS["n_chars"] - 1)),
    }
    return F.concat(
        *(
            _one_hot(bucket.cast("int"), _METADATA_BUCKETS[name])
            for name, bucket in buckets.items()
        )
    )


def _one_hot(index: Column, width: int) -> Column:
    before, after = (F.array_repeat(F.lit(0.0), n) for n in (index, width - 1 - index))
    return F.concat(before, F.array(F.lit(1.0)), after)


def _character_classes() -> np.ndarray:
    """Map each code point up to U+FFFF to its class; whitespace and prose punctuation map to 4."""
    categories = np.array(
        [unicodedata.category(chr(code_point)) for code_point in range(0x10000)]
    )
    classes = np.full(len(categories), len(_CHARACTER_CLASSES), np.uint8)
    for class_id, prefixes in reversed(list(enumerate(_CHARACTER_CLASSES))):
        for prefix in prefixes:
            classes[np.strings.startswith(categories, prefix)] = class_id
    classes[[*map(ord, _PROSE_PUNCTUATION)]] = len(_CHARACTER_CLASSES)
    return classes


def _extract_content_features(text: str, classes: np.ndarray) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * _NUM_CONTENT_FEATURES
    lines = [line for line in text.splitlines() if line.strip()]
    code_units = np.frombuffer(text.encode("utf-16-le"), "<u2")
    uppercase, other_letters, digits, symbols = np.bincount(
        classes[code_units], minlength=5
    )[:4].tolist()
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    trigrams = np.sort(hashes[:-2] * 961 + hashes[1:-1] * 31 + hashes[2:])
    # Smooth the denominators so one uppercase letter or symbol does not dominate a short text.
    char_denom = len(code_units) + 10
    word_denom = len(words) + 2
    return [
        uppercase / char_denom,
        other_letters / len(code_units),
        digits / char_denom,
        symbols / char_denom,
        min(symbols / word_denom, 1) ** 0.5,
        sum(map(operator.eq, words, words[1:])) / word_denom,
        (len(words) - len(set(words))) / word_denom,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / word_denom,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        sum(line.rstrip()[-1] in ".?。" for line in lines) / len(lines),
        min((uppercase + other_letters) / len(words), 20) / 20,
        np.log(len(words)) / 10,
    ]
