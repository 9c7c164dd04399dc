"""A per-task wrapper for a BPE vocabulary in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coachlake.llm.arrays import slices_by_bytes

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 2_000
_MAX_BATCH_BYTES = 1 << 20
# Normalizer and pre-tokenizer settings under which whitespace only separates words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# A stem is Latin-1 letters up to ASCII punctuation or the word's end. Those steps only lowercase it.
_STEM_AND_REST = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@\[-`{-~].*|)$"


class Vocabulary:
    """Encodes without added special tokens, truncation or padding, and decodes every token."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_special = max(map(len, self._special), default=0)

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode a batch of texts, with the same results as calling `encode` on each.

        If the tokenizer config encodes words independently, BPE runs only once per distinct word
        in the batch, which is many times faster.
        """
        if not self._is_wordwise:
            yield from (self.encode(text.as_py()) for text in texts)
            return
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        encoded_words = self._encode_words(words.dictionary)
        for chunk in slices_by_bytes(texts, _MAX_BATCH_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            chunk_ids = encoded_words.take(words.indices[bounds[0] : bounds[-1]])
            joined = pc.binary_join(
                pa.ListArray.from_arrays(bounds - bounds[0], chunk_ids), b""
            )
            yield from (np.frombuffer(packed, ID_TYPE) for packed in joined.to_pylist())

    def decode(self, encodings: Sequence[np.ndarray]) -> pa.Array:
        """Decode each array of token IDs. Without a decoder, tokens are joined with spaces."""
        if self._tokenizer.decoder is not None:
            texts = (self._tokenizer.decode(ids.tolist(), False) for ids in encodings)
            return pa.array(texts, pa.string())
        offsets = np.cumsum([0, *map(len, encodings)])
        tokens = self._tokens.take(np.concatenate(encodings))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(self._tokenizer.get_vocab_size())
        return pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    @cached_property
    def _is_wordwise(self) -> bool:
        config = json.loads(self._definition)
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:-1]
            == [_WORDWISE_SPLIT]
            and all(re.fullmatch(r"[^\w\s]\S*", token) for token in self._special)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain stems directly with BPE, and only the remainders with the full pipeline."""
        parts = pc.extract_regex(words, _STEM_AND_REST)
        stems = pc.utf8_lower(pc.struct_field(parts, "stem").fill_null(""))
        remainders = pc.coalesce(pc.struct_field(parts, "rest"), words)
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        stem_tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer[1]
        packed = _packed_ids(stem_tokenizer, stems), _packed_ids(
            self._tokenizer, remainders
        )
        return pc.binary_join_element_wise(*packed, b"")


def _packed_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token IDs as bytes, encoding each distinct word only once."""
    distinct = words.dictionary_encode()
    ids = [np.zeros(0, ID_TYPE)]
    lengths = [[0]]
    for start in range(0, len(distinct.dictionary), _WORDS_PER_CALL):
        batch = distinct.dictionary[start : start + _WORDS_PER_CALL].to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
        )
    offsets = (np.cumsum(np.concatenate(lengths)) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).take(
        distinct.indices
    )
