"""Merge the token IDs of adjacent chunks so they exactly match the encoding of the full text.

A chunk boundary changes nearby tokens: it can split a word, prevent a merge or end a word early.
To correct this, a window around the boundary is re-encoded, both as two sides and as a whole. The
window doubles until, on each side, three encodings (the chunk, its side of the window and the whole
window) agree on a margin of tokens. Under BPE, whether two adjacent tokens are compatible does not
depend on more distant context, so the window's tokens can then be spliced in between the margins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import regex

EncodeFn = Callable[[str], np.ndarray]

_MARGIN_TOKENS = 4
# Unicode normalization can reorder a run of combining marks, so the window must extend past it.
_MARKS_AT_END = regex.compile(r"(?r)\p{M}*")
_MARKS_AT_START = regex.compile(r"\p{M}*")


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def concatenate(
    chunks: Sequence[EncodedText], encode: EncodeFn, window: int
) -> EncodedText:
    """Merge one or more consecutive chunks pairwise in a balanced binary tree.

    `window` is the initial number of characters on each side of a boundary. It must exceed the
    length of the longest special token.
    """
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left, right = (
        concatenate(half, encode, window) for half in (chunks[:middle], chunks[middle:])
    )
    window += len(_MARKS_AT_END.match(left.text)[0]) + len(
        _MARKS_AT_START.match(right.text)[0]
    )
    while (ids := _try_splice(left, right, encode, window)) is None:
        window *= 2
    return EncodedText(left.text + right.text, ids)


def _try_splice(
    left: EncodedText, right: EncodedText, encode: EncodeFn, window: int
) -> np.ndarray | None:
    """Return the token IDs of the concatenated texts, or None if the window is too small."""
    tail = left.text[-window:]
    head = right.text[:window]
    window_ids = encode(tail + head)
    left_splice = (
        (0, 0)
        if tail == left.text
        else _find_splice_point(left.ids, encode(tail), window_ids)
    )
    reversed_ids = right.ids[::-1], encode(head)[::-1], window_ids[::-1]
    right_splice = (0, 0) if head == right.text else _find_splice_point(*reversed_ids)
    if (
        left_splice is None
        or right_splice is None
        or left_splice[1] + right_splice[1] > len(window_ids)
    ):
        return None
    middle = window_ids[left_splice[1] : len(window_ids) - right_splice[1]]
    return np.concatenate(
        [
            left.ids[: left_splice[0]],
            middle,
            right.ids[len(right.ids) - right_splice[0] :],
        ]
    )


def _find_splice_point(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return how many chunk IDs to keep and window IDs to skip, or None if no margin matches.

    The overlap ends where the chunk ends and starts where the window starts. The margin is taken
    from its middle, away from both the chunk boundary and the window's edge.
    """
    stop = len(overlap_ids) // 2
    start = stop - _MARGIN_TOKENS
    offset = len(chunk_ids) - len(overlap_ids)
    encodings_match = (
        min(start, offset + start) >= 0
        and np.array_equal(overlap_ids[start:], chunk_ids[offset + start :])
        and np.array_equal(overlap_ids[:stop], window_ids[:stop])
    )
    return (offset + stop, stop) if encodings_match else None
