"""Statistics of whole texts, computed with array operations on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from velocast.llm.word_hashes import Words, hash_words

#: Shares of capitals, digits, marks (``.,;:!?``) and other signs are of all bytes; lengths are in bytes.
STATISTICS = (
    "n_words", "capital_share", "digit_share", "mark_share", "sign_share", "space_share", "word_length",
    "different_words", "different_pairs", "line_length", "different_lines",
)
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?", "\"#$%&'()*+-/<=>@[\\]^_`{|}~", " \t\n\v\f\r")


def _kind_of_byte() -> np.ndarray:
    kind = np.full(256, len(_KINDS))
    for k, characters in enumerate(_KINDS):
        kind[[ord(c) for c in characters]] = k
    return kind


def _different(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The share of different hashes among all those that a text owns; 0 if it has none."""
    bits = len(sizes).bit_length()
    keys = np.sort(hashes >> np.uint64(bits) | owner.astype(np.uint64) << np.uint64(64 - bits))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    owners = (keys[first] >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(owners, minlength=len(sizes)) / np.maximum(sizes, 1)


def _lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hashes of lines: spaces and tabs no longer separate once they are replaced."""
    joined = data.copy()
    joined[data == 32] = 1
    joined[data == 9] = 2
    return hash_words(pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined)))


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """A row of :data:`STATISTICS` for each text, all 0 for an empty one.  ``texts`` must have no nulls."""
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    if not n or offsets[-1] == offsets[0]:
        return np.zeros((n, len(STATISTICS)))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    sizes = np.diff(offsets)
    width = len(_KINDS) + 1
    kinds = np.bincount(np.repeat(np.arange(n) * width, sizes) + _kind_of_byte()[data], minlength=n * width).reshape(n, width)
    shares = kinds[:, :-1] / np.maximum(sizes, 1)[:, None]
    words, lines = hash_words(texts), _lines(data, offsets)
    n_words, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
    word_owner = np.repeat(np.arange(n), n_words)
    pairs, inside = words.shingles(2)
    return np.stack([
        n_words, *shares.T, (sizes - kinds[:, -2]) / np.maximum(n_words, 1),
        _different(words.hashes, word_owner, n_words),
        _different(pairs[inside], word_owner[: len(pairs)][inside], n_words - 1),
        sizes / np.maximum(n_lines, 1),
        _different(lines.hashes, np.repeat(np.arange(n), n_lines), n_lines),
    ], 1)
