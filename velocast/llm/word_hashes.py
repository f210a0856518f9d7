"""64-bit hashes of the words of many texts at once, with array operations on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly; different seeds give unrelated results."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _near_hashes(seed: int) -> np.ndarray:
    return mix(np.arange(64 << 8, dtype=np.uint64), seed)


def hashes_at(letters: np.ndarray, places: np.ndarray, seed: int = 0) -> np.ndarray:
    """A number for each byte at each place in a word; those of the first 64 places are looked up."""
    near = _near_hashes(seed)
    out = near.take(np.minimum(places, 63) << 8 | letters)
    far = np.flatnonzero(places >= 64)
    out[far] = mix(places[far].astype(np.uint64) << np.uint64(8) | letters[far].astype(np.uint64), seed)
    return out


@lru_cache(maxsize=4)
def _byte_rules(fold_case: bool, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    letters = np.arange(256, dtype=np.int32)
    if fold_case:
        letters[65:91] = letters[97:123]
    separates = np.zeros(256, bool)
    separates[[32, *range(9, 14)]] = True
    if letters_only:
        separates[[i for i in range(128) if not chr(i).isalnum()]] = True
    return letters, separates


@dataclass(frozen=True)
class Words:
    """Hashes of all words in order, and for each text where its words begin (one entry more than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words from every word on, and whether they lie within one text."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = out * _ODD + self.hashes[k : k + n]
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return mix(out, size), owner[:n] == owner[size - 1 : size - 1 + n]


def hash_words(texts: pa.StringArray, fold_case: bool = False, letters_only: bool = False, seed: int = 0) -> Words:
    """Words are runs of bytes other than space, tab and line ends (9-13); ``fold_case`` lower-cases A-Z.

    With ``letters_only``, every ASCII sign that is no letter or digit separates words too.

    ``texts`` must have no nulls.  Another ``seed`` gives unrelated hashes.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    letters, separates = _byte_rules(fold_case, letters_only)
    inside = ~separates[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | np.concatenate([[True], ~inside[:-1]])))
    ends = np.flatnonzero(inside & (cut[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum(), dtype=np.int32)
    places -= np.repeat(firsts.astype(np.int32), sizes)
    hashes = mix(np.add.reduceat(hashes_at(letters[data[inside]], places, seed), firsts), 1)
    return Words(hashes, np.searchsorted(starts, offsets))
