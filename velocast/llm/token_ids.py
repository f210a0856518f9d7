"""Token ids of whole texts, with the tokenizer run once per distinct word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

_SPACE = "\t-\r \x85\xa0  -     　"
#: A byte-level tokenizer never joins what these pieces separate: a word takes at most one space before it.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Places(dict):
    """Numbers new pieces in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        place = self[piece] = len(self)
        self.fresh.append(piece)
        return place


class WordEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    The ids equal those of encoding each whole text without special tokens.
    A text is cut where such a tokenizer always cuts, and the ids of each
    distinct piece are kept, up to ``max_words`` pieces; then it starts anew.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 800_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # The tokenizer takes these strings out of a text first; what stands around them is encoded on its own.
        added = sorted((re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(added)})") if added else None
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._places = _Places()
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
        self._ids = np.concatenate([self._ids, flat])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``end_id`` after each text, and the end of each text in it."""
        if len(self._places) > self._max_words:
            self._forget()
        if not len(self._places):
            self._places[""] = 0
            self._ids, self._ends = np.zeros(1, np.uint32), np.array([0, 1], np.int64)
        self._ids[0] = end_id
        pieces: list[str] = []
        stops = []
        for text in texts:
            if self._added and self._added.search(text):
                for i, part in enumerate(self._added.split(text)):
                    pieces += [part] if i % 2 else _PIECE.findall(part)
            else:
                pieces += _PIECE.findall(text)
            pieces.append("")
            stops.append(len(pieces))
        places = np.fromiter(map(self._places.__getitem__, pieces), np.int64, len(pieces))
        if self._places.fresh:
            self._learn(self._places.fresh)
            self._places.fresh = []
        starts = self._ends[places]
        sizes = self._ends[places + 1] - starts
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, ends[np.array(stops, np.int64) - 1] if stops else np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process, so that a task starts with the words that earlier tasks have met."""
    return WordEncoder(tokenizer_file)
