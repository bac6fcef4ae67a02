"""Token ids of texts from a tokenizer file whose tokens never cross white space.

Texts are cut at white space and between ASCII letters, digits and
punctuation, where such a tokenizer cuts in any case. Each distinct piece is
encoded once by the tokenizers library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from carepulse.llm.words import SpanMemory, Words, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    """Kind of each byte. Apostrophes begin contractions, so they stay with their neighbours."""
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    for code in range(33, 127):
        char = chr(code)
        kinds[code] = _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _MARK
    kinds[ord("'")] = _OTHER
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    return kinds


TEXTS_AT_ONCE = 4096
_KINDS = _byte_kinds()
_CUT = np.zeros((5, 5), dtype=bool)
_CUT[_LETTER, [_DIGIT, _MARK]] = _CUT[[_DIGIT, _MARK], _LETTER] = True
_CUT[_DIGIT, [_DIGIT, _MARK]] = _CUT[_MARK, _DIGIT] = True


def split_tokens(data: np.ndarray, at: np.ndarray) -> Words:
    """Pieces of texts between which the tokenizer always cuts."""
    kinds = _KINDS[data]
    inside = kinds != _SPACE
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = _CUT[kinds[:-1], kinds[1:]] | ~inside[:-1] | ~inside[1:]
    cut[at] = True
    start = np.flatnonzero(inside & cut[:-1])
    end = np.flatnonzero(inside & cut[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, at))


class WordTokenizer:
    """Encodes Arrow columns of texts; equal to encoding each whole text by the library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.encode("utf-8") for token in added]
        self.memory = SpanMemory(self._encode)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        # in portions, as the library's results take far more memory than their ids
        return [
            e.ids for a in range(0, len(texts), TEXTS_AT_ONCE)
            for e in self.tokenizer.encode_batch_fast(texts[a : a + TEXTS_AT_ONCE], add_special_tokens=False)
        ]

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin. Null texts are empty."""
        data, at = text_bytes(texts)
        raw = data.tobytes()
        if any(token in raw for token in self.special):
            # a special token's name holds letters and marks, so these texts aren't cut
            whole = [raw[a:b].decode("utf-8") for a, b in zip(at[:-1], at[1:], strict=True)]
            lists = self._encode(whole)
            first = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
            return np.array([i for x in lists for i in x], dtype=np.int32), first
        return self.memory.lists(split_tokens(data, at))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer of a file; it keeps its words over all tasks of the worker."""
    return WordTokenizer(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
