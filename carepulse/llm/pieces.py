"""SentencePiece encoding and decoding with a batched Viterbi search.

Texts are cut into words, each with the spaces before it. Distinct words of
equal length are segmented together: keys of all their substrings are looked
up in the sorted keys of the vocabulary, and the best segmentation up to each
character is a maximum over arrays, which stores the length of the last piece.
Characters outside the vocabulary become byte pieces, so decoding gives back
every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table
from carepulse.llm.words import (
    SpanMemory,
    Words,
    gather_lists,
    larger_batches,
    mix,
    small_batches,
    text_bytes,
)

PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
BYTE_PENALTY = 10.0
"""How much less likely than the rarest piece a character outside the vocabulary is."""


class PieceCoder:
    """Pieces of a SentencePiece model with the log probability of each.

    A model of merge ranks has no probabilities. Its pieces are taken to
    follow Zipf's law: the probability falls with the rank.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        texts, ids, self.byte_ids = [], [], np.zeros(256, np.int32)
        size = model.get_piece_size()
        self.piece_bytes: list[bytes] = []
        for k in range(size):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                code = int(piece[3:5], 16)
                self.byte_ids[code] = k
                self.piece_bytes.append(bytes([code]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                self.piece_bytes.append(b"")
            else:
                self.piece_bytes.append(piece.replace(SPACE_MARK, " ").encode("utf-8"))
                texts.append(piece.replace(SPACE_MARK, " "))
                ids.append(k)
        order = np.arange(1, len(ids) + 1)
        scores = -np.log(order) - np.log((1 / order).sum())
        self.scores = np.zeros(size)
        self.scores[ids] = scores
        self.missing = float(scores.min()) - BYTE_PENALTY
        self.longest = max(map(len, texts))
        self.by_length = []
        for length in range(1, self.longest + 1):
            own = [k for k, text in enumerate(texts) if len(text) == length]
            codes = _code_points([texts[k] for k in own], length)
            key = _substring_keys(codes, length)[-1][:, 0] if own else np.empty(0, np.uint64)
            sort = np.argsort(key)
            self.by_length.append((key[sort], np.array([ids[k] for k in own], np.int64)[sort]))
        self.decode_first = np.concatenate([[0], np.cumsum([len(b) for b in self.piece_bytes])])
        self.decode_values = np.frombuffer(b"".join(self.piece_bytes), dtype=np.uint8)
        self.memory = SpanMemory(self.segment)

    def segment(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word's most likely segmentation."""
        out: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(sizes):
            own = np.flatnonzero(sizes == length)
            at_once = max(1, 4_000_000 // (int(length) * self.longest))
            for a in range(0, len(own), at_once):
                some = own[a : a + at_once]
                for k, ids in zip(some, self._advance([words[k] for k in some], int(length)), strict=True):
                    out[k] = ids
        return out

    def _advance(self, words: list[str], length: int) -> list[list[int]]:
        """Segment words of one length, all of them character by character."""
        codes = _code_points(words, length)
        found, gain = [], []
        for (keys, ids), own in zip(self.by_length, _substring_keys(codes, self.longest), strict=False):
            if len(keys):
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                hit = keys[place] == own
                found.append(np.where(hit, ids[place], -1))
                gain.append(np.where(hit, self.scores[ids[place]], -np.inf))
            else:
                found.append(np.full(own.shape, -1))
                gain.append(np.full(own.shape, -np.inf))
        gain[0] = np.where(found[0] < 0, self.missing, gain[0])
        best = np.zeros((len(words), length + 1))
        back = np.zeros((len(words), length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            options = np.stack(
                [best[:, end - n] + gain[n - 1][:, end - n] for n in range(1, min(end, self.longest) + 1)]
            )
            back[:, end] = options.argmax(axis=0) + 1
            best[:, end] = options.max(axis=0)
        lists: list[list[int]] = [[] for _ in words]
        row, end = np.arange(len(words)), np.full(len(words), length)
        while len(row):
            size = back[row, end]
            start = end - size
            for n in np.unique(size):
                of = np.flatnonzero(size == n)
                for r, s, piece in zip(row[of].tolist(), start[of].tolist(), found[n - 1][row[of], start[of]].tolist(), strict=True):
                    if piece >= 0:
                        lists[r].append(piece)
                    else:
                        lists[r].extend(self.byte_ids[list(words[r][s].encode("utf-8"))][::-1].tolist())
            more = start > 0
            row, end = row[more], start[more]
        return [ids[::-1] for ids in lists]

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin.

        A text starts with an extra space, as its first word would inside a
        text. Null and empty texts have no pieces.
        """
        data, at = text_bytes(texts)
        filled = np.diff(at) > 0
        data = np.insert(data, at[:-1][filled], 32)
        at = at + np.concatenate([[0], np.cumsum(filled)])
        space, line = data == 32, data == 10
        start = np.zeros(len(data), dtype=bool)
        start[1:] = space[1:] & ~space[:-1] | line[1:] | line[:-1]
        start[at[:-1][filled]] = True
        start = np.flatnonzero(start)
        words = Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, at))
        return self.memory.lists(words)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of id lists, each without its extra first space."""
        size = np.diff(self.decode_first)[ids]
        at = np.concatenate([[0], np.cumsum(size)])[first]
        data = gather_lists(self.decode_values, self.decode_first, ids).tobytes()
        return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


def _code_points(words: list[str], length: int) -> np.ndarray:
    raw = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, dtype="<u4").reshape(len(words), length).astype(np.uint64)


def _substring_keys(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each substring length, the keys of the substrings at every start."""
    keys = [mix(codes + np.uint64(1))]
    for n in range(1, min(longest, codes.shape[1])):
        keys.append(mix(keys[-1][:, :-1] * np.uint64(31) + codes[:, n:] + np.uint64(1)))
    return keys


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """The worker's coder of a model file; it keeps its words over all tasks of the worker."""
    return PieceCoder(path)


def piece_path(path: str | None = None) -> str:
    """``path``, or the SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def encode_pieces(docs: DataFrame, model: str | None = None, column: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each ``text`` as an array; an existing column is replaced."""
    small_batches(docs.sparkSession)
    file = piece_path(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, first = piece_coder(file).encode(texts)
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))

    return docs.withColumn(column, encode("text"))


def decode_pieces(docs: DataFrame, model: str | None = None, pieces: str = "pieces", column: str = "text") -> DataFrame:
    """``docs`` with the text of each array of piece ids; null and empty arrays give empty texts."""
    small_batches(docs.sparkSession)
    file = piece_path(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        first = np.concatenate([[0], np.cumsum(sizes)])
        return pa.array(piece_coder(file).decode(lists.flatten().to_numpy(), first), pa.string())

    return docs.withColumn(column, decode(pieces))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    docs = open_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = decode_pieces(encode_pieces(docs), column="decoded")
    return decoded.select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("exact")
    )
