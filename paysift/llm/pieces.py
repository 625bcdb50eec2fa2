"""Sub-word pieces with seeded merge-dropout, and their decoding.

Byte-pair merges run over all words of a slice at once: every round performs
each word's best merge.  A candidate merge is skipped when a hash of the seed,
the document and the candidate's place falls below the dropout rate, so a seed
always gives the same segmentation and another seed another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm.arrays import id_array, mix, slices

SPACE = "▁"
DROPOUT = 0.1
# Texts are turned into 32-bit characters and ranks, so slices are small.
SLICE_BYTES = 1 << 17
# Rows whose pieces are Python integers at once.
DECODED_ROWS = 64
_NEVER = np.int64(np.iinfo(np.int64).max)
_NONE = np.int64(np.iinfo(np.int32).max)
_PLACE = np.int64(0xFFFFFFFF)
_SLOTS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """The merges of a SentencePiece BPE model as lookup arrays."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                   for i in range(size)]
        ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the model joins words, which this encoder cuts apart")

        self.of_char = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.size = size
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        ranked = sorted(ids.values(), key=lambda i: -model.get_score(i))
        self.of_rank = np.array(ranked, np.int64)
        rank = {i: r for r, i in enumerate(ranked)}
        merges = [(ids[p[:k]] << 32 | ids[p[k:]], rank[i]) for p, i in ids.items()
                  for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        keys, values = (np.array(x, np.int64) for x in zip(*merges))
        slot = self._slot(keys)
        self.slot_key = np.full(_SLOTS, -1, np.int64)
        self.slot_value = np.full(_SLOTS, _NONE, np.int64)
        self.slot_key[slot], self.slot_value[slot] = keys, values
        lost = self.slot_key[slot] != keys
        order = np.argsort(keys[lost])
        self.more_keys, self.more_values = keys[lost][order], values[lost][order]
        self.crowded = np.zeros(_SLOTS, bool)
        self.crowded[slot[lost]] = True

        def plain(i: int) -> bytes:
            if model.is_byte(i):
                return bytes([int(pieces[i][3:5], 16)])
            return b"" if special[i] else pieces[i].replace(SPACE, " ").encode()
        self.bytes_of = [plain(i) for i in range(size)]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _FACTOR >> np.uint64(44)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair would merge into."""
        keys = left << np.int64(32) | right
        slot = self._slot(keys)
        found = np.where(self.slot_key[slot] == keys, self.slot_value[slot], _NONE)
        check = np.flatnonzero(self.crowded[slot] & (found == _NONE))
        if len(check):
            at = np.minimum(np.searchsorted(self.more_keys, keys[check]), len(self.more_keys) - 1)
            found[check] = np.where(self.more_keys[at] == keys[check], self.more_values[at], _NONE)
        return found

    def segment(self, texts: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of each text's."""
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        whole = "".join(" " + t for t in texts if t)
        chars = np.frombuffer(whole.encode("utf-32-le"), "<u4").astype(np.int64)
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        # The space mark itself, where a text has it, is left to the byte pieces.
        symbols = np.where(chars == ord(SPACE), self.size + chars, self.of_char[np.where(chars == 32, ord(SPACE), chars)])
        doc_starts = np.cumsum(lengths) - lengths
        space = chars == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[doc_starts[lengths > 0]] = True
        place_keys = np.repeat(keys, lengths) + (np.arange(len(chars)) - np.repeat(doc_starts, lengths)).astype(np.uint64) \
            if dropout else None
        limit = np.uint64(min(int(dropout * 2.0 ** 64), 2 ** 64 - 1))

        def candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            ranks = self.ranks(symbols[left], symbols[right])
            if place_keys is not None:
                some = np.flatnonzero(ranks != _NONE)
                drawn = mix(mix(place_keys[left[some]]) + place_keys[right[some]] * _FACTOR
                            + ranks[some].astype(np.uint64))
                ranks[some[drawn < limit]] = _NONE
            return np.where(ranks == _NONE, _NEVER, ranks << np.int64(32) | left)

        # Symbols of a word are linked to their neighbours.  The value of a
        # pair, kept at its left symbol, is its rank and then its place, so
        # that the smallest is the best-ranked piece and ties go to the left.
        n = len(chars)
        after = np.append(np.arange(1, n), -1)
        after[:-1][first[1:]] = -1
        before = np.arange(-1, n - 1)
        before[first] = -1
        value = np.full(n, _NEVER, np.int64)
        value[after >= 0] = candidates(np.flatnonzero(after >= 0), after[after >= 0])
        alive = np.ones(n, bool)
        places, starts = np.arange(n), np.flatnonzero(first)
        while len(starts):
            top = np.minimum.reduceat(value[places], starts)
            going = top != _NEVER
            if 4 * np.count_nonzero(going) < 3 * len(going):
                sizes = np.diff(np.append(starts, len(places)))
                places = places[np.repeat(going, sizes)]
                starts = np.cumsum(sizes[going]) - sizes[going]
            top = top[going]
            if not len(top):
                continue
            left = top & _PLACE
            right = after[left]
            beyond = after[right]
            symbols[left] = self.of_rank[top >> np.int64(32)]
            alive[right] = False
            value[right] = value[left] = _NEVER
            after[left] = beyond
            some = beyond >= 0
            before[beyond[some]] = left[some]
            value[left[some]] = candidates(left[some], beyond[some])
            ahead = before[left]
            some = ahead >= 0
            value[ahead[some]] = candidates(ahead[some], left[some])

        used = np.flatnonzero(alive)
        text_of = np.searchsorted(np.cumsum(lengths), used, "right")
        return self._with_bytes(symbols[used], np.bincount(text_of, minlength=len(texts)))

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters outside the vocabulary as byte pieces."""
        unknown = np.flatnonzero(ids >= self.size)
        if not len(unknown):
            return ids.astype(np.int32), counts
        spelled = [self.byte_ids[list(chr(c).encode())] for c in (ids[unknown] - self.size)]
        extra = np.zeros(len(ids), np.int64)
        extra[unknown] = [len(s) - 1 for s in spelled]
        text_of = np.repeat(np.arange(len(counts)), counts)
        counts = counts + np.bincount(text_of, extra, len(counts)).astype(np.int64)
        out = np.repeat(ids, extra + 1)
        firsts = (np.cumsum(extra + 1) - extra - 1)[unknown]
        out[np.concatenate([np.arange(f, f + len(s)) for f, s in zip(firsts, spelled)])] = np.concatenate(spelled)
        return out.astype(np.int32), counts

    def text(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = DROPOUT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts as piece ids: ``id``, ``text`` and ``pieces`` (array of int).

    Without dropout the ids are SentencePiece's own, but for texts that hold
    the space mark U+2581, which are spelled in bytes here so that they decode.
    Null and empty texts have no pieces.  Rows with a null id share one key, as
    do rows that repeat an id and a text.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in slices(batches, limit=SLICE_BYTES):
            keys = mix(id_array(batch.column("id")).astype(np.uint64) + mix(np.array([seed], np.uint64)))
            ids, counts = model.segment([t or "" for t in batch.column("text").to_pylist()], keys, dropout)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                names=["id", "text", "pieces"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(encode, "id long, text string, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` spell; null pieces spell
    an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in (b.slice(i, DECODED_ROWS) for b in batches for i in range(0, b.num_rows, DECODED_ROWS)):
            texts = [model.text(ids or []) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(decode, schema)
