"""Byte-level BPE with numpy: many pieces merge at once in padded matrices.

Distinct pieces of about equal length form the rows of one matrix. In each
round every row merges its leftmost pair of lowest rank; the row is then
closed up, and only the two pairs beside the merge are looked up again, in
an open-addressed hash table. Rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from payprep.llm.arrays import add_columns, gather_runs, offsets_of, text_bytes
from payprep.llm.units import SPLIT_PATTERN, PieceEncoder

#: Longer pieces merge one by one with a heap, since a matrix costs their length in every round.
MATRIX_BYTES = 256
_NONE = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Read a rank file: one token in base64 and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PairTable:
    """Rank of the token that two neighbouring tokens form, if the vocabulary has it."""

    def __init__(self, ranks: dict[bytes, int]):
        keys, values = [], []
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        self.pairs = dict(zip(keys, values, strict=True))
        bits = max(10, (4 * len(keys)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, _NONE, np.int32)
        left, values = np.array(keys, np.int64), np.array(values, np.int32)
        slots = self._slots(left)
        while len(left):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = left[free]
            placed = self._keys[slots] == left
            self._ranks[slots[placed]] = values[placed]
            left, values, slots = left[~placed], values[~placed], (slots[~placed] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; the largest integer where there is none (-1 is no token)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys)
        held = self._keys[slots]
        out = np.where(held == keys, self._ranks[slots], _NONE)
        rest = np.flatnonzero((held != keys) & (held >= 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & self._mask
            held = self._keys[slots[rest]]
            hit = held == keys[rest]
            out[rest[hit]] = self._ranks[slots[rest[hit]]]
            rest = rest[~hit & (held >= 0)]
        out[(left < 0) | (right < 0)] = _NONE
        return out


class BytePairCoder:
    """Encodes texts to ids by merge ranks, and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._whole, self._table = ranks, PairTable(ranks)
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        if (self._bytes < 0).any():
            raise ValueError("a byte-level vocabulary needs a token for each of the 256 bytes")
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._token_lengths = np.array(list(map(len, tokens)), np.int64)
        self._token_starts = offsets_of(self._token_lengths)[:-1]
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.encode = PieceEncoder(lambda pieces: self.merge([p.encode() for p in pieces]), pattern)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after the other."""
        return gather_runs(self._token_bytes, self._token_starts[ids], self._token_lengths[ids])

    def decoded_lengths(self, ids: np.ndarray) -> np.ndarray:
        return self._token_lengths[ids]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and the number of ids of each."""
        result: list[np.ndarray | None] = [None] * len(pieces)
        widths: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self._whole.get(piece)) is not None:
                result[i] = np.array([whole], np.int32)
            elif len(piece) > MATRIX_BYTES:
                result[i] = self._merge_long(piece)
            else:
                widths.setdefault(len(piece) if len(piece) < 8 else -(-len(piece) // 4) * 4, []).append(i)
        parts, rows = [x for x in result if x is not None], [i for i, x in enumerate(result) if x is not None]
        lengths = np.zeros(len(pieces), np.int64)
        lengths[rows] = [len(x) for x in parts]
        order, flat = [np.array(rows, np.int64)], [np.concatenate(parts) if parts else np.zeros(0, np.int32)]
        for width, members in widths.items():
            at = np.array(members, np.int64)
            data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8).reshape(-1, width)
            real = np.arange(width) < np.array([len(pieces[i]) for i in members])[:, None]
            for done, tokens in self._merge_matrix(np.where(real, self._bytes[data], -1)):
                held = tokens >= 0
                lengths[at[done]] = held.sum(axis=1)
                order.append(at[done])
                flat.append(tokens[held])
        placed = np.concatenate(order)
        starts = np.zeros(len(pieces), np.int64)
        starts[placed] = offsets_of(lengths[placed])[:-1]
        return gather_runs(np.concatenate(flat), starts, lengths), lengths

    def _merge_matrix(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all rows; yield the numbers and tokens of rows as they finish. -1 pads."""
        rows = np.arange(len(tokens))
        ranks = self._table(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1) if tokens.shape[1] > 1 else np.zeros((len(tokens), 0), np.int32)
        while len(rows):
            if not ranks.shape[1]:
                yield rows, tokens
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == _NONE
            if ended.any():
                yield rows[ended], tokens[ended]
                keep = ~ended
                rows, tokens, ranks, at, best = rows[keep], tokens[keep], ranks[keep], at[keep], best[keep]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            tokens[line, at] = best
            columns = np.arange(tokens.shape[1] - 1)
            tokens = np.where(columns > at[:, None], tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(columns[:-1] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            left = np.flatnonzero(at > 0)
            if len(left):
                ranks[left, at[left] - 1] = self._table(tokens[left, at[left] - 1], best[left])
            right = np.flatnonzero(at < ranks.shape[1])
            if len(right):
                ranks[right, at[right]] = self._table(best[right], tokens[right, at[right] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap over a linked list."""
        pairs, n = self._table.pairs, len(piece)
        tokens = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)) if (rank := pairs.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (new := pairs.get(tokens[x] << 32 | tokens[y])) is not None:
                    heapq.heappush(heap, (new, x, tokens[x], tokens[y]))
        return np.array([t for t in tokens if t >= 0], np.int32)


@lru_cache(maxsize=2)
def _coder(ranks: bytes, pattern: str) -> BytePairCoder:
    """One coder for each vocabulary in a Python worker, kept across tasks."""
    return BytePairCoder(parse_ranks(ranks), pattern)


def _binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of consecutive runs of ``data``; offsets count its elements."""
    offsets = np.ascontiguousarray(offsets * data.itemsize, np.int64)
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return column.cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", to: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add column ``to``: the texts' token ids, as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file. A null or empty text has no
    ids (an empty value, not null). Equal rows stay as they are; the other
    columns, whatever their names, aren't touched, except one named ``to``,
    which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = _coder(shared.value, pattern).encode(texts.to_pylist())
        return [_binaries(ids.astype("<u4"), offsets)]

    return add_columns(docs, text, [StructField(to, BinaryType())], encode)


def decode_ids(encoded: DataFrame, ranks: bytes, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add column ``to``: the bytes that the ids of ``encode_texts`` stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(column: pa.Array) -> list[pa.Array]:
        coder = _coder(shared.value, SPLIT_PATTERN)
        data, offsets = text_bytes(column)
        tokens = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
        ends = offsets_of(coder.decoded_lengths(tokens))
        return [_binaries(coder.decode(tokens), ends[offsets // 4])]

    return add_columns(encoded, ids, [StructField(to, BinaryType())], decode)
