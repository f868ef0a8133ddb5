"""Encoding texts piece by piece, each distinct piece once.

Byte-level tokenizers split a text into pieces and merge within each. A
piece never spans the point between a non-space and the space after it, nor
the point before a space that precedes a non-space. Cutting there is cheap
and gives units, usually a word with the space before it and the mark after
it. A task splits each distinct unit into pieces once, encodes each distinct
piece once and looks up the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import regex

from payprep.llm.arrays import gather_runs, offsets_of

#: How the public byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct units and pieces that a task remembers before it starts afresh.
REMEMBERED = 200_000


#: Marks that often end a word, and their keys as pieces.
_MARKS = {mark: " " + mark for mark in ".,;:!?"}


class _Numbers(dict):
    """Numbers keys in order of first use."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def split_units(text: str) -> list[str]:
    """Cut a text where no token can span, whatever white space it holds."""
    units: list[str] = []
    for i, part in enumerate(text.split(" ")):
        follows_space = i > 0 and (not units[-1] or units[-1][-1].isspace())
        if follows_space and (not part or part[0].isspace()):
            units[-1] += " " + part
        else:
            units.append(" " + part if i else part)
    return units


class PieceEncoder:
    """Encodes lists of texts with ``encode``, which takes distinct pieces.

    ``encode`` returns the ids of all its pieces in one array and the number
    of ids of each. A key without a leading space stands for a space and
    that word; a key with one stands for the text after it.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self._remembered = remembered
        self._encode, self._pattern, self._plain = encode, regex.compile(pattern), pattern == SPLIT_PATTERN
        self._reset()

    def _reset(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(1 << 16, np.int32)
        self._used = 0
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._rough = np.zeros(0, bool)

    def _pieces(self, key: str) -> list[str]:
        """The keys of a unit's pieces."""
        pieces = self._pattern.findall(key[1:] if key[:1] == " " else " " + key)
        return [p[1:] if p[0] == " " and p[1:2] != " " else " " + p for p in pieces]

    def _learn(self) -> None:
        """Encode the units first met since the last call."""
        known, numbers = len(self._starts), self._numbers
        if len(numbers) == known:
            return
        keys, single, joined, counts, parts, rough = _last(numbers, len(numbers) - known), [], [], [], [], []
        for at, key in enumerate(keys):  # new pieces join the end of the list
            if self._plain and key.isalpha():  # most units are a word, or a word and one mark
                single.append(at)
                continue
            if self._plain and key[-1:] in _MARKS and key[:-1].isalpha():
                pieces = (key[:-1], _MARKS[key[-1]])
            else:
                pieces = self._pieces(key)
                if not key or (key[0] != " " and key[0].isspace()):
                    rough.append(known + at)
                if pieces == [key]:
                    single.append(at)
                    continue
            for piece in pieces:
                number = numbers[piece]
                parts.append(number)
                if number == known + len(keys):
                    keys.append(piece)
            joined.append(at)
            counts.append(len(pieces))
        ids, lengths = self._encode([keys[i][1:] if keys[i][:1] == " " else " " + keys[i] for i in single])
        grown = np.zeros(len(keys), np.int64)
        self._lengths, self._starts = np.concatenate([self._lengths, grown]), np.concatenate([self._starts, grown])
        at = known + np.array(single, np.int64)
        self._lengths[at], self._starts[at] = lengths, self._used + offsets_of(lengths)[:-1]
        self._store(ids)
        pieces = np.array(parts, np.int64)
        ends = offsets_of(self._lengths[pieces])[offsets_of(np.array(counts, np.int64))]
        at = known + np.array(joined, np.int64)
        ids = gather_runs(self._ids, self._starts[pieces], self._lengths[pieces])
        self._lengths[at], self._starts[at] = np.diff(ends), self._used + ends[:-1]
        self._store(ids)
        # After white space these would merge with it, so texts that hold them are cut with care.
        self._rough = np.concatenate([self._rough, grown.astype(bool)])
        self._rough[rough] = True

    def _store(self, ids: np.ndarray) -> None:
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(self._used // 2 + 2 * len(ids), np.int32)])
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's offsets in it."""
        if len(self._numbers) > self._remembered:
            self._reset()
        units, ends = self._number(texts)
        if self._rough[units].any():
            rough = set((np.searchsorted(ends, np.flatnonzero(self._rough[units]), side="right") - 1).tolist())
            units, ends = self._number(texts, rough)
        lengths = self._lengths[units]
        return gather_runs(self._ids, self._starts[units], lengths), offsets_of(lengths)[ends]

    def _number(self, texts: Sequence[str | None], rough: frozenset[int] | set[int] = frozenset()) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts as numbers, and each text's offsets in them."""
        number, found, counts = self._numbers.__getitem__, [], []
        for row, text in enumerate(texts):
            if row in rough:
                parts = [" " + unit for unit in split_units(text)]
            else:
                parts = (text or "").split(" ")
                parts[0] = " " + parts[0]
            found.append(np.fromiter(map(number, parts), np.int64, len(parts)))
            counts.append(len(parts))
        self._learn()
        return np.concatenate(found) if found else np.zeros(0, np.int64), offsets_of(np.array(counts, np.int64))


def _last(numbers: dict, n: int) -> list[str]:
    """The n newest keys, oldest first."""
    keys = reversed(numbers)
    return [next(keys) for _ in range(n)][::-1]
