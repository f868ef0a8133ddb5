"""Find passages of benchmark items in documents with a Wu-Manber search.

Both sides are reduced to lower-case words with one space between them. The
patterns are all windows of ten consecutive words of an item, spaces at both
ends included. A table tells for each block of bytes how far the search may
jump: over a block that no pattern holds, by almost a whole pattern. Where
the jump is nil, the patterns whose leading part ends in that block are
compared byte by byte. Many stretches of the text are searched side by side,
each with a position of its own. Patterns of much different length have
tables of their own, since the shortest one bounds the jumps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from payprep.llm.arrays import gather_runs, offsets_of, text_steps

WINDOW_WORDS = 10
#: Item text that one pass over the documents searches for; more items take further passes.
PASS_BYTES = 8_000_000
#: Patterns shorter than each of these are searched apart from the longer ones.
LENGTH_CLASSES = (8, 16, 32)
#: Bytes of text that one search position covers.
STRETCH = 1024

_SPACE, _END = 32, 1
_FOLD = np.full(256, _SPACE, np.uint8)
for _range in (range(48, 58), range(97, 123), range(128, 256)):
    _FOLD[_range] = _range
_FOLD[65:91] = range(97, 123)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def fold_words(texts: list[str | None]) -> np.ndarray:
    """All texts as lower-case words with single spaces around them; each text ends with byte 1."""
    raw = [(t or "").encode() for t in texts]
    data = _FOLD[np.frombuffer(b" " + b"".join(t + b" \1 " for t in raw), np.uint8)]
    data[np.cumsum([len(t) + 3 for t in raw], dtype=np.int64) - 1] = _END
    keep = data != _SPACE
    keep[1:] |= data[:-1] != _SPACE
    keep[0] = True
    return data[keep]


def _word_starts(folded: np.ndarray) -> np.ndarray:
    """Marks the first byte of each word."""
    starts = folded > _SPACE
    starts[1:] &= folded[:-1] == _SPACE
    return starts


class _Patterns:
    """Windows of one length class, as places in the folded item text."""

    def __init__(self, items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        self.least = int(lengths.min())
        self.block = min(8, self.least)
        self._mask = np.uint64(2 ** (8 * self.block) - 1)
        blocks = _blocks(items)
        last = blocks[starts + self.least - self.block] & self._mask
        order = np.argsort(last, kind="stable")
        self._items, self._last = items, last[order]
        self._starts, self._lengths, self._owners = starts[order], lengths[order], owners[order]
        bits = max(16, int(16 * lengths.sum() / WINDOW_WORDS).bit_length())
        self._shift = np.uint64(64 - min(bits, 26))
        self._jumps = np.full(1 << min(bits, 26), self.least - self.block + 1, np.int32)
        for jump in range(self.least - self.block, -1, -1):
            self._jumps[self._slot(blocks[starts + self.least - self.block - jump] & self._mask)] = jump

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * _SPREAD) >> self._shift).astype(np.int64)

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Occurrences in a folded text: starts, lengths and owners."""
        blocks = _blocks(text)
        at = np.arange(self.least - self.block, len(text) - self.block + 1, STRETCH)
        end = np.minimum(at + STRETCH, len(text) - self.block + 1)
        found = []
        while len(at):
            jumps = self._jumps[self._slot(blocks[at] & self._mask)]
            found.append(at[jumps == 0])
            at = at + np.maximum(jumps, 1)
            open_ = at < end
            at, end = at[open_], end[open_]
        at = np.concatenate(found) if found else at
        last = blocks[at] & self._mask
        first, after = np.searchsorted(self._last, last), np.searchsorted(self._last, last, side="right")
        at, first, counts = at[after > first], first[after > first], (after - first)[after > first]
        for part in np.array_split(np.arange(len(at)), counts.sum() // 50_000 + 1) if len(at) else ():
            pattern = gather_runs(np.arange(len(self._last)), first[part], counts[part])
            start = np.repeat(at[part], counts[part]) - (self.least - self.block)
            fits = start + self._lengths[pattern] <= len(text)
            pattern, start = pattern[fits], start[fits]
            if not len(pattern):
                continue
            lengths = self._lengths[pattern]
            same = gather_runs(text, start, lengths) == gather_runs(self._items, self._starts[pattern], lengths)
            equal = np.logical_and.reduceat(same, offsets_of(lengths)[:-1])
            yield start[equal], lengths[equal], self._owners[pattern[equal]]


def _blocks(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one integer; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text) + 1,), "<u8", padded, 0, (1,))


def build_patterns(texts: list[str | None]) -> list[_Patterns]:
    """All windows of the items, by length class. An item of fewer words is one window."""
    items = fold_words(texts)
    starts = np.flatnonzero(_word_starts(items))
    owners = np.searchsorted(np.flatnonzero(items == _END), starts)
    ends = np.append(starts[1:], len(items))
    text_end = np.flatnonzero(items == _END)[owners] if len(starts) else starts
    ends = np.minimum(ends, text_end)
    words = np.bincount(owners, minlength=len(texts))
    number = np.arange(len(starts)) - offsets_of(words)[:-1][owners]
    size = np.minimum(words[owners], WINDOW_WORDS)
    first = np.flatnonzero(number + size <= words[owners])
    begin = starts[first] - 1
    length = ends[first + size[first] - 1] - begin
    kind = np.searchsorted(LENGTH_CLASSES, length, side="right")
    return [_Patterns(items, begin[kind == k], length[kind == k], owners[first][kind == k]) for k in np.unique(kind)]


def find_items(texts: list[str | None], patterns: list[_Patterns]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words; a mark for each word of all texts that an item covers; pairs of text and item."""
    folded = fold_words(texts)
    starts = _word_starts(folded)
    ends = np.flatnonzero(folded == _END)
    word = np.cumsum(starts)
    edges, pairs = np.zeros(int(word[-1]) + 1 if len(word) else 1, np.int64), []
    for group in patterns:
        for start, length, owner in group.search(folded):
            np.add.at(edges, word[start + 1] - 1, 1)
            np.add.at(edges, word[start + length - 2], -1)
            pairs.append(np.unique(np.stack([np.searchsorted(ends, start), owner], axis=1), axis=0))
    found = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
    return np.diff(word[ends], prepend=0) if len(ends) else ends, np.cumsum(edges[:-1]) > 0, found


def mark_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add what each document shares with the items.

    ``n_words`` is its number of words, ``spans`` the runs of its words that
    occurring windows cover (first word, and the word after the last) and
    ``items`` the ids, as text and without repeats, of the items these come
    from. A null or wordless document has no words; neither gives a window as
    an item. Items with a null id mark words but aren't listed. Equal rows
    get equal results. Columns with the three names are replaced.

    Items are read to the driver, at most ``PASS_BYTES`` of text at a time,
    and each such part is one pass over the documents.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // PASS_BYTES) or 1
    out = docs.drop("n_words", "spans", "items")
    fields = [StructField("n_words", LongType()), StructField("spans", SPANS), StructField("items", ArrayType(StringType()))]
    kept, at = StructType(out.schema.fields), out.columns.index(text)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r["id"] for r in part], [r["text"] for r in part]))
        out = out.mapInArrow(_marker(shared, at, len(kept), number > 0), StructType([*kept.fields, *fields]))
    return out


def _marker(shared, at: int, n_kept: int, again: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        patterns = build_patterns(texts)
        for batch in batches:
            for step in text_steps(batch, at):
                words, covered, pairs = find_items(step.column(at).to_pylist(), patterns)
                names = [set() for _ in words]
                for row, owner in pairs.tolist():
                    if ids[owner] is not None:
                        names[row].add(ids[owner])
                first = offsets_of(words)
                if again:  # add what earlier passes found
                    for row, (spans, items) in enumerate(zip(step.column(n_kept + 1).to_pylist(), step.column(n_kept + 2).to_pylist(), strict=True)):
                        names[row].update(items)
                        for span in spans:
                            covered[first[row] + span["start"] : first[row] + span["end"]] = True
                yield pa.record_batch(
                    [*step.columns[:n_kept], pa.array(words, pa.int64()), _spans(covered, first), pa.array(map(sorted, names), pa.list_(pa.string()))],
                    [*step.schema.names[:n_kept], "n_words", "spans", "items"],
                )

    return run


def _spans(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of covered words in each text, counted from the text's first word."""
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1]
    closes[:-1] &= ~covered[1:]
    edge = first[(first > 0) & (first < len(covered))]  # a run ends with its text
    opens[edge] |= covered[edge]
    closes[edge - 1] |= covered[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(first, start, side="right") - 1
    values = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(end - first[row])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), values)
