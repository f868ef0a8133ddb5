"""Remove every long byte string that occurs more than once in a corpus.

A string of ``length`` bytes is compared by its 64-bit fingerprint. One for
each byte of a large corpus would be too many to shuffle, so the texts
themselves decide which to compare. In every window of ``length`` bytes the
shorter string of lowest fingerprint is its anchor. Equal windows have equal
anchors, so a window whose anchor occurs in no other text is settled.

1. Texts send their anchors, each with a fingerprint of its surroundings, as
   far as a window with that anchor can reach. Surroundings that occur in
   several texts are repeated as a whole, and need no closer look. So it is
   inside copies.
2. Where an anchor has different surroundings, as where copies begin and end,
   one text for each kind sends the fingerprints of the windows in them. Texts
   whose surroundings are theirs alone get back those that other texts sent.
3. Each text loses its repeated surroundings, its shared windows, and the
   windows that occur twice in itself.

Equal texts count as one text with copies, which is removed altogether if it
is long enough.

Strings can also be runs of whole words: then each word takes the place of a
byte, by its fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from payprep.llm.arrays import gather_runs, offsets_of, text_bytes, text_steps
from payprep.llm.shingles import mix
from payprep.llm.tables import saved

LENGTH = 400
#: Share of a window's length that its anchor has.
ANCHOR_SHARE = 0.75

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_LAST = np.uint64(2**64 - 1)
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of some texts begin.

    Words lie between ASCII white space. Kana and Chinese characters, which
    are written without spaces, begin a word each.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    opens[edge] = inside[edge]
    return np.flatnonzero(opens | ((data >= 0xE3) & (data <= 0xE9)))


def _word_prints(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each word, without the white space after it."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(first, prepend=0, append=len(data)))
    letters = mix((place.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE) + data)
    letters[(data == 32) | ((data >= 9) & (data <= 13))] = 0
    return mix(np.add.reduceat(letters, first))


def _extremes(values: np.ndarray, width: int, combine: np.ufunc, blank: np.uint64) -> np.ndarray:
    """``combine`` over each run of ``width`` values, from prefixes and suffixes of blocks."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, blank)]).reshape(-1, width)
    before, after = combine.accumulate(blocks, axis=1).ravel(), combine.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return combine(after[: n - width + 1], before[width - 1 : n])


class Windows:
    """Fingerprints of all windows of some texts, their anchors, and where these are, in bytes or in words."""

    def __init__(self, column: pa.Array, length: int, words: bool = False):
        self.data, self.offsets = text_bytes(column)
        if words:
            first = word_starts(self.data, self.offsets)
            self.data, self.offsets = _word_prints(self.data, first), np.searchsorted(first, self.offsets)
        self.length = length
        n, size = len(self.data), max(1, int(length * ANCHOR_SHARE))
        width = length - size + 1
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(counts.sum()) + np.repeat(self.offsets[:-1] - offsets_of(counts)[:-1], counts)
        self.end = self.start + length
        if not len(self.start):
            self.print = self.anchor = self.spot_anchor = self.spot_print = np.zeros(0, np.uint64)
            self.spot_row = self.spot_start = self.spot_end = self.start
            return
        power = np.multiply.accumulate(np.full(n, _BASE, np.uint64))
        inverse = np.multiply.accumulate(np.full(n, pow(_BASE, -1, 2**64), np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data if words else _BYTES[self.data]) * power, out=sums[1:])
        self.print = mix((sums[self.end] - sums[self.start]) * inverse[self.start])
        short = mix((sums[size:] - sums[:-size]) * inverse[: n + 1 - size])
        self.anchor = _extremes(short, width, np.minimum, _LAST)[self.start]
        around = np.zeros(len(short) + width - 1, np.uint64)  # a place is an anchor if a window that holds it has its value
        around[self.start + width - 1] = self.anchor
        spot = np.flatnonzero(_extremes(around, width, np.maximum, np.uint64(0)) == short)
        row = np.searchsorted(self.offsets, spot, side="right") - 1
        start, end = np.maximum(spot + size - length, self.offsets[row]), np.minimum(spot + length, self.offsets[row + 1])
        whole = (spot + size <= end) & (end - start >= length)  # else it belongs to a neighbouring text's window
        self.spot_row, self.spot_anchor, self.spot_start, self.spot_end = row[whole], short[spot[whole]], start[whole], end[whole]
        self.spot_print = mix((sums[self.spot_end] - sums[self.spot_start]) * inverse[self.spot_start])

    def within(self, start: np.ndarray, end: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """The windows inside some spots' surroundings that have the spot's anchor."""
        first, last = np.searchsorted(self.start, start), np.searchsorted(self.start, end - self.length, side="right")
        inside = gather_runs(np.arange(len(self.start)), first, last - first)
        return np.unique(inside[self.anchor[inside] == np.repeat(anchor, last - first)])

    def cover(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Marks the bytes of some runs."""
        n = len(self.data) + 1
        return np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0

    def repeated_within(self) -> np.ndarray:
        """Which windows occur twice in their own text."""
        keys = self.print + mix(self.row.astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        out = np.zeros(len(keys), bool)
        out[order[1:][same]] = out[order[:-1][same]] = True
        return out


def _among(values: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which values are in the list of their own text."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
    out, asked = np.zeros(len(values), bool), np.flatnonzero(sizes[row] > 0) if len(row) else row
    if len(asked):
        listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        keys = np.sort(mix(listed + mix(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64))))
        own = mix(values[asked] + mix(row[asked].astype(np.uint64)))
        out[asked] = keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own
    return out


def _rows(step: pa.RecordBatch, row: np.ndarray, *prints: np.ndarray) -> pa.RecordBatch:
    """The different fingerprints of each text."""
    order = np.lexsort((*prints[::-1], row))
    columns = [c[order] for c in (row, *prints)]
    new = np.ones(len(row), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return pa.record_batch([step.column("id").take(pa.array(columns[0][new])), *(c[new].view(np.int64) for c in columns[1:])], ["id", "print", "around"][: 1 + len(prints)])


def _mapped(texts: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in text_steps(batch):
                yield work(step)

    return texts.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, to: str = "kept", characters: bool = False, words: bool = False) -> DataFrame:
    """Add what is left of each text without the strings of ``length`` bytes that occur elsewhere.

    With ``words``, strings are runs of ``length`` whole words, whatever white
    space lies between them, and each word goes with the white space after it.

    ``spans`` are the removed runs of bytes (first, and the one after the
    last) and ``to`` the remaining bytes, which may begin or end inside a
    character; with ``characters``, one that loses a byte goes as a whole. All occurrences go, overlapping ones too, and those within one
    text. Strings are judged in the original texts, as UTF-8, and never reach
    from one text into the next. Null, empty and shorter texts lose nothing;
    null leaves no bytes. Rows may be repeated or lack any other value; of
    their columns only those named ``spans`` and ``to`` are replaced.
    """
    docs = docs.drop("spans", *([to] if to != text else []))
    fields = docs.schema.fields
    plain = docs.toDF(*(f"c{i}" for i in range(len(fields))))
    at = docs.columns.index(text)
    named = plain.withColumns({"id": F.xxhash64(f"c{at}"), "check": F.xxhash64(F.lit(1), f"c{at}")})
    texts = named.where(F.octet_length(f"c{at}") >= length).select("id", F.col(f"c{at}").alias("text"))
    copies = named.where(F.octet_length(f"c{at}") >= length).groupBy("id", "check").count().where("count > 1").groupBy("id").agg(F.max("check").alias("copied"))

    def sample(step: pa.RecordBatch) -> pa.RecordBatch:
        found = Windows(step.column("text"), length, words)
        return _rows(step, found.spot_row, found.spot_anchor, found.spot_print)

    anchors = saved(_mapped(texts, sample, "id long, print long, around long"), "anchors")
    shared = anchors.groupBy("print").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    kinds = saved(anchors.join(shared, "print", "left_semi").groupBy("print", "around").agg(F.min("id").alias("low"), F.max("id").alias("high")), "kinds")
    mixed = kinds.groupBy("print").count().where("count > 1").select("print", F.lit(True).alias("mixed"))
    kinds = kinds.join(mixed, "print", "left").where("mixed or low <> high")
    repeated = kinds.where("low <> high").select("print", "around")
    repeated = anchors.join(repeated, ["print", "around"]).select("id", "around").distinct().groupBy("id").agg(F.collect_list("around").alias("settled"))
    senders = kinds.where("mixed").groupBy(F.col("low").alias("id")).agg(
        F.collect_list(F.when(F.col("low") == F.col("high"), F.col("around"))).alias("alone"), F.collect_list(F.when(F.col("low") != F.col("high"), F.col("around"))).alias("common")
    )

    def compare(step: pa.RecordBatch) -> pa.RecordBatch:
        found, parts = Windows(step.column("text"), length, words), []
        for kind in ("common", "alone"):
            spot = _among(found.spot_print, found.spot_row, step.column(kind))
            inside = found.within(found.spot_start[spot], found.spot_end[spot], found.spot_anchor[spot])
            part = _rows(step, found.row[inside], found.print[inside])
            parts.append(part.append_column("asks", pa.array(np.full(part.num_rows, kind == "alone"))))
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if sum(p.num_rows for p in parts) else parts[0]

    prints = saved(_mapped(texts.join(senders, "id"), compare, "id long, print long, asks boolean"), "windows")
    common = prints.groupBy("print").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("print")
    outer = prints.where("asks").join(common, "print").select("id", "print").distinct().groupBy("id").agg(F.collect_list("print").alias("shared"))

    def cut(step: pa.RecordBatch) -> pa.RecordBatch:
        found = Windows(step.column("text"), length, words)
        again = found.repeated_within() | _among(found.print, found.row, step.column("shared"))
        settled = _among(found.spot_print, found.spot_row, step.column("settled"))
        gone = found.cover(np.concatenate([found.start[again], found.spot_start[settled]]), np.concatenate([found.end[again], found.spot_end[settled]]))
        whole = np.asarray(step.column("whole")) & (np.diff(found.offsets) >= length)
        gone |= np.repeat(whole, np.diff(found.offsets))
        data, offsets = text_bytes(step.column("text"))
        if words:
            begins = np.append(word_starts(data, offsets), len(data))
            lengths = np.diff(begins)
            gone = np.concatenate([np.zeros(len(data) - lengths.sum(), bool), np.repeat(gone, lengths)])
            # White space before a text's first word isn't part of the text before it.
            lead = np.minimum(begins[found.offsets[:-1]], offsets[1:]) - offsets[:-1]
            gone[gather_runs(np.arange(len(data)), offsets[:-1], lead)] = False
        if characters and len(gone):
            begins = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(begins, append=len(gone)))
        opens, closes, first = gone.copy(), gone.copy(), offsets[:-1]
        opens[1:] &= ~gone[:-1]
        closes[:-1] &= ~gone[1:]
        edge = first[(first > 0) & (first < len(gone))]  # a run ends with its text
        opens[edge], closes[edge - 1] = gone[edge], gone[edge - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        row = np.searchsorted(offsets, start, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(end - first[row])], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, offsets), pa.int32()), spans)
        cuts = offsets_of(~gone)[offsets]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data[~gone])]).cast(pa.binary())
        columns = [step.column(f"c{i}") if i != at else step.column("text") for i in range(len(fields))]
        names = [f.name for f in out]
        return pa.record_batch([*(c for i, c in enumerate(columns) if i in passed), spans, kept], names)

    passed = [i for i in range(len(fields)) if fields[i].name != to]
    out = StructType([*(fields[i] for i in passed), StructField("spans", SPANS), StructField(to, BinaryType())])
    known = saved(repeated.join(outer, "id", "full").join(copies, "id", "full"), "repeats")
    final = named.join(known, "id", "left")
    final = final.withColumn("whole", F.coalesce(F.col("check") == F.col("copied"), F.lit(False))).drop("id", "check", "copied").withColumnRenamed(f"c{at}", "text")
    return _mapped(final, cut, out)
