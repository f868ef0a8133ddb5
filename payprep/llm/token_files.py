"""Token ids of documents as raw binary files with constant-time access by key.

Documents are encoded and written in ascending key order. Each task writes
one shard: a file of raw ids (unsigned little-endian integers, 16 bits where
the vocabulary allows, else 32) and an index beside it. The index holds the
keys and offsets in file order, and a minimal perfect hash of the keys: level
after level of bits, in which each key owns the first bit that no other key
of that level maps to. The rank of that bit among all set bits is the key's
slot, where its fingerprint and its document's number are stored. A foreign
key is recognised by its fingerprint. The table ``shards`` in the folder
lists the shards. Files have names of their own in every attempt of a task,
so a lost or repeated task leaves unlisted files at most.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from payprep.llm.arrays import offsets_of, text_steps
from payprep.llm.units import PieceEncoder

#: Ids that one step of reading takes from a file; a longer document is a step of its own.
READ_IDS = 1_000_000
#: Distinct units and pieces that a task remembers; encoding one anew costs more here than in numpy.
REMEMBERED = 700_000
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names by path or URI, and the path in it."""
    if "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class KeyHash:
    """A minimal perfect hash of distinct 64-bit hashes to the numbers from 0."""

    def __init__(self, bits: np.ndarray, sizes: list[int]):
        self.bits, self.sizes = bits, sizes
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits).astype(np.int64))])

    @classmethod
    def of(cls, hashes: np.ndarray) -> KeyHash:
        levels, sizes = [], []
        while len(hashes):
            sizes.append(-(-2 * len(hashes) // 8) * 8)
            at = cls._places(hashes, len(sizes), sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            hashes = hashes[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, np.uint8), sizes)

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * _MIX
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot; -1 for some that are foreign, any slot for the others."""
        slots, open_, first = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes, 1):
            at = first + self._places(hashes[open_], level, size)
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            owned = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            slots[open_[owned]] = (self._before[at >> 3] + below)[owned]
            open_, first = open_[~owned], first + size
        return slots


def _hashed(keys: Iterable) -> tuple[np.ndarray, np.ndarray]:
    """Placement hash and fingerprint of each key, from its text form."""
    both = [xxhash.xxh3_128_intdigest(str(key)) for key in keys]
    return np.array([x & (2**64 - 1) for x in both], np.uint64), np.array([x >> 96 for x in both], np.uint32)


def _index(keys: pa.Array, lengths: np.ndarray, width: int) -> pa.Table:
    """The index of one shard. Null keys aren't hashed; of equal keys the first is."""
    rows = np.flatnonzero(np.asarray(keys.is_valid()))
    hashes, marks = _hashed(keys.take(pa.array(rows)).to_pylist())
    hashes, first = np.unique(hashes, return_index=True)
    places = KeyHash.of(hashes)
    slots = places(hashes)
    row, mark = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.uint32)
    row[slots], mark[slots] = rows[first], marks[first]
    about = {"width": str(width), "sizes": json.dumps(places.sizes), "bits": places.bits.tobytes()}
    return pa.table({"key": keys, "length": lengths, "slot_row": row, "slot_mark": mark}).replace_schema_metadata(about)


class Shard:
    """One shard opened for reading."""

    def __init__(self, folder: str, name: str):
        self._files, path = open_folder(folder)
        self._path = f"{path}/{name}"
        with self._files.open_input_file(f"{self._path}.index") as file:
            self._table = pa.ipc.open_file(file).read_all()
        about = self._table.schema.metadata
        self._type = np.dtype(f"<u{int(about[b'width'])}")
        self._places = KeyHash(np.frombuffer(about[b"bits"], np.uint8), json.loads(about[b"sizes"]))
        self._offsets = offsets_of(self._table["length"].to_numpy())
        self._rows, self._marks = self._table["slot_row"].to_numpy(), self._table["slot_mark"].to_numpy()

    def _ids(self, start: int, end: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.ids") as file:
            return np.frombuffer(file.read_at((end - start) * self._type.itemsize, start * self._type.itemsize), self._type)

    def get(self, key) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        hashes, marks = _hashed([key])
        slot = self._places(hashes)[0]
        if slot < 0 or self._rows[slot] < 0 or self._marks[slot] != marks[0]:
            return None
        row = self._rows[slot]
        return self._ids(self._offsets[row], self._offsets[row + 1])

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Keys, ids and offsets (counted from the shard's start) of documents in file order."""
        step = self._offsets[:-1] // READ_IDS
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(step)]
        keys = self._table["key"].combine_chunks()
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield keys.slice(a, b - a), self._ids(self._offsets[a], self._offsets[b]), self._offsets[a : b + 1]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> tuple[Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]], int]:
    """A function that gives the ids of texts and each text's offsets in them, and the bytes of an id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    from tokenizers import Tokenizer, normalizers

    coder = Tokenizer.from_str(tokenizer)
    coder.encode_special_tokens = True
    width = 2 if coder.get_vocab_size() <= 1 << 16 else 4

    def encode(texts: list[str], coder: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        coded = coder.encode_batch_fast(texts, add_special_tokens=False)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(map(attrgetter("ids"), coded)), np.int32, lengths.sum()), lengths

    plan = json.loads(tokenizer)
    split = plan.get("pre_tokenizer") or {}
    if plan.get("normalizer") is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True):
        merger = Tokenizer(coder.model)  # takes pieces that are split already
        merger.normalizer = normalizers.ByteLevel()
        return PieceEncoder(lambda pieces: encode(pieces, merger), remembered=REMEMBERED), width

    def encode_whole(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = encode([t or "" for t in texts], coder)
        return ids, offsets_of(lengths)

    return encode_whole, width


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode all texts and write them to a new folder, in ascending key order.

    ``tokenizer`` is the JSON of a tokenizer. Each document ends with
    ``end_id``, so a null or empty text is that id alone. Documents with a
    null key come first and can only be read in order; of documents with
    equal keys, which stay together, access by key finds one. Other columns
    aren't used. An empty table gives no shard.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, lengths, total = TaskContext.get().partitionId(), [], [], 0
        name = f"shard-{number:06d}-{uuid.uuid4().hex}"
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        encode, width = _encoder(shared.value)
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for step in text_steps(batch, "text"):
                    ids, offsets = encode(step.column("text").to_pylist())
                    ended = np.insert(ids, offsets[1:], end_id)
                    out.write(ended.astype(f"<u{width}").tobytes())
                    keys.append(step.column("key"))
                    lengths.append(np.diff(offsets) + 1)
                    total += len(ended)
        if not keys:
            return
        index = _index(pa.concat_arrays(keys), np.concatenate(lengths), width)
        with files.open_output_stream(f"{path}/{name}.index") as out, pa.ipc.new_file(out, index.schema) as writer:
            writer.write_table(index)
        yield pa.record_batch([[number], [name], [index.num_rows], [total], index["key"][:1].combine_chunks(), index["key"][-1:].combine_chunks()], ["shard", "name", "n_docs", "n_ids", "first_key", "last_key"])

    kind = docs.schema[key].dataType.simpleString()
    (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(write, f"shard long, name string, n_docs long, n_ids long, first_key {kind}, last_key {kind}")
        .write.parquet(f"{folder}/shards")
    )


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Read all documents back: key, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. One task reads one shard.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "first_key")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist(), strict=True):
                for keys, ids, offsets in Shard(folder, name).documents():
                    cuts = pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32))
                    data = pa.Array.from_buffers(pa.binary(), len(keys), [None, cuts, pa.py_buffer(ids.astype("<u4"))])
                    yield pa.record_batch([keys, start + offsets[:-1], data], [key, "start", "ids"])

    schema = StructType([StructField(key, shards.schema["first_key"].dataType), StructField("start", LongType()), StructField("ids", BinaryType())])
    return shards.repartition(max(1, shards.count())).mapInArrow(read, schema)


def read_document(spark: SparkSession, folder: str, key) -> np.ndarray | None:
    """The ids of the document with this key, from the one shard whose key range holds it."""
    holds = (F.col("first_key").isNull() | (F.col("first_key") <= F.lit(key))) & (F.col("last_key") >= F.lit(key))
    for row in spark.read.parquet(f"{folder}/shards").where(holds).select("name").collect():
        if (ids := Shard(folder, row["name"]).get(key)) is not None:
            return ids
    return None
