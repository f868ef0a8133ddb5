"""Near-duplicate documents by MinHash with tensored bands.

Two small collections of bands, each of three minimum hashes, are computed
for every document; each pair of a band from the first and one from the
second makes a table key. So 144 tables of six hashes each cost 72 minimum
hashes instead of 864. Documents that share a key are candidates, and only
the Jaccard similarity of their full shingle sets links them.

Documents with equal sets are one class and only its first member goes on.
Classes with a common key aren't paired with each other but with one
representative. First, a class is compared with the smallest class of one of
its keys, the one that it shares most keys with. Components that keys still
connect form a family. In further turns, the classes outside a family's largest
component are compared with a few random members of that, as long as many of
them join it. So most groups are joined at a bounded cost for each class.

Last, the classes that stay outside are compared with all others of their
family. Tasks hold blocks of full sets and give back only the links that join
components, so no pairs are written, and no link between candidates is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.llm.arrays import offsets_of, text_steps
from payprep.llm.shingles import mix, shingle_sets
from payprep.llm.tables import components, follow, joined_components, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands in each of the two collections, and minimum hashes in a band. At the
#: similarity 0.8 a pair shares no key in 4 of 10,000 cases, above it in fewer.
BANDS = 12
BAND_HASHES = 3
#: Random members of a family's largest component that the others are compared with in each turn.
OFFERED = 3
#: Shingles in a block of sets that one task compares with another block.
BLOCK = 1_000_000
#: Text bytes that are signed at a time; hashes take many times their memory.
STEP_BYTES = 500_000
#: Classes whose keys one task makes.
CLASSES_PER_TASK = 10_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _bands(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bands of both collections for each set; zeros for an empty one."""
    out = np.zeros((len(offsets) - 1, 2 * BANDS), np.uint64)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        spreads = np.random.default_rng(0).integers(1, 2**63, (2 * BANDS, BAND_HASHES), np.uint64) | np.uint64(1)
        for band, row in enumerate(spreads):
            for spread in row:
                least = np.minimum.reduceat(((hashes * spread) >> np.uint64(32)).astype(np.uint32), offsets[some])
                out[some, band] = mix(out[some, band] * _STEP + least + np.uint64(1))
    return out


def _signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit checksum of its set, and its bands."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in text_steps(batch, step_bytes=STEP_BYTES):
                hashes, offsets = shingle_sets(step.column("text"), size)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes * s))]) for s in (_STEP, np.uint64(0xC2B2AE3D27D4EB4F))]
                checks = [(x[offsets[1:]] - x[offsets[:-1]]).view(np.int64) for x in sums]
                bands = _bands(hashes, offsets).view(np.int64)
                sides = [pa.FixedSizeListArray.from_arrays(pa.array(bands[:, side].ravel()), BANDS).cast(pa.list_(pa.int64())) for side in (slice(0, BANDS), slice(BANDS, None))]
                yield pa.record_batch([step.column("id"), np.diff(offsets), *checks, *sides], ["id", "n", "check_a", "check_b", "left", "right"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, n long, check_a long, check_b long, left array<long>, right array<long>"
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(sign, schema)


def _spread(classes: DataFrame) -> DataFrame:
    """Small tasks, since each class becomes many keys."""
    return classes.repartition(1 + classes.count() // CLASSES_PER_TASK)


def _keys(classes: DataFrame) -> DataFrame:
    """One row for each table key of each class."""
    table = F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(x, y, i, j)))
    return classes.select(*(c for c in classes.columns if c not in ("left", "right")), F.explode(F.flatten(table)).alias("key"))


def _sets(docs: DataFrame, key: str, text: str, size: int, wanted: DataFrame) -> DataFrame:
    """Full shingle sets of the wanted documents."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in text_steps(batch):
                hashes, offsets = shingle_sets(step.column("text"), size)
                yield pa.record_batch([step.column("id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))], ["id", "shingles"])

    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    return chosen.mapInArrow(collect, f"id {docs.schema[key].dataType.simpleString()}, shingles array<long>")


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``-``b`` whose full sets are similar enough."""
    one, two = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = F.size(F.array_intersect("set_a", "set_b"))
    least, percent = F.least(F.size("set_a"), F.size("set_b")), round(100 * similarity)
    pairs = pairs.join(one, "a").join(two, "b").where(100 * least >= percent * F.greatest(F.size("set_a"), F.size("set_b")))
    return pairs.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _families(pairs: DataFrame, groups: DataFrame, wanted: DataFrame) -> DataFrame:
    """The classes whose component shares keys with others: their ``component``, ``family``, and whether they are ``outside`` its largest one."""
    families = components(joined_components(pairs.select("a", "b"), groups)).toDF("component", "family")
    placed = wanted.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = saved(placed.join(families, "component"), "families")
    sizes = placed.groupBy("family", "component").count()
    largest = sizes.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    return saved(placed.join(largest, "family").select("id", "component", "family", (F.col("component") != F.col("largest")).alias("outside")), "families")


def _offered_pairs(families: DataFrame, turn: int) -> DataFrame:
    """Each class outside its family's largest component with a few random members of that."""
    offers = F.array_distinct(F.array(*(F.min_by("id", F.xxhash64("id", F.lit(turn), F.lit(n))) for n in range(OFFERED))))
    offered = families.where("not outside").groupBy("family").agg(offers.alias("offers"))
    return families.where("outside").join(offered, "family").select(F.col("id").alias("a"), F.explode("offers").alias("b"))


def block_links(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between components, enough to join all that a block's sets link.

    Rows that ``ask`` are compared with the others.
    """
    asks = np.asarray(table["asks"])
    told, asked = (table.filter(pa.array(x)).combine_chunks() for x in (~asks, asks))
    if not len(told) or not len(asked):
        return (table["component"].to_numpy()[:0],) * 2
    names, label = np.unique(np.concatenate([told["component"].to_numpy(), asked["component"].to_numpy()]), return_inverse=True)
    group = np.arange(len(names))
    label, own = label[: len(told)], label[len(told) :]
    lists = told["shingles"].combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy()
    known, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts, marked, ones, twos = offsets_of(sizes)[:-1], np.zeros(len(known) + 1, bool), [], []
    for at, shingles in enumerate(asked["shingles"].combine_chunks()):
        shingles = shingles.values.to_numpy()
        found = np.searchsorted(known, shingles)
        found = found[known[np.minimum(found, len(known) - 1)] == shingles]
        marked[found] = True
        both = np.add.reduceat(marked[place], starts, dtype=np.int64)
        marked[found] = False
        linked = np.unique(group[label[100 * both >= percent * (sizes + len(shingles) - both)]])
        for other in linked[linked != group[own[at]]]:
            ones.append(own[at])
            twos.append(other)
            group[group == other] = group[own[at]]
    return names[np.array(ones, int)], names[np.array(twos, int)]


def _block_links(families: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the components of each family, from all sets that are similar enough.

    Sets that differ too much in size cannot be, so a class only meets those of its own and the
    neighbouring size classes. Both sides of a family are dealt out in blocks.
    """
    n, percent = F.size("shingles"), round(100 * similarity)
    placed = saved(families.join(sets, "id").withColumn("size", F.floor(F.log(n.cast("double")) / float(-np.log(similarity)) if similarity < 1 else F.lit(0))), "members")
    outside = placed.where("outside").groupBy("family").agg(F.ceil(F.sum(n) / BLOCK).alias("askers"))
    blocks = placed.groupBy("family", "size").agg(F.ceil(F.sum(n) / BLOCK).alias("blocks"))
    columns = ["family", "size", "asker", "block", "component", "shingles"]
    spread = placed.join(outside, "family")
    asks = spread.where("outside").withColumn("asker", F.pmod(F.xxhash64("id"), "askers")).withColumn("size", F.explode(F.array(*(F.col("size") + d for d in (-1, 0, 1)))))
    asks = asks.join(blocks, ["family", "size"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tells = spread.join(blocks, ["family", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("asker", F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1)))
    both = asks.select(*columns, F.lit(True).alias("asks")).union(tells.select(*columns, F.lit(False)))
    kind = families.schema["component"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        return pa.table(list(block_links(table, percent)), ["a", "b"])

    return both.groupBy("family", "size", "asker", "block").applyInArrow(compare, f"a {kind}, b {kind}")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links between them."""
    merged = components(joined_components(links, groups))
    return saved(follow(groups, merged).union(merged.join(groups, "id", "left_anti")), "groups")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    ``similarity`` is the least Jaccard similarity of two linked documents'
    sets, in whole hundredths. ``component_id`` is the smallest key that links
    lead to, and the document with that key is kept. A null or wordless text
    has no shingles and is linked with nothing. Rows with the same key each
    follow their own text. Rows with a null key are linked with nothing and
    kept. Other columns aren't used.
    """
    known = docs.where(F.col(key).isNotNull())
    signed = saved(_signatures(known, key, text, shingle_words), "signatures")
    same = ["n", "check_a", "check_b"]
    classes = signed.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("left").alias("left"), F.first("right").alias("right"))
    classes = saved(classes, "classes")

    keys = _keys(_spread(classes.select("id", "left", "right")))
    shared = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("size")).where("size > 1").drop("size")
    pairs = saved(keys.join(shared, "key").where("id <> b").groupBy(F.col("id").alias("a"), "b").count(), "pairs")
    wanted = saved(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), "wanted")
    sets = saved(_sets(known, key, text, shingle_words, wanted), "sets")
    first = pairs.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b").cast("double"))).alias("b"))
    groups = saved(components(_links(first, sets, similarity)), "groups")

    families = _families(pairs, groups, wanted)
    outside = [families.where("outside").count()]
    while len(outside) == 1 or 2 * outside[-1] < outside[-2]:
        groups = _merged(groups, _links(_offered_pairs(families, len(outside)), sets, similarity))
        families = _families(pairs, groups, wanted)
        outside.append(families.where("outside").count())
    groups = _merged(groups, _block_links(families, sets, similarity))

    classes = classes.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = signed.select("id", *same).join(classes, same, "left")
    out = out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    nameless = _signatures(docs.where(F.col(key).isNull()), key, text, shingle_words).select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    return out.union(nameless).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
