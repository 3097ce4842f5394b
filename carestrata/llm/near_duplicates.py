"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Minima of many hash functions over the set agree between
two documents as often as their sets overlap. Runs of minima form band keys that bring candidates
together; the low two bits of all minima, packed into a few integers, then estimate the similarity
by counting bits, and the full sets confirm each link.

Groups can be large, so pairs are never listed in full. Equal sets count as one. In each band bucket
the members are first compared with one hub alone, the member that shares the most buckets. Only
members that stay outside their bucket's main group are compared with the rest of the bucket, and
there parity bits of the sets first rule out every pair that provably differs too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from carestrata.llm.linked_groups import group_labels, hash_filter, passes_filter
from carestrata.llm.tables import read_table, stored
from carestrata.llm.word_arrays import BASE, Words, find_words, mix, shingle_hashes, small_slices

BANDS, ROWS = 38, 5  # at similarity 0.8 a pair shares no band once in 3 million times
HASHES = BANDS * ROWS
SKETCH_WORDS = -(-HASHES * 2 // 64)
BLOCK = 2048
PARITY_WORDS = 8

_seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(BASE))
FACTORS, OFFSETS = _seeds[:HASHES] | np.uint64(1), _seeds[HASHES:]


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``size`` form one shingle."""
    words = find_words(column)
    runs, bounds = shingle_hashes(words, size)
    return [np.unique(runs[bounds[i]:bounds[i + 1]]) if bounds[i] < bounds[i + 1] else _short(words, i)
            for i in range(len(column))]


def _short(words: Words, row: int) -> np.ndarray:
    own = words.hashes[words.bounds[row]:words.bounds[row + 1]]
    total = np.full(min(len(own), 1), len(own), dtype=np.uint64)
    for h in own:
        total = mix(total * np.uint64(BASE) + h)
    return total


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), BLOCK):
        values = shingles[at:at + BLOCK, None] * FACTORS + OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band for each row of minima."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(least), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(BASE) + least[:, k::ROWS])
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Two low bits of every minimum (after mixing), packed into 64-bit integers."""
    low = np.zeros((len(least), SKETCH_WORDS * 32), dtype=np.uint64)
    low[:, :HASHES] = mix(least) & np.uint64(3)
    shifts = np.arange(32, dtype=np.uint64) * np.uint64(2)
    return np.bitwise_or.reduce(low.reshape(len(least), SKETCH_WORDS, 32) << shifts, axis=2).view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of 512 slots, packed into 64-bit integers.

    A shingle that two sets share changes the same slot in both, so the parities of two sets differ
    in at most as many slots as there are shingles in one set only.
    """
    odd = np.bincount((shingles & np.uint64(PARITY_WORDS * 64 - 1)).astype(np.int64), minlength=PARITY_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """id, n (set size), two digests of the set, band keys, packed bits and parity bits of every row of (id, text)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            sets = shingle_sets(batch["text"], size)
            full = np.array([len(s) > 0 for s in sets])
            least = np.zeros((len(sets), HASHES), dtype=np.uint64)
            for i in np.flatnonzero(full):
                least[i] = minima(sets[i])
            digests = [pa.array([int(f(s).view(np.int64)) for s in sets], pa.int64())
                       for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mix(s ^ np.uint64(BASE)).sum(dtype=np.uint64))]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                     for x in (band_keys(least), packed_bits(least), np.stack([parity_bits(s) for s in sets]))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), *digests, *lists],
                                             names=["id", "n", "digest_a", "digest_b", "keys", "bits", "parity"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, n long, digest_a long, digest_b long, "
                                 "keys array<long>, bits array<long>, parity array<long>")


def may_reach(left: Column, right: Column, percent: int) -> Column:
    """Whether packed bits allow a similarity of ``percent``.

    Two-bit values of different minima agree by chance one time in four, so a similarity J leaves
    ``0.75 * (1 - J)`` of them different. Six standard deviations above that are allowed.
    """
    share = 0.75 * (1 - percent / 100)
    most = HASHES * share + 6 * (HASHES * share * (1 - share)) ** 0.5
    different = [F.bit_count((d := left[i].bitwiseXOR(right[i])).bitwiseOR(F.shiftrightunsigned(d, 1))
                             .bitwiseAND(0x5555555555555555)) for i in range(SKETCH_WORDS)]
    return sum(different[1:], different[0]) <= most


def can_reach(left: Column, right: Column, n_left: Column, n_right: Column, percent: int) -> Column:
    """Whether parity bits and set sizes leave a similarity of ``percent`` possible; never wrongly false.

    Sets of n and m shingles with similarity J have ``(1 - J) / (1 + J) * (n + m)`` in one set only.
    """
    different = [F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS)]
    return (100 + percent) * sum(different[1:], different[0]) <= (100 - percent) * (n_left + n_right)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(small_slices(batches, "text_a"), "text_b"):
            sets = [shingle_sets(batch[c], size) for c in ("text_a", "text_b")]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
            union = np.array([len(x) + len(y) for x, y in zip(*sets)]) - common
            yield batch.select(["a", "b"]).filter(pa.array((100 * common >= percent * union) & (common > 0)))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles overlap by ``percent`` of their union.

    Returns id, n_shingles, component_id (the smallest id that links can reach, the row's own
    included) and kept (whether the row stands for its group). A null, empty or blank text has no
    shingles and no links. Rows that repeat an id count as one document with all their texts; other
    columns of ``docs`` are not carried.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(rows, size))
    alike = ["digest_a", "digest_b", "n"]
    classes = stored(signed.where("n > 0").groupBy(*alike).agg(F.min("id").alias("first")))
    firsts = signed.where("n > 0").join(classes.select(F.col("first").alias("id"), *alike), ["id", *alike]).dropDuplicates(["id", *alike])
    buckets = firsts.select("id", "bits", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(buckets.join(shared, "key"))
    weight = buckets.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = buckets.join(weight, "id").groupBy("key").agg(F.max_by(F.struct("id", "bits"), F.struct("weight", "id")).alias("hub"))
    near = (buckets.join(hubs, "key").where((F.col("id") != F.col("hub.id")) & may_reach(F.col("bits"), F.col("hub.bits"), percent))
            .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
    # Only texts that share a bucket are ever compared.
    involved = hash_filter(F.xxhash64("id"), buckets.select("id").distinct())
    texts = stored(rows.where(passes_filter(rows.sparkSession, F.xxhash64("id"), involved)).join(buckets.select("id").distinct(), "id"))
    links = stored(confirmed(near, texts, size, percent))
    grouped = buckets.join(group_labels(links), "id", "left").withColumn("label", F.coalesce("label", "id"))
    main = (grouped.groupBy("key", "label").agg(F.count("*").alias("size")).groupBy("key")
            .agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("groups")).where("groups > 1"))
    left_over = stored(grouped.join(main, "key").join(firsts.select("id", "n", "parity"), "id")
                       .select("key", "id", "label", "main", "bits", "n", "parity"))
    x, y = left_over.where("label <> main").alias("x"), left_over.alias("y")
    rest = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
                   & ((F.col("y.label") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                   & can_reach(F.col("x.parity"), F.col("y.parity"), F.col("x.n"), F.col("y.n"), percent)
                   & may_reach(F.col("x.bits"), F.col("y.bits"), percent))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    labels = group_labels(links.unionByName(confirmed(rest, texts, size, percent)))
    named = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        *alike, F.coalesce("label", "first").alias("group"))
    found = signed.join(named, alike, "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("group", "id").alias("component_id"))
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by at least 85 percent."""
    return link_documents(read_table(spark, data_dir, "documents"), size=3, percent=85)
