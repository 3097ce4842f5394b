"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items that share a run of words are compared in full: the longest common run
of words is marked as a tile on both sides, then the longest that touches no tile, and so on. The
share of an item that tiles cover does not depend on their order, so that a passage is found even if
its parts were moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.linked_groups import hash_filter, passes_filter
from carestrata.llm.tables import read_table, stored
from carestrata.llm.word_arrays import Words, find_words, shingle_hashes, small_slices


def tiles(item: np.ndarray, text: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the item, start in the text, length in words) of at least ``size`` words.

    ``item`` and ``text`` are the Karp-Rabin hashes of every run of ``size`` words. A common run of
    ``size + k`` words shows as ``k + 1`` equal hashes on one diagonal.
    """
    order = np.argsort(item, kind="stable")
    low, high = (np.searchsorted(item[order], text, side=s) for s in ("left", "right"))
    at_text = np.repeat(np.arange(len(text)), high - low)
    at_item = order[np.arange(len(at_text)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)]
    by_diagonal = np.lexsort((at_item, at_text - at_item))
    at_item, at_text = at_item[by_diagonal], at_text[by_diagonal]
    free = [np.ones(len(item) + size - 1, dtype=bool), np.ones(len(text) + size - 1, dtype=bool)]
    found = []
    while len(at_item):
        opens = np.flatnonzero((np.diff(at_item, prepend=-2) != 1) | (np.diff(at_text, prepend=-2) != 1))
        lengths = np.diff(opens, append=len(at_item)) + size - 1
        for k in np.flatnonzero(lengths == lengths.max()):
            i, j, n = int(at_item[opens[k]]), int(at_text[opens[k]]), int(lengths[k])
            if free[0][i:i + n].all() and free[1][j:j + n].all():
                free[0][i:i + n] = free[1][j:j + n] = False
                found.append((i, j, n))
        blocked = [np.concatenate(([0], np.cumsum(~f))) for f in free]
        open_still = ((blocked[0][at_item + size] == blocked[0][at_item]) & (blocked[1][at_text + size] == blocked[1][at_text]))
        at_item, at_text = at_item[open_still], at_text[open_still]
    return found


def seeds(rows: DataFrame, size: int) -> DataFrame:
    """id and seed: the distinct hashes of all runs of ``size`` words in each row of (id, text)."""
    return rows.mapInArrow(_seeds(size, None), f"id {rows.schema['id'].dataType.simpleString()}, seed long")


def _seeds(size: int, marked: np.ndarray | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            runs, bounds = shingle_hashes(find_words(batch["text"]), size)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            if marked is not None:
                slot = runs & np.uint64(len(marked) * 64 - 1)
                passed = (marked[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                runs, row = runs[passed], row[passed]
            both = np.unique(np.stack((row.astype(np.uint64), runs), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(both[:, 0].astype(np.int64))),
                                              pa.array(both[:, 1].view(np.int64) if len(both) else [], pa.int64())], names=["id", "seed"])
    return find


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", size: int = 5, min_covered: float = 0.8) -> DataFrame:
    """Documents that hold ``min_covered`` or more of an item's words in tiles of ``size`` words or more.

    Returns one row per document and item: both ids, covered (share of the item's words), n_tiles
    and longest (words of the longest tile). Case is ignored (A-Z). Null and empty texts, and items
    of fewer than ``size`` words, match nothing. Rows that repeat an id give the best of their
    matches; other columns are not carried.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    item_seeds = stored(seeds(wanted, size).withColumnRenamed("id", "item"))
    marked = np.array(hash_filter(F.col("seed"), item_seeds), dtype=np.int64).view(np.uint64)
    doc_kind, item_kind = (x.schema["id"].dataType.simpleString() for x in (rows, wanted))
    doc_seeds = rows.mapInArrow(_seeds(size, marked), f"id {doc_kind}, seed long")
    pairs = stored(doc_seeds.join(item_seeds, "seed").select("id", "item").distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            texts, own = (_runs(find_words(batch[c]), size) for c in ("text", "item_text"))
            out = []
            for text, item in zip(texts, own):
                found = tiles(item, text, size)
                out.append((sum(n for _, _, n in found) / (len(item) + size - 1), len(found), max((n for _, _, n in found), default=0)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["item"], *(pa.array(x, t) for x, t in zip(zip(*out), (pa.float64(), pa.int64(), pa.int64())))],
                names=["id", "item", "covered", "n_tiles", "longest"])

    ids = hash_filter(F.xxhash64("id"), pairs.select("id").distinct())
    both = (rows.where(passes_filter(rows.sparkSession, F.xxhash64("id"), ids)).join(pairs, "id")
            .join(wanted.select(F.col("id").alias("item"), F.col("text").alias("item_text")), "item"))
    tiled = both.select("id", "item", "text", "item_text").mapInArrow(
        compare, f"id {doc_kind}, item {item_kind}, covered double, n_tiles long, longest long")
    best = tiled.where(F.col("covered") >= min_covered).groupBy("id", "item").agg(
        F.max(F.struct("covered", "n_tiles", "longest")).alias("m"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "m.*")


def _runs(words: Words, size: int) -> list[np.ndarray]:
    runs, bounds = shingle_hashes(words, size)
    return [runs[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the ``benchmark`` table, with the item and its coverage."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
