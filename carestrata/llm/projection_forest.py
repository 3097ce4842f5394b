"""Nearest neighbours of vectors by a forest of random-projection trees.

Each tree halves the space again and again: it projects the vectors of a node on the line through two
of them, drawn at random, and parts them at the median. A query walks all trees at once. The branches
that it does not take wait in one queue, shared by the trees, the nearest boundary first, and lead to
further leaves. The vectors of the leaves reached are ranked by their exact distances.

How many leaves a query needs depends on the data, so it is measured: for a few of the queries the true
neighbours are found by comparing them with all vectors, and their places in the queue tell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession, Window

from carestrata.llm.tables import read_table, stored

LEAF_ROWS = 2048  # vectors in a leaf, if the sample is large enough
LEAF_SAMPLE = 16  # vectors of the sample in a leaf, at least
TASK_ROWS = 1 << 15  # vectors of a leaf that meet queries at once; larger leaves are dealt over several tasks
CELLS = 1 << 22  # distances computed at once


@dataclass
class Forest:
    """Complete binary trees: the children of node k are 2k+1 and 2k+2, ``depth`` levels deep."""

    normals: np.ndarray  # (trees, nodes, dimensions)
    offsets: np.ndarray  # (trees, nodes)
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 11) -> Forest:
        rng = np.random.default_rng(seed)
        nodes = (1 << depth) - 1
        forest = cls(np.zeros((trees, nodes, sample.shape[1]), np.float32), np.zeros((trees, nodes), np.float32), depth)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(nodes):
                own = members.pop(node)
                a, b = sample[rng.choice(own, 2, replace=len(own) < 2)] if len(own) else sample[:2]
                normal = a - b if (a != b).any() else rng.normal(size=sample.shape[1])
                forest.normals[tree, node] = normal / np.linalg.norm(normal)
                along = sample[own] @ forest.normals[tree, node]
                forest.offsets[tree, node] = np.median(along) if len(own) else 0
                above = along > forest.offsets[tree, node]
                members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]
        return forest

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """Signed distances of vectors to the boundary of every node, as (trees, vectors, nodes)."""
        return np.einsum("vd,tnd->tvn", vectors.astype(np.float32), self.normals, optimize=True) - self.offsets[:, None, :]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, as (vectors, trees)."""
        found = np.zeros((len(vectors), len(self.normals)), dtype=np.int32)
        for at in range(0, len(vectors), 1024):
            sides = self.sides(vectors[at:at + 1024])
            rows = np.arange(sides.shape[1])
            for tree, side in enumerate(sides):
                node = np.zeros(len(rows), dtype=np.int32)
                for _ in range(self.depth):
                    node = 2 * node + 1 + (side[rows, node] > 0)
                found[at:at + 1024, tree] = node
        return found

    def search(self, vector: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The first ``most`` leaves (tree, leaf) that the shared queue leads to."""
        sides = self.sides(vector[None])[:, 0]
        queue = [(0.0, tree, 0) for tree in range(len(sides))]
        found = []
        while queue and len(found) < most:
            margin, tree, node = heapq.heappop(queue)
            for _ in range(self.depth - (node + 1).bit_length() + 1):
                side = sides[tree, node]
                heapq.heappush(queue, (max(margin, abs(float(side))), tree, 2 * node + 1 + int(side <= 0)))
                node = 2 * node + 1 + int(side > 0)
            found.append((tree, node))
        return found


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of vectors of equal size as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, size)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query number, row number, distance) of the ``k`` nearest rows of each query, other than its own."""
    found = []
    norms = (vectors * vectors).sum(axis=1)
    step = max(CELLS // max(len(vectors), 1), 1)
    for at in range(0, len(queries), step):
        part = queries[at:at + step]
        squares = norms - 2 * part @ vectors.T + (part * part).sum(axis=1)[:, None]
        for q, row in enumerate(squares, at):
            row[ids == query_ids[q]] = np.inf
            last = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            # The short form rounds; a little more than the k nearest are measured exactly.
            near = np.flatnonzero((row <= last + 1e-9 * (1 + abs(last))) & (row < np.inf)) if last < np.inf else np.flatnonzero(row < np.inf)
            exact = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], exact))[:k]
            found.append((np.full(len(order), q), near[order], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


FOUND = "query_id long, vec_id long, score double"


def result_batch(query_ids: np.ndarray, ids: np.ndarray, found: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    return {"query_id": query_ids[found[0]], "vec_id": ids[found[1]], "score": found[2]}


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest distinct neighbours of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def compare_with_all(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The exact neighbours of a few queries among all ``rows`` (id, vector)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.RecordBatch.from_pydict(result_batch(query_ids, ids, nearest(queries, query_ids, matrix(batch["vector"], queries.shape[1]), ids, k)))

    return best(rows.mapInArrow(compare, FOUND), k)


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def share(id_col: Column) -> Column:
    """A number from 0 to 1 that depends on the id alone."""
    return F.xxhash64(id_col).bitwiseAND((1 << 52) - 1) / float(1 << 52)


def fit_forest(rows: DataFrame, n_rows: int, size: int, trees: int, sample_rows: int) -> Forest:
    sample = matrix(rows.where(share(F.col("id")) <= sample_rows / n_rows).orderBy("id").select("vector").toArrow()["vector"], size)
    depth = min(n_rows // LEAF_ROWS, len(sample) // LEAF_SAMPLE).bit_length()
    return Forest.fit(sample, trees, depth if len(sample) > 1 else 0)


def leaves_needed(forest: Forest, rows: DataFrame, queries: DataFrame, size: int, k: int, recall: float, n_trial: int) -> int:
    """How many leaves find the share ``recall`` of the true neighbours of about ``n_trial`` queries."""
    all_leaves = len(forest.normals) << forest.depth
    trial = queries.orderBy(share(F.col("id")), "id").limit(n_trial).toArrow()
    if not trial.num_rows or forest.depth == 0:
        return len(forest.normals)
    ids, vectors = trial["id"].to_numpy(), matrix(trial["vector"], size)
    true = compare_with_all(rows, ids, vectors, k).join(rows.withColumnRenamed("id", "vec_id"), "vec_id").select("query_id", "vector").toArrow()
    homes = forest.leaves(matrix(true["vector"], size))
    places = {i: {leaf: place for place, leaf in enumerate(forest.search(v, all_leaves), 1)} for i, v in zip(ids, vectors)}
    needed = [min(places[q][tree, leaf] for tree, leaf in enumerate(own)) for q, own in zip(true["query_id"].to_numpy(), homes.tolist())]
    return int(np.quantile(needed, recall, method="higher")) if needed else len(forest.normals)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                       trees: int = 4, recall: float = 0.96, sample_rows: int = 16384, n_trial: int = 64) -> DataFrame:
    """The ``k`` nearest rows, by Euclidean distance, of each row for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the distance; ties go to the smaller id, and a row is
    not its own neighbour. Ids are integers. Rows whose id or vector is null take no part, nor do
    vectors that are zero, hold a null or non-finite component or differ in size from most others. Rows
    that repeat an id and its vector count once. The trees are fitted on about ``sample_rows`` vectors; every row
    is indexed. Queries search as many leaves as ``n_trial`` of them need to find the share ``recall``
    of their true neighbours. Other columns are not carried.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where("id IS NOT NULL")
    size = named.agg(F.mode(F.when(F.size("vector") > 0, F.size("vector")))).first()[0] or 1
    named = named.where(usable(F.col("vector"), size))
    # Of equal vectors only the first k and the query's own can be among the nearest.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = stored(named.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"))
    queries = stored(named.where("asks").select("id", "vector").dropDuplicates(["id"]))
    n_rows = rows.count()
    if not n_rows:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = fit_forest(rows, n_rows, size, trees, sample_rows)
    most = leaves_needed(forest, rows, queries, size, k, recall, n_trial)
    parts = n_rows // (TASK_ROWS << forest.depth) + 1
    kind = rows.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["vector"], size)
            found = [forest.search(v, most) for v in own] if search else [list(enumerate(x)) for x in forest.leaves(own).tolist()]
            codes = pa.array([[tree << forest.depth + 1 | leaf for tree, leaf in x] for x in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], codes], names=["id", "vector", "leaves"])

    schema = f"id long, vector {kind}, leaves array<long>"
    indexed = rows.mapInArrow(lambda b: place(b, False), schema).select(
        "id", "vector", F.explode("leaves").alias("leaf"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    asked = queries.mapInArrow(lambda b: place(b, True), schema).select(
        "id", "vector", F.explode("leaves").alias("leaf")).withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))

    def rank(own: pa.Table, members: pa.Table) -> pa.Table:
        ids, query_ids = members["id"].to_numpy(), own["id"].to_numpy()
        ids, first = np.unique(ids, return_index=True)
        return pa.table(result_batch(query_ids, ids, nearest(matrix(own["vector"], size), query_ids, matrix(members["vector"], size)[first], ids, k)))

    found = asked.groupBy("leaf", "part").cogroup(indexed.groupBy("leaf", "part")).applyInArrow(rank, FOUND)
    return best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
