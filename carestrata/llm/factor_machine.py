"""Text quality by a factorisation machine.

A document's features are its hashed distinct words, bins of statistics on its structure, and
metadata. The machine weighs every feature and every pair of features; a pair's weight is the
product of two short vectors, so that all pairs together cost one pass over the features:
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.tables import read_table
from carestrata.llm.training_sample import balanced_sample, fold
from carestrata.llm.word_arrays import SPACE, find_words, small_slices, text_buffer

WORD_BITS = 16
BINS = 16
KINDS = {  # classes of bytes whose share of the text is a statistic
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 10, 11, 12, 13, 32),
    "stop": b".,;:'", "other symbol": b"!\"#$%&()*+-/<=>?@[\\]^_`{|}~", "beyond ASCII": range(128, 256),
}
STATISTICS = (*KINDS, "words", "characters", "lines", "word length", "distinct words", "distinct lines", "metadata length")
N_FEATURES = (1 << WORD_BITS) + BINS * len(STATISTICS)


@dataclass
class Features:
    """Sparse rows: ``index[bounds[i]:bounds[i + 1]]`` and ``value`` alike belong to row ``i``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def text_features(texts: pa.Array, lengths: pa.Array) -> Features:
    """Features of each text; ``lengths`` is the length that the corpus's metadata states, or null.

    Words share a total weight of one in each row, and so do the statistics, whatever the length.
    """
    data, offsets = text_buffer(texts)
    words = find_words(texts)
    n = len(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = []
    for members in KINDS.values():
        table = np.zeros(256, dtype=np.int64)
        table[list(members)] = 1
        sums = np.concatenate(([0], np.cumsum(table[data])))
        shares.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    # The square root gives small shares more of the bins.
    bins = [np.minimum(np.sqrt(s) * BINS, BINS - 1) for s in shares]
    distinct = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    n_words, n_distinct = np.diff(words.bounds), np.array([len(d) for d in distinct], dtype=np.int64)
    lines = [x.split("\n") for x in texts.fill_null("").to_pylist()]
    n_lines = np.array([len(x) for x in lines], dtype=np.int64)
    solid = np.concatenate(([0], np.cumsum(~SPACE[data])))
    stated = lengths.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    bins += [np.log2(n_words + 1), np.log2(size), np.log2(n_lines),
             (solid[offsets[1:]] - solid[offsets[:-1]]) / np.maximum(n_words, 1),
             n_distinct / np.maximum(n_words, 1) * (BINS - 1),
             np.array([len(set(x)) for x in lines]) / n_lines * (BINS - 1), np.log2(np.maximum(stated, 0) + 1)]
    coded = np.stack([np.clip(b, 0, BINS - 1).astype(np.int64) + (1 << WORD_BITS) + BINS * k for k, b in enumerate(bins)], axis=1)
    index = np.concatenate([np.concatenate((d >> np.uint64(64 - WORD_BITS), c.astype(np.uint64)))
                            for d, c in zip(distinct, coded)] or [np.zeros(0, np.uint64)]).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(n_distinct + len(bins))))
    value = np.repeat(1 / np.sqrt(np.maximum(n_distinct, 1)), n_distinct + len(bins))
    value[index >= 1 << WORD_BITS] = 1 / np.sqrt(len(bins))
    return Features(index, value.astype(np.float32), bounds)


@dataclass
class FactorMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each row, and the sum of its weighted factors. Every row has features."""
        if len(rows.bounds) < 2:
            return np.zeros(0), np.zeros((0, self.factors.shape[1]))
        starts = rows.bounds[:-1]
        weighted = self.factors[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(weighted, starts, axis=0)
        squares = np.add.reduceat((weighted * weighted).sum(axis=1), starts)
        linear = np.add.reduceat(self.linear[rows.index] * rows.value, starts)
        return self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, sums

    def scores(self, rows: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows)[0].astype(np.float64), -500, 500)))

    @classmethod
    def fit(cls, rows: Features, truth: np.ndarray, weights: np.ndarray, rank: int = 8, epochs: int = 12,
            rate: float = 0.2, decay: float = 1e-4, batch: int = 64, seed: int = 7) -> FactorMachine:
        """Minimises the weighted log loss by AdaGrad over shuffled batches of rows."""
        rng = np.random.default_rng(seed)
        model = cls(0.0, np.zeros(N_FEATURES, np.float32), rng.normal(0, 0.05, (N_FEATURES, rank)).astype(np.float32))
        seen_bias, seen = 1e-6, np.full((N_FEATURES, rank + 1), 1e-6, dtype=np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(truth))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                spans = [np.arange(rows.bounds[i], rows.bounds[i + 1]) for i in own]
                part = Features(rows.index[np.concatenate(spans)], rows.value[np.concatenate(spans)],
                                np.concatenate(([0], np.cumsum([len(s) for s in spans]))))
                margins, sums = model.margins(part)
                slope = (1 / (1 + np.exp(-margins)) - truth[own]) * weights[own] / len(own)
                row = np.repeat(np.arange(len(own)), np.diff(part.bounds))
                pull = (slope[row] * part.value)[:, None]
                toward = sums[row] - model.factors[part.index] * part.value[:, None]
                by_feature = np.argsort(part.index, kind="stable")
                index, first = np.unique(part.index[by_feature], return_index=True)
                step = np.add.reduceat(np.concatenate((pull, pull * toward), axis=1)[by_feature], first, axis=0)
                step += decay / len(own) * np.concatenate((model.linear[index, None], model.factors[index]), axis=1)
                seen[index] += step * step
                step *= rate / np.sqrt(seen[index])
                model.linear[index] -= step[:, 0]
                model.factors[index] -= step[:, 1:]
                seen_bias += slope.sum() ** 2
                model.bias -= rate * slope.sum() / np.sqrt(seen_bias)
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars",
                label_col: str = "quality", sample_size: int = 6000) -> FactorMachine | None:
    """Learns a 0/1 label from a sample of about ``sample_size`` texts, balanced over both labels.

    The sample is drawn from ``labels`` (id and label), so that only its texts are looked up, and
    their features are made where the texts are. The rows weigh by their label's true share, so that
    scores stay probabilities. Rows with a null label are left out; without any other row there is
    no model.
    """
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            found = text_features(batch["text"], batch["length"])
            lists = [pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(x)) for x in (found.index, found.value)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *lists], names=["id", "label", "index", "value"])

    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen, counts = balanced_sample(rows, "id", "label", sample_size)
    if not counts:
        return None
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(length_col).alias("length"))
    kind = texts.schema["id"].dataType.simpleString()
    sample = texts.join(F.broadcast(chosen), "id").mapInArrow(
        featurise, f"id {kind}, label int, index array<long>, value array<float>").orderBy("id", "label").toArrow()
    if not sample.num_rows:
        return None
    truth = sample["label"].to_numpy()
    drawn = {c: max((truth == c).sum(), 1) for c in counts}
    weights = np.array([counts[c] / drawn[c] for c in truth.tolist()])
    index, value = (sample[c].combine_chunks() for c in ("index", "value"))
    features = Features(index.flatten().to_numpy(), value.flatten().to_numpy(), np.concatenate(([0], np.cumsum(index.value_lengths().to_numpy()))))
    return FactorMachine.fit(features, truth.astype(np.float64), weights / weights.mean())


def score_quality(docs: DataFrame, model: FactorMachine | None, id_col: str = "doc_id", text_col: str = "text",
                  length_col: str = "n_chars") -> DataFrame:
    """The probability of label 1 for every whole text.

    Returns id and score (0 to 1). Null and empty texts are scored by their statistics; without a
    model every score is 0.5. Repeated rows are all kept; other columns of ``docs`` are not carried.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            scores = (model.scores(text_features(batch["text"], batch["length"])).astype(np.float64)
                      if model else np.full(batch.num_rows, 0.5))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores)], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[length_col].alias("length")).mapInArrow(
        score, f"id {kind}, score double")
    return scored.withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    Fold 1 of 3 is held out of the training, which lets its labels measure the accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
