"""Language identification with a string kernel.

Two texts are alike if they share many n-grams of one to four bytes of UTF-8, whatever their
counts: the blended-spectrum presence kernel. Kernel ridge regression, one language against the
rest, is solved on a sample through Nystrom landmarks. As the kernel is an inner product of presence
vectors, the landmarks and the regression weights fold into one matrix, and a batch of texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.tables import read_table
from carestrata.llm.training_sample import balanced_sample, fold
from carestrata.llm.word_arrays import LOWER, small_slices, text_buffer

BITS = 15
UNKNOWN = "und"
BATCH_ROWS = 128

# Bytes that can belong to a letter keep their (lower-cased) value; all others become a space.
LETTERS = np.full(256, 0x20, dtype=np.uint8)
LETTERS[65:91] = LOWER[65:91]
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def presence(column: pa.Array, longest: int) -> np.ndarray:
    """Which hashed n-grams of 1 to ``longest`` bytes occur in each text, as a 0/1 matrix."""
    data, offsets = text_buffer(column)
    data = LETTERS[data].astype(np.uint32)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    found = np.zeros((len(column), 1 << BITS), dtype=np.float32)
    gram = np.zeros(len(data), dtype=np.uint32)
    for n in range(1, longest + 1):
        gram = gram[:len(data) - n + 1] * np.uint32(257) + data[n - 1:] + np.uint32(1) if len(data) >= n else gram[:0]
        inside = rows[:len(gram)] == rows[n - 1:]
        code = (gram[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        found[rows[:len(gram)][inside], code] = 1
    return found


def normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class KernelClassifier:
    """The folded regression: scores are ``normalised(presence(texts)) @ weights``."""

    classes: Sequence[str]
    weights: np.ndarray
    longest: int

    @classmethod
    def fit(cls, texts: pa.Array, labels: Sequence[str], longest: int, landmarks: int, ridge: float) -> KernelClassifier:
        """Every ``len / landmarks``-th text of the sample, in the order of class, is a landmark."""
        classes = sorted(set(labels))
        order = np.argsort(np.array(labels, dtype=object).astype(str), kind="stable")
        chosen = order[np.unique(np.linspace(0, len(order) - 1, landmarks).astype(int))]
        marks = normalised(presence(texts.take(pa.array(chosen)), longest))
        to_marks = np.concatenate([normalised(presence(texts.take(pa.array(part)), longest)) @ marks.T
                                   for part in np.array_split(order, len(order) // BATCH_ROWS + 1) if len(part)])
        to_marks = to_marks.astype(np.float64)
        truth = np.array([[labels[i] == c for c in classes] for i in order], dtype=np.float64)
        # Languages weigh alike, whatever their share of the sample.
        weigh = 1 / truth.sum(axis=0)[truth.argmax(axis=1)]
        between = (marks @ marks.T).astype(np.float64)
        left = to_marks.T @ (to_marks * weigh[:, None]) + ridge * between + 1e-9 * np.eye(len(marks))
        alpha = np.linalg.solve(left, to_marks.T @ (truth * weigh[:, None]))
        return cls(classes, (marks.T @ alpha).astype(np.float32), longest)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best class of each text and its score, the regression output cut to 0 to 1."""
        scores = normalised(presence(texts, self.longest)) @ self.weights
        best = scores.argmax(axis=1)
        return [self.classes[i] for i in best], np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_size: int = 3000, longest: int = 4, landmarks: int = 400, ridge: float = 1e-3,
                  max_classes: int = 1000) -> KernelClassifier | None:
    """Learns the languages of ``lang_col`` from a balanced sample of about ``sample_size`` texts.

    Rows with a null text or language are left out; without any other row there is no model. Of more than
    ``max_classes`` languages only the most frequent ones are learned.
    """
    usable = labelled.where(F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen, counts = balanced_sample(usable, "id", "lang", sample_size, max_classes)
    if not counts:
        return None
    sample = chosen.orderBy("id", "text").toArrow()
    return KernelClassifier.fit(sample["text"].combine_chunks(), sample["lang"].to_pylist(), longest, landmarks, ridge)


def identify_languages(docs: DataFrame, model: KernelClassifier | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns id, lang_pred and score (0 to 1). A text that is null, empty or has no letter is ``und``
    with score 0, and so is every text if there is no model. Repeated rows are all kept and judged
    alike; other columns of ``docs`` are not carried.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            for at in range(0, part.num_rows, BATCH_ROWS):
                batch = part.slice(at, BATCH_ROWS)
                langs, scores = model.predict(batch["text"]) if model else ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows))
                known = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pc.if_else(known, pa.array(langs), UNKNOWN), pc.if_else(known, pa.array(scores), 0.0)],
                    names=["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Fold 2 of 4 is held out of the training, which lets its labels measure the accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
