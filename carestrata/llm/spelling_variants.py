"""Spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Comparing all words with each other is out of the question. But a word cut into two disjoint chunks
keeps one of them whole through any single edit, at the same place or shifted by one. So each word
contributes its chunks once, and once, in the other role, the grams that stand where a chunk of a
near word could. Words that meet in a chunk differ inside the other one, which is cut in two again by
the same reasoning, so that frequent word parts bring few words together. What meets is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from carestrata.llm.tables import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
NO_WORD = re.compile("[^A-Za-zÀ-ÿ]")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
STEP = 1 << 20


def text_words(text: str) -> Iterator[list[str]]:
    """The words of a text, of a very long one piece by piece. No piece ends inside a word."""
    at = 0
    while at < len(text):
        gap = NO_WORD.search(text, at + STEP)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word and n, the number of its occurrences in all texts.

    A word is a maximal run of Latin letters (A-Z and U+00C0 to U+00FF); only A-Z are lower-cased. A
    null text has no words. Each batch of rows is counted before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                for words in text_words(text.as_py() or ""):
                    found.update(words)
            yield pa.RecordBatch.from_pydict({"word": [w.translate(ASCII_LOWER) for w in found], "n": list(found.values())},
                                             schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _half(size: Column) -> Column:
    return F.floor(size / 2).cast("int")


def _cut(part: Column, size: Column) -> list[Column]:
    """What is left of ``part`` in place of the two chunks of a part of ``size`` letters."""
    return [F.substring(part, F.lit(1), _half(size)), F.right(part, size - _half(size))]


def _keys(word: Column, size: Column) -> list[Column]:
    """The join keys of ``word`` towards words of ``size`` letters that differ by one edit.

    A key names the whole chunk, then the whole chunk of the part that the edit is in.
    """
    shift = F.length(word) - size
    front, back = _cut(word, size)
    keys = []
    for kind, (same, rest, rest_size) in enumerate((
            (front, F.right(word, size - _half(size) + shift), size - _half(size)),
            (back, F.substring(word, F.lit(1), _half(size) + shift), _half(size)))):
        keys += [F.concat_ws(" ", size, F.lit(2 * kind + k), same, part) for k, part in enumerate(_cut(rest, rest_size))]
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Every word's near words: columns word, near and near_n, from distinct (word, n).

    Near words differ by exactly one inserted, deleted or replaced letter. Each ordered pair appears
    once.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.posexplode(F.array(*_keys(F.col("word"), size))).alias("kind", "key"))
    grams = words.select("word", F.explode(F.flatten(F.transform(
        F.array(size - 1, size, size + 1), lambda s: F.array(*_keys(F.col("word"), s))))).alias("key"))
    # Spark takes the keys to be as small as the words they are made from, and would broadcast them.
    met = chunks.join(grams.hint("merge"), "key")
    # A pair can agree in several keys; the first one counts.
    front = _half(F.length("near"))
    same_front = F.left("near", front) == F.left("word", front)
    start = F.when(F.col("kind") < 2, front).otherwise(0) + 1
    rest = F.when(F.col("kind") < 2, _half(F.length("near") - front)).otherwise(_half(front))
    same_rest = F.substring("near", start, rest) == F.substring("word", start, rest)
    first = ((F.col("kind") < 2) | ~same_front) & ((F.col("kind") % 2 == 0) | ~same_rest)
    return met.where((F.levenshtein("near", "word", 1) == 1) & first).select("word", "near", "near_n")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Leads every word to the form that it is probably a variant of.

    ``words`` has distinct words of three letters or more and their counts ``n``. A word's form is its most
    frequent near word (ties: the first in code-point order) if that is at least ``ratio`` times as
    frequent. Returns word, n, n_near (near words), form and form_n (null without one) and root, the
    last word that forms lead to, or the word itself. Rows with a null word or count are left out.
    """
    words = stored(words.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best"))
    # Vocabularies compress well: their files look small enough to broadcast when their rows are not.
    found = words.join(best.hint("merge"), "word", "left")
    fits = -F.col("best.least") >= ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.least")).alias("form_n")))
    # Counts grow by the ratio with every step, which bounds the steps; each round doubles them.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = math.log(max(most or 1, 1) / max(least or 1, 1), ratio) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Variants among the words of all texts that have ``min_length`` letters and ``min_count`` occurrences."""
    words = count_words(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    return group_variants(words)
