"""From raw documents to token ids in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last keep the columns
of ``docs``. :func:`run` applies them in order and stores each result, so that a lost executor or a
restart repeats one stage at most.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.line_templates import drop_recurring_lines
from carestrata.llm.near_duplicates import link_documents
from carestrata.llm.piece_merges import encode_documents, piece_vocabulary
from carestrata.llm.string_kernel import UNKNOWN, fit_languages, identify_languages
from carestrata.llm.string_tiling import find_passages
from carestrata.llm.tables import read_table, stored


# The least score of a text in one of the corpus's languages, by its number of letters. Sentences in other
# languages of the same script score 0.2 to 0.32, known ones from 0.31 on, and long known texts from 0.37
# on. Single words of either kind score alike, so that nearly all of them stay.
LEAST_SCORES = {100: 0.34, 40: 0.3, 0: 0.1}


# The part of its words that a text shares with another to count as its copy when lines are dropped.
COPY = 0.8


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id occurs in ``rejected``; rows with a null id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages: texts without letters or like none of them go.

    A corpus without any labelled text names no languages, and all its documents stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    keyed = docs.select(F.struct("doc_id", letters.alias("letters")).alias("doc_id"), "text")
    found = identify_languages(keyed, model).select("doc_id.*", "lang_pred", "score")
    least = F.coalesce(*[F.when(F.col("letters") >= n, score) for n, score in LEAST_SCORES.items()])
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines whose template recurs; a text that loses all its lines goes.

    Copies of a whole document stay whole for the next stage, which would not know their remains.
    """
    left = drop_recurring_lines(docs, dropped_col="_dropped", spare_copies=COPY)
    left = left.where((F.col("_dropped") == 0) | (F.trim("text") != "")).drop("_dropped")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the least id."""
    return without(docs, link_documents(docs).where(~F.col("kept")))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without(docs, find_passages(docs, read_table(spark, data_dir, "benchmark")))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, ids (decimal, joined by commas), n_tokens and the text decoded from the ids."""
    return encode_documents(docs, piece_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
