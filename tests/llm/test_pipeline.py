"""Every stage of the corpus pipeline on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
ENGLISH = "the of and with house river that there which great small water under over again never always between country evening morning".split()


def prose(seed, n=120):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(ENGLISH, k=12)) for _ in range(n // 12))


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", len(t) if t is not None else None) for i, t in texts.items()], SCHEMA)


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_corpus_without_labels_stays_whole(spark):
    docs = table(spark, {1: prose(1), 2: None, 3: "12"}, lang=None)
    assert ids(pipeline.keep_known_languages(spark, docs, "")) == [1, 2, 3]


def test_letters_count_wherever_they_stand(spark):
    # A sentence in a language that the corpus does not name, alone and behind many digits.
    other = "Wczoraj wieczorem poszli do kina, aby zobaczyć nowy film o dzieciach z naszej wsi."
    docs = table(spark, {i: prose(i) for i in range(80)}).unionByName(table(spark, {900: other, 901: "0123 " * 300 + other}, lang=None))
    assert ids(pipeline.keep_known_languages(spark, docs, "")) == list(range(80))


def test_near_copies_leave_no_fragments(spark):
    whole = prose(7, 1200)
    near = whole.split("\n")
    near[3] = "one line of this copy is its own and has many words that nobody else wrote down"
    docs = table(spark, {1: whole, 2: "\n".join(near), 3: whole, 4: prose(8)})
    lines = pipeline.drop_repeated_lines(spark, docs, "")
    assert lines.columns == docs.columns and ids(lines) == [1, 2, 3, 4]
    kept = pipeline.keep_one_of_each_group(spark, lines, "")
    assert ids(kept) == [1, 4] and kept.where("doc_id = 1").first().text == whole


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages(spark, tmp_path):
    item = prose(5000, 60).replace("\n", " ")
    texts = {i: prose(i) for i in range(1, 60)} | {60: prose(60) + "\n" + item, 61: None, 62: ""}
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(1, 60))
    assert got[5].decoded == texts[5] and got[5].n_tokens == len(got[5].ids.split(","))
