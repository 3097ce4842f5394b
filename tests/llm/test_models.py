"""Quality, language, probability and fingerprints on small made-up texts, with odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pyspark.sql.functions as F
from carestrata.llm.factor_machine import fit_quality, score_quality
from carestrata.llm.paragraph_sketch import CELLS, fingerprint_versions, likeness, sketch
from carestrata.llm.string_kernel import fit_languages, identify_languages
from corpus_pipeline import keep_known_languages

ODD = [(9001, None), (9002, ""), (9003, "  \n"), (9004, "123 --- 456"), (9005, "one"), (9005, "one")]
WORDS = {"en": "the of and with house river that there which great".split(), "de": "der und nicht haus straße über schön wird eine ich".split()}


def texts(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang], k=30)) for _ in range(n)]


def test_languages(spark):
    rows = [(i, t, lang) for lang, start in (("en", 0), ("de", 500)) for i, t in enumerate(texts(lang, 60, start), start)]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 4 <> 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows)
    assert [got[i] for i in (9001, 9002, 9003, 9004)] == [("und", 0.0)] * 4
    assert fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_texts_in_other_languages_of_the_same_script_go(spark):
    rows = [(i, t, lang) for lang, start in (("en", 0), ("de", 500)) for i, t in enumerate(texts(lang, 60, start), start)]
    other = [(900, "Wczoraj wieczorem poszli do kina, aby zobaczyć nowy film o dzieciach z naszej wsi.", None),
             (901, "Eilen illalla menimme elokuviin katsomaan uutta elokuvaa kylämme lapsista.", None)]
    few = [(950, "house", "en"), (951, "und nicht", "de")]
    docs = spark.createDataFrame(rows + other + few + [(960, None, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows + few}


def test_quality(spark):
    good = [(i, t, 200, 1) for i, t in enumerate(texts("en", 80, 1))]
    bad = [(500 + i, t.upper().replace(" ", "!! "), 200, 0) for i, t in enumerate(texts("en", 40, 2))]
    docs = spark.createDataFrame(good + bad + [(i, t, None, None) for i, t in ODD], "doc_id long, text string, n_chars int, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, docs.where("doc_id % 3 <> 1"))).collect()}
    assert all((got[i] >= 0.5) == bool(q) for i, _, _, q in good + bad)
    assert all(0 <= got[i] <= 1 for i, _ in ODD)
    assert fit_quality(docs, docs.limit(0)) is None and fit_quality(docs.limit(0), docs) is None


def plain_model(texts):
    """The trie's probabilities from plain counts: a function of the two words before and the word."""
    rows = [["", *(t or "").lower().split(), ""] for t in texts]
    words = Counter(w for r in rows for w in r[1:])
    pairs = Counter(p for r in rows for p in zip(r, r[1:]))
    triples = Counter(t for r in rows for t in zip(r, r[1:], r[2:]))
    total, once, twice = sum(words.values()), *(sum(c == k for c in words.values()) for k in (1, 2))
    discount = max(once, 1) / (max(once, 1) + 2 * twice + 1)
    kind = lambda n: round(4 * math.log2(n))

    def weights(grams, contexts):
        new, every = Counter(), Counter()
        for gram, n in grams.items():
            k = kind(contexts[gram[:-1]])
            new[k] += n == 1
            every[k] += n
        return lambda n: (new[kind(n)] + 0.5) / (every[kind(n)] + 1) if n > 1 else 1

    singles = {(w,): n for w, n in words.items()}
    after_one, after_two = weights(pairs, singles), weights(triples, pairs)

    def chance(u, v, w):
        p = (words[w] - discount if words[w] else discount * len(words)) / total
        for context, grams, counts, weight in (((v,), pairs, singles, after_one), ((u, v), triples, pairs, after_two)):
            if None not in context and counts.get(context):
                s = weight(counts[context])
                p = (1 - s) * grams[*context, w] / counts[context] + s * p
        return p

    return chance, words


def test_fingerprints(spark):
    rows = [(i, "\n".join(texts("de", 6, i))) for i in (3, 8, 20)] + [(30, "same text"), (31, "same text"), (40, None), (41, "")]
    got = {r.doc_id: r for r in fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].near_edited > 0.6 > 0.2 > got[i].near_next for i in (3, 8, 20))
    assert got[30].fingerprint == got[31].fingerprint and got[30].near_next == 1.0
    assert got[40].n_chars == 0 and got[40].near_next == 1.0


def test_likeness_of_long_texts_is_exact(spark):
    sets = [(list(range(n)), list(range(k, n + k))) for n, k in ((60, 20), (400, 31), (400, 399), (3000, 40))]
    pairs = spark.createDataFrame(sets, "a array<bigint>, b array<bigint>").select(
        *[F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in "ab"])
    size = F.lit(CELLS)
    got = pairs.select(likeness(F.col("a"), F.col("b"), sketch(F.col("a"), size), sketch(F.col("b"), size))).collect()
    assert all(math.isclose(r[0], 1 - len(set(a) ^ set(b)) / (len(a) + len(b))) for r, (a, b) in zip(got, sets))
