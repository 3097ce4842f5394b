"""Spelling variants against a comparison of all pairs of words."""

import random

from carestrata.llm.spelling_variants import count_words, group_variants, near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def expected(counts, ratio=2):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    # Few letters, so that words have many near words and repeat their own parts.
    counts = {"".join(rng.choice("aabé") for _ in range(rng.randint(5, 9))): rng.choice([3, 4, 6, 9, 13, 30, 70, 200]) for _ in range(400)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = [(r.word, r.near) for r in near_words(table).collect()]
    assert sorted(pairs) == sorted((a, b) for a in counts for b in counts if one_edit(a, b))
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_variants(table).collect()}
    assert got == expected(counts)


def test_words_of_odd_texts(spark):
    rows = [(1, "Hello hello, HELLO! Étés 12x"), (2, None), (3, ""), (4, "Étés"), (4, "Étés"), (5, "中文 hell÷o")]
    docs = spark.createDataFrame(rows, "word long, text string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"hello": 3, "Étés": 3, "x": 1, "hell÷o": 1}
    [row] = spelling_variants(docs).collect()
    assert (row.word, row.n, row.n_near, row.form, row.root) == ("hello", 3, 0, None, "hello")
    assert spelling_variants(docs.limit(0)).count() == 0


def test_long_text_is_cut_between_words(spark):
    text = "lorem " * 400_000
    assert [tuple(r) for r in count_words(spark.createDataFrame([(text,)], "text string")).collect()] == [("lorem", 400_000)]


def test_no_vocabulary_is_broadcast(spark):
    words = spark.createDataFrame([("hello", 9), ("hallo", 3), ("world", 4)], "word string, n long")
    for table in (near_words(words), group_variants(words)):
        assert "Broadcast" not in table._jdf.queryExecution().toString()
