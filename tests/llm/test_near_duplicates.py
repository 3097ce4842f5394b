"""Groups of near duplicates equal those of a comparison of all pairs."""

import random

import numpy as np

from carestrata.llm.linked_groups import group_labels
from carestrata.llm.near_duplicates import link_documents, parity_bits


def all_pairs(rows, size, percent):
    """Group label and set size of each row id, by comparing every two sets."""
    sets, label = {}, {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        label[i] = i
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = label[i], label[j]
                label = {k: min(a, b) if v in (a, b) else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    rows = [(0, None), (1, ""), (2, "one"), (3, "One"), (4, "one two"), (5, " \n")]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            for _ in range(rng.choice([0, 1, 2])):
                words = [*words]
                words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_documents(docs, size=size, percent=percent).collect()}
        assert got == all_pairs(rows, size, percent)
    assert link_documents(docs.limit(0)).count() == 0


def test_parities_differ_in_no_more_slots_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 400, 5000):
        a = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64))
        b = np.unique(np.concatenate((a[: size // 2 + 1], rng.integers(0, 2 ** 64, size // 3, dtype=np.uint64))))
        slots = sum(int(x).bit_count() for x in (parity_bits(a) ^ parity_bits(b)).view(np.uint64))
        assert slots <= len(np.setxor1d(a, b))


def test_labels_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.id: r.label for r in group_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
